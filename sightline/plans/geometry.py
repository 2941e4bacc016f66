"""Jobs that compute face geometry and metrics, the inputs to the occlusion rules."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES, CORNER_COLUMNS
from sightline.operators import faces, views
from sightline.operators.faces import Position
from sightline.plans.common import DEFAULT_POSITION
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_viewers

_FACE = ("scene_id", "box_id", "face")
_VIEWED_FACE = ("viewer_id", "box_id", "face")
_VIEWER = tuple(f"{axis} AS viewer_{axis}" for axis in AXES)


def _read_viewer_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return faces.explode_faces_with_corners(
        views.pair_with_viewers(
            read_boxes(spark, data_dir), read_viewers(spark, data_dir)
        )
    )


def _with_face_metrics(viewed_faces: DataFrame) -> DataFrame:
    return faces.with_face_angles(
        faces.with_face_distances(faces.with_face_centroids(viewed_faces))
    )


def box_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each box into its six named faces, with their corner coordinates."""
    return faces.explode_faces_with_corners(read_boxes(spark, data_dir)).selectExpr(
        *_FACE, *CORNER_COLUMNS
    )


def face_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each face, the only point of the face that the occlusion rules test."""
    return faces.with_face_centroids(
        faces.explode_faces_with_corners(read_boxes(spark, data_dir))
    ).selectExpr(*_FACE, "cx", "cy", "cz")


def face_footprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 2D footprint of each complete face. Writes ``footprints``, which also holds each closed ring."""
    footprints = faces.with_face_footprints(
        faces.explode_faces_with_corners(read_boxes(spark, data_dir))
    )
    output_table = Output(spark, out_dir).table("footprints")
    output_table.replace(
        footprints.selectExpr(
            *_FACE, "x_lo", "x_hi", "y_lo", "y_hi", "shape", "srid", "ring"
        )
    )
    return output_table.latest().drop("ring")


def with_viewer(
    spark: SparkSession, data_dir: str, position: Position = DEFAULT_POSITION
) -> DataFrame:
    """Return the 2D distance and elevation angle from ``position`` to each face."""
    viewed_faces = faces.with_viewer(
        faces.explode_faces_with_corners(read_boxes(spark, data_dir)), position
    )
    return _with_face_metrics(viewed_faces).selectExpr(
        *_FACE, *_VIEWER, "distance_2d", "angle"
    )


def pair_with_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each face to every viewer in its scene."""
    return _read_viewer_faces(spark, data_dir).selectExpr(
        "scene_id", *_VIEWED_FACE, *_VIEWER
    )


def face_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2D distance from each viewer to every face in its scene."""
    return _with_face_metrics(_read_viewer_faces(spark, data_dir)).selectExpr(
        *_VIEWED_FACE, "distance_2d"
    )


def face_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elevation angle from each viewer to every face in its scene."""
    return _with_face_metrics(_read_viewer_faces(spark, data_dir)).selectExpr(
        *_VIEWED_FACE, "angle"
    )


def face_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, 2D distance and elevation angle of each face for every viewer in its scene."""
    return _with_face_metrics(_read_viewer_faces(spark, data_dir)).selectExpr(
        *_VIEWED_FACE, "cx", "cy", "cz", "distance_2d", "angle"
    )
