"""Jobs on the track points of moving viewers."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import in_mask
from sightline.operators import tracks
from sightline.operators.box_index import BoxIndex
from sightline.operators.faces import explode_faces, filter_located_eyes, solid_boxes
from sightline.operators.frames import aggregate
from sightline.operators.tracks import CLOSE_RANGE, NearbyFaces
from sightline.plans.common import FACE_NAME_COLUMN, load_stored_boxes
from sightline.settings import increase_shuffle_partitions
from sightline.sources.tables import read_boxes, read_points, read_table


def _compute_timed_sightings(
    spark: SparkSession, data_dir: str, reach: float
) -> DataFrame:
    index = BoxIndex(load_stored_boxes(spark, data_dir))
    # Size the shuffle now: track points are sorted before nearby boxes are counted, and may far outnumber the boxes.
    raw_points = read_table(spark, data_dir, "track_points")
    increase_shuffle_partitions(raw_points, raw_points.count())
    timeline = tracks.build_timeline(tracks.timed_points(read_points(spark, data_dir)))
    return NearbyFaces(timeline, index, reach).sightings()


def face_exposure_time(
    spark: SparkSession, data_dir: str, reach: float = CLOSE_RANGE
) -> DataFrame:
    """Compute how long, and to how many moving viewers, each face was visible within ``reach``."""
    face_key = ["scene_id", "box_id", "face_no"]
    visible_faces = explode_faces(
        _compute_timed_sightings(spark, data_dir, reach)
    ).filter(in_mask("seen"))
    per_track = aggregate(
        visible_faces,
        [*face_key, "track_id"],
        "count(*) AS points",
        "sum(micros) AS micros",
    )
    totals = aggregate(
        per_track,
        face_key,
        "sum(points) AS point_count",
        "count(*) AS track_count",
        "sum(micros) AS micros",
    )
    return totals.selectExpr(
        "scene_id",
        "box_id",
        FACE_NAME_COLUMN,
        "point_count",
        "track_count",
        "coalesce(micros, 0) / 1e6D AS exposure_seconds",
    )


def box_view_spells(
    spark: SparkSession, data_dir: str, reach: float = CLOSE_RANGE
) -> DataFrame:
    """Sessionize sightings into the intervals during which each box is visible to a moving viewer."""
    return tracks.sessionize_sightings(_compute_timed_sightings(spark, data_dir, reach))


def viewpoint_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest solid box to each track point, and flag points that lie inside one."""
    solid_index = BoxIndex(solid_boxes(read_boxes(spark, data_dir)))
    clearances = tracks.with_clearance(
        filter_located_eyes(read_points(spark, data_dir)), solid_index
    )
    return clearances.selectExpr(
        "point_id", "scene_id", "nearest_box_id", "clearance", "inside"
    )
