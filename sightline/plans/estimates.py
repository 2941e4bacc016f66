"""Approximate visibility jobs, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions import faces as fx
from sightline.functions.numbers import literal
from sightline.functions.times import utc_day
from sightline.operators.box_index import BoxIndex
from sightline.operators.culling import cull_hidden_faces
from sightline.operators.faces import explode_faces, filter_located_eyes
from sightline.operators.frames import aggregate
from sightline.operators.line_of_sight import find_unoccluded_faces
from sightline.operators.skew import join_group_attributes
from sightline.operators.tracks import CLOSE_RANGE, NearbyFaces, timed_points
from sightline.operators.views import Views
from sightline.operators.visibility import seen_faces
from sightline.plans.common import (
    FACE_NAME_COLUMN,
    load_stored_boxes,
    load_stored_views,
)
from sightline.scratch import checkpoint
from sightline.sources.tables import read_boxes, read_points, read_viewers


def approx_occlusion_culling(
    spark: SparkSession, data_dir: str, recall: float = 0.9
) -> DataFrame:
    """Cheaply flag most hidden faces for a renderer to cull. Visible faces are never flagged.

    The flagged fraction of each viewer's hidden faces is at least ``recall``. This bound is guaranteed, not probabilistic.
    """
    views = load_stored_views(spark, data_dir)
    faces = explode_faces(
        views.mark(cull_hidden_faces(views.without_overtopped(), recall), "kept")
    )
    return faces.selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        f"{fx.has_face_and_eye_coordinates()} AND NOT {fx.in_mask('kept')} AS culled",
    )


def approx_visible_share(
    spark: SparkSession, data_dir: str, tolerance: float = 0.03
) -> DataFrame:
    """Estimate the fraction of its scene that each viewer sees from a sample of the faces.

    Scenes of every size use the same sample size formula, which keeps three standard errors within
    ``tolerance``. Unsampled faces still act as occluders. A face that represents a group of duplicates
    is always sampled because of its large weight.
    """
    boxes = load_stored_boxes(spark, data_dir)
    face_counts = aggregate(
        explode_faces(boxes).filter(fx.has_corners()),
        ["scene_id"],
        "count(*) AS measured_faces",
    )
    sample_size_expr = f"ceil(measured_faces / (1 + measured_faces * {literal((tolerance / 3) ** 2)})) AS draws"
    viewers = checkpoint(
        join_group_attributes(
            filter_located_eyes(read_viewers(spark, data_dir)),
            face_counts.selectExpr("*", sample_size_expr),
            ["scene_id"],
        )
    )
    is_sampled = "copies > 1 OR pmod(xxhash64(viewer_id, box_id, face_no), measured_faces) < draws"
    visible_faces = find_unoccluded_faces(
        Views(boxes, viewers),
        is_sampled,
        is_sparse="draws < 4 * sectors AND 2 * draws < measured_faces",
    )
    estimates = aggregate(
        visible_faces,
        ["viewer_id"],
        "sum(copies / IF(copies > 1, measured_faces, draws)) AS share",
    )
    return viewers.join(estimates, "viewer_id", "left").selectExpr(
        "viewer_id",
        "measured_faces",
        "least(round(coalesce(share, 0D), 12), 1D) AS seen_share",
    )


def approx_sight_distances(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the distance to visible faces in each scene.

    The relative rank error is at most about ``1 / accuracy``.
    """
    quantiles_expr = f"percentile_approx(sqrt(dist_sq), array(0.5D, 0.9D, 0.99D), {int(accuracy)}) AS quantiles"
    scene_stats = aggregate(
        seen_faces(load_stored_views(spark, data_dir)),
        ["scene_id"],
        "count(*) AS sightings",
        quantiles_expr,
    )
    return scene_stats.selectExpr(
        "scene_id",
        "sightings",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def approx_face_reach(
    spark: SparkSession, data_dir: str, reach: float = CLOSE_RANGE
) -> DataFrame:
    """Estimate the number of distinct faces seen by moving viewers in each scene, per day and overall.

    Builds one HyperLogLog sketch per scene and day. The ALL period is the union of a scene's daily sketches.
    """
    points = timed_points(read_points(spark, data_dir))
    sightings = NearbyFaces(
        points, BoxIndex(read_boxes(spark, data_dir)), reach
    ).sightings()
    daily_sketches = aggregate(
        explode_faces(
            sightings.selectExpr("*", f"{utc_day('recorded_at')} AS day")
        ).filter(fx.in_mask("seen")),
        ["scene_id", "day"],
        "count(*) AS sightings",
        "hll_sketch_agg(xxhash64(box_id, face_no), 13) AS sketch",
    )
    return aggregate(
        daily_sketches.selectExpr("*", "explode(array(string(day), 'ALL')) AS period"),
        ["scene_id", "period"],
        "sum(sightings) AS sightings",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_faces",
    )
