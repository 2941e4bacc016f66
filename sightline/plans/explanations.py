"""Jobs that explain line-of-sight occlusion: what blocks each face, and the effect of removing blockers."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import face_name
from sightline.operators import blockers
from sightline.operators.frames import aggregate
from sightline.plans.common import FACE_NAME_COLUMN, load_stored_views


def nearest_blocker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest blocking face for each hidden face."""
    return blockers.find_nearest_blockers(
        load_stored_views(spark, data_dir)
    ).selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        "blocker_box_id",
        f"{face_name('blocker_face_no')} AS blocker_face",
        "sqrt(blocker_dist_sq) AS blocker_distance",
    )


def blocker_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each hidden face's chain of nearest blockers to the visible face at its root."""
    views = load_stored_views(spark, data_dir)
    return blockers.resolve_blocker_chains(
        blockers.find_nearest_blockers(views), views.key
    ).selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        "front_box_id",
        f"{face_name('front_face_no')} AS front_face",
        "hops",
    )


def top_occluders(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` boxes in each scene that occlude the most faces, summed over its viewers."""
    occluders = blockers.find_top_occluders(load_stored_views(spark, data_dir), count)
    return occluders.selectExpr(
        "scene_id", "box_rank", "box_id", "hidden_faces", "viewer_count"
    )


def removal_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per viewer and box, the face count and area revealed by removing only that box."""
    revealed = blockers.find_sole_blockers(
        load_stored_views(spark, data_dir)
    ).selectExpr("viewer_id", "sole_box_id AS box_id", "area")
    return aggregate(
        revealed,
        ["viewer_id", "box_id"],
        "count(*) AS revealed_faces",
        "sum(area) AS revealed_area",
    )


def occlusion_layers(spark: SparkSession, data_dir: str, peels: int = 4) -> DataFrame:
    """Depth-peel each view for cutaway rendering: a layer is what is visible once earlier layers are removed."""
    return blockers.peel_layers(load_stored_views(spark, data_dir), peels).selectExpr(
        "viewer_id", "box_id", FACE_NAME_COLUMN, "layer_no"
    )
