"""Per-viewer and combined coverage of the stored viewers under the line-of-sight rule.

In these jobs, a face with a missing coordinate is never visible, and a viewer with one has no visible faces.
"""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions import faces as fx
from sightline.functions.faces import AXES
from sightline.functions.numbers import filled, first_matching_label
from sightline.operators.cover import greedy_set_cover
from sightline.operators.faces import explode_faces, filter_located_eyes
from sightline.operators.frames import aggregate, top_n_per_group
from sightline.operators.numbering import with_row_number
from sightline.operators.skew import LookupTable, join_group_attributes, skew_aware_join
from sightline.operators.visibility import seen_faces
from sightline.plans.common import (
    DISTANCE_AND_ANGLE,
    FACE_NAME_COLUMN,
    load_stored_views,
)
from sightline.scratch import checkpoint


def _aggregate_per_box(visible_faces: DataFrame, *aggregates: str) -> DataFrame:
    return aggregate(
        visible_faces,
        ["scene_id", "viewer_id", "box_id"],
        f"{fx.face_mask_agg()} AS seen",
        *aggregates,
    )


def viewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage metrics per viewer and rank the viewers of each scene by visible face count."""
    views = load_stored_views(spark, data_dir)
    viewer_metrics = aggregate(
        _aggregate_per_box(
            seen_faces(views), "sum(area) AS area", "max(dist_sq) AS dist_sq"
        ),
        ["viewer_id"],
        "sum(bit_count(seen)) AS seen_faces",
        "count(*) AS seen_boxes",
        "sum(area) AS seen_area",
        "sqrt(max(dist_sq)) AS farthest",
    )
    face_counts = aggregate(views.boxes, ["scene_id"], "6 * count(*) AS faces")
    metric_columns = ["faces", "seen_faces", "seen_boxes", "seen_area"]
    summary = (
        join_group_attributes(views.eyes, face_counts, ["scene_id"], "left")
        .join(viewer_metrics, "viewer_id", "left")
        .na.fill(0, metric_columns)
    )
    ranked = with_row_number(
        checkpoint(summary),
        ["scene_id"],
        ["-seen_faces", "viewer_id"],
        "place_in_scene",
    )
    return ranked.selectExpr(
        "viewer_id",
        "scene_id",
        *metric_columns,
        "farthest",
        "int(place_in_scene) AS viewer_rank",
    )


def cumulative_viewshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each face, the number of viewers in its scene that see it and the nearest of them."""
    views = load_stored_views(spark, data_dir)
    viewers_per_face = aggregate(
        seen_faces(views),
        ["box_id", "face_no"],
        "count(*) AS seen_by",
        "min_by(viewer_id, struct(dist_sq, viewer_id)) AS nearest_viewer_id",
    )
    boxes = join_group_attributes(
        views.boxes,
        aggregate(views.eyes, ["scene_id"], "count(*) AS viewer_count"),
        ["scene_id"],
        "left",
    )
    faces = (
        explode_faces(boxes)
        .join(viewers_per_face, ["box_id", "face_no"], "left")
        .na.fill(0, ["viewer_count", "seen_by"])
    )
    return faces.selectExpr(
        "scene_id",
        "box_id",
        FACE_NAME_COLUMN,
        "viewer_count",
        "seen_by",
        "nearest_viewer_id",
    )


def unseen_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxes that have no face visible to any viewer, with the reason."""
    views = load_stored_views(spark, data_dir)
    scenes_with_viewers = (
        filter_located_eyes(views.eyes)
        .selectExpr("scene_id", "true AS watched")
        .distinct()
    )
    boxes = join_group_attributes(
        views.boxes, scenes_with_viewers, ["scene_id"], "left"
    )
    unseen = boxes.join(
        seen_faces(views).select("box_id").distinct(), "box_id", "left_anti"
    )
    has_complete_face = " OR ".join(
        filled(
            *(
                fx.corner_source_column(face_no, n, axis)
                for n in (1, 3)
                for axis in AXES
            )
        )
        for face_no in fx.FACE_NUMBERS
    )
    reason = first_matching_label(
        {
            "no_viewer": "watched IS NULL",
            "no_geometry": f"NOT ({has_complete_face})",
            "obstructed": "true",
        }
    )
    return unseen.selectExpr("scene_id", "box_id", f"{reason} AS reason")


def viewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of visible faces for pairs of viewers, to find redundant viewers.

    The self-join on ``box_id`` only pairs viewers that see the same box. All six faces are compared at once as bitmasks.
    """
    face_masks = checkpoint(
        _aggregate_per_box(seen_faces(load_stored_views(spark, data_dir)))
    )
    left = face_masks.selectExpr(
        "scene_id", "box_id", "viewer_id AS viewer_a", "seen AS seen_a"
    )
    right = face_masks.selectExpr("box_id", "viewer_id AS viewer_b", "seen AS seen_b")
    overlaps = skew_aware_join(left, right, ["box_id"]).filter(
        "viewer_a <= viewer_b AND seen_a & seen_b <> 0"
    )
    pair_key = ["scene_id", "viewer_a", "viewer_b"]
    shared_counts = checkpoint(
        aggregate(overlaps, pair_key, "sum(bit_count(seen_a & seen_b)) AS shared_faces")
    )
    viewer_totals = LookupTable(
        shared_counts.filter("viewer_a = viewer_b").selectExpr(
            "viewer_a", "shared_faces"
        )
    )
    pairs = shared_counts.filter("viewer_a < viewer_b")
    for side in "ab":
        pairs = LookupTable(
            viewer_totals.table.toDF(f"viewer_{side}", f"faces_{side}"),
            viewer_totals.rows,
        ).onto(pairs, [f"viewer_{side}"])
    jaccard = "shared_faces / (faces_a + faces_b - shared_faces) AS jaccard"
    return pairs.selectExpr(*pair_key, "faces_a", "faces_b", "shared_faces", jaccard)


def nearest_visible_faces(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each viewer's ``count`` nearest visible faces, ranked by distance."""
    visible_faces = seen_faces(load_stored_views(spark, data_dir))
    nearest = top_n_per_group(
        visible_faces, ["viewer_id"], "dist_sq, box_id, face_no", count, "face_rank"
    )
    return nearest.selectExpr(
        "viewer_id", "face_rank", "box_id", FACE_NAME_COLUMN, *DISTANCE_AND_ANGLE
    )


def greedy_viewer_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy set cover: repeatedly select the viewer that adds the most uncovered faces, until none adds any."""
    return greedy_set_cover(
        _aggregate_per_box(seen_faces(load_stored_views(spark, data_dir)))
    )
