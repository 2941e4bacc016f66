"""Incremental publishing of one standalone CSV report per scene."""

from pyspark.sql import DataFrame

from sightline.functions.faces import BOX_COORDINATES
from sightline.functions.numbers import first_matching_label
from sightline.operators.faces import Position
from sightline.operators.frames import aggregate, union
from sightline.operators.horizon import SCENE_LAYOUT_AGGREGATES, compute_scene_layouts
from sightline.operators.views import ViewsFromPosition, filter_boxes_by_scenes
from sightline.operators.visibility import OcclusionRules, judge
from sightline.scratch import checkpoint, checkpoint_with_aggregates
from sightline.sources.report_csv import HEADER, REPORT_SCHEMA, format_box_lines
from sightline.sources.shelf import Shelf
from sightline.sources.store import CSV_OPTIONS

_EMPTY_SCENE_CHECKSUM = "'no boxes'"


def _compute_scene_digests(
    boxes: DataFrame, position: Position, rules: OcclusionRules
) -> DataFrame:
    """Compute each scene's ``made_from`` digest from the parameters and an order-independent checksum of its boxes.

    The scene layout is computed in the same pass, which saves the visibility computation another scan of all boxes.
    """
    hash_inputs = ", ".join(
        f"{column} IS NULL, {column}" for column in ("box_id", *BOX_COORDINATES)
    )
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(28)))" for seed in (1, 2)
    )
    parameters = " ".join([rules.value, *map(repr, map(float, position))])
    return compute_scene_layouts(
        boxes,
        ["scene_id"],
        f"concat_ws(' ', '{parameters}', count(*), {hash_sums}) AS made_from",
    )


def publish_reports(
    boxes: DataFrame,
    report_store: Shelf,
    position: Position,
    rules: OcclusionRules,
    scene_predicate: str = "true",
    force: bool = False,
) -> DataFrame:
    """Update the ``scene_<id>.csv`` files from ``boxes``, which holds all boxes of the scenes matching ``scene_predicate``.

    Unless ``force`` is set, a scene is recomputed and written only if it changed since the last publish or an
    interrupted publish may have modified it. A scene whose boxes were all deleted keeps a header-only file.

    Returns the ``file_name`` and ``status`` of each scene that has boxes or had them at the last publish:
    added, emptied, unchanged or changed.
    """
    published_digests = (
        report_store.listing()
        .filter(scene_predicate)
        .selectExpr("scene_id", "made_from AS known", "is_settled")
    )
    joined_digests = (
        _compute_scene_digests(boxes, position, rules)
        .join(published_digests, "scene_id", "full")
        .selectExpr(
            "scene_id",
            "concat('scene_', scene_id, '.csv') AS file_name",
            f"coalesce(made_from, {_EMPTY_SCENE_CHECKSUM}) AS made_from",
            f"coalesce(known, {_EMPTY_SCENE_CHECKSUM}) AS known",
            "is_settled",
            *SCENE_LAYOUT_AGGREGATES,
        )
    )
    is_stale = "true" if force else "made_from <> known OR NOT is_settled"
    scene_states, scene_count, stale_count = checkpoint_with_aggregates(
        joined_digests, "count(*)", f"count_if({is_stale})"
    )
    if stale_count or not scene_count:
        stale_scenes = scene_states.filter(is_stale)
        stale_boxes = (
            boxes
            if stale_count == scene_count
            else filter_boxes_by_scenes(boxes, stale_scenes)
        )
        layouts = stale_scenes.select("scene_id", *SCENE_LAYOUT_AGGREGATES)
        visibility_df = judge(ViewsFromPosition(stale_boxes, position, layouts), rules)
        report_df = checkpoint(visibility_df).selectExpr(
            "*", "concat('scene_', scene_id, '.csv') AS file_name", "box_id AS place"
        )
        report_store.publish(
            stale_scenes,
            union([report_df, stale_scenes.select("file_name")]),
            rf"coalesce({format_box_lines()}, '{HEADER}\n')",
        )
    status_expr = first_matching_label(
        {
            "added": f"known = {_EMPTY_SCENE_CHECKSUM}",
            "emptied": f"made_from = {_EMPTY_SCENE_CHECKSUM}",
            "unchanged": "made_from = known",
            "changed": "true",
        }
    )
    scenes_with_boxes = scene_states.filter(
        f"made_from <> {_EMPTY_SCENE_CHECKSUM} OR known <> {_EMPTY_SCENE_CHECKSUM}"
    )
    return scenes_with_boxes.selectExpr(
        "scene_id", f"{status_expr} AS status", "file_name"
    )


def count_faces(report_store: Shelf) -> DataFrame:
    """Read the published files and count ``faces`` and ``visible_faces`` per ``file_name``, omitting empty reports."""
    report_df = (
        report_store.spark.read.options(**CSV_OPTIONS, pathGlobFilter="scene_*.csv")
        .schema(REPORT_SCHEMA)
        .csv(report_store.path)
    )
    faces_df = report_df.selectExpr("_metadata.file_name", "visible")
    return aggregate(
        faces_df,
        ["file_name"],
        "count(*) AS faces",
        "count_if(visible) AS visible_faces",
    )
