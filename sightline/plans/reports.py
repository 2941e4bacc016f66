"""Jobs that build the standard report: the visibility of every box face, exported as CSV."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import BOX_COORDINATES
from sightline.operators import visibility
from sightline.operators.faces import Position
from sightline.operators.numbering import with_row_number
from sightline.operators.views import ViewsFromPosition
from sightline.operators.visibility import OcclusionRules, judge
from sightline.plans.common import (
    DEFAULT_POSITION,
    load_distinct_views,
    write_report,
    load_stored_boxes,
)
from sightline.scratch import checkpoint
from sightline.sources.store import Output
from sightline.sources.tables import read_table, tidy_boxes
from sightline.sources.uploads import ParsedUploads


def _build_report_from_position(
    boxes: DataFrame, position: Position, rules: OcclusionRules, out: Output
) -> DataFrame:
    views = ViewsFromPosition(boxes, position, tallied=True)
    visibility_df = checkpoint(judge(views, rules))
    write_report(out, visibility_df, views.pair_count)
    return visibility.flatten_report(visibility_df)


def visibility_from_viewers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scene: int | None = None,
) -> DataFrame:
    """Compute face visibility under both rules from each stored viewer position, for one scene or all scenes.

    Writes the CSV ``report`` and returns its rows with ``viewer_id``.
    """
    views = load_distinct_views(spark, data_dir, scene, tallied=True)
    visibility_df = checkpoint(judge(views, OcclusionRules.BOTH, by_box=True))
    write_report(
        Output(spark, out_dir), visibility_df, views.pair_count, several_eyes=True
    )
    return visibility.flatten_report(visibility_df, "viewer_id")


def visibility_at(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    position: Position = DEFAULT_POSITION,
    scene: int | None = None,
) -> DataFrame:
    """Write the CSV ``report`` of face visibility from one position under both rules, for one or all scenes."""
    return _build_report_from_position(
        load_stored_boxes(spark, data_dir, scene),
        position,
        OcclusionRules.BOTH,
        Output(spark, out_dir),
    )


def visibility_los_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    position: Position = DEFAULT_POSITION,
    scene: int | None = None,
) -> DataFrame:
    """Write the CSV ``report`` of face visibility from one position by line of sight only, for one or all scenes."""
    boxes = load_stored_boxes(spark, data_dir, scene)
    return _build_report_from_position(
        boxes, position, OcclusionRules.LINE_OF_SIGHT, Output(spark, out_dir)
    )


def flatten_report(
    spark: SparkSession,
    data_dir: str,
    position: Position = DEFAULT_POSITION,
    scene: int | None = None,
) -> DataFrame:
    """Return the report for one position as a flat, unsorted DataFrame with ``scene_id``, without writing it."""
    visibility_df = judge(
        ViewsFromPosition(load_stored_boxes(spark, data_dir, scene), position),
        OcclusionRules.BOTH,
    )
    return visibility.flatten_report(visibility_df, "scene_id")


def order_report(
    spark: SparkSession,
    data_dir: str,
    position: Position = DEFAULT_POSITION,
    scene: int | None = None,
) -> DataFrame:
    """Return the report for one position sorted by box and face, for writing to a custom sink."""
    views = ViewsFromPosition(
        load_stored_boxes(spark, data_dir, scene), position, tallied=True
    )
    return visibility.order_report(
        checkpoint(judge(views, OcclusionRules.BOTH)), views.pair_count
    )


def rebuild_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    position: Position = DEFAULT_POSITION,
) -> DataFrame:
    """Build a report from raw uploads, treating each upload as a scene with box IDs starting at 1.

    Writes ``rejected_uploads``, the numbered ``boxes`` and the CSV ``report``.
    """
    out = Output(spark, out_dir)
    uploads = ParsedUploads(read_table(spark, data_dir, "box_uploads"))
    out.table("rejected_uploads").replace(uploads.rejected())
    boxes_table = out.table("boxes")
    numbered_boxes = with_row_number(
        uploads.accepted(), ["upload_id"], ["row_no"], "id"
    )
    boxes_table.replace(
        numbered_boxes.selectExpr("id", "upload_id AS scene_id", *BOX_COORDINATES)
    )
    views = ViewsFromPosition(tidy_boxes(boxes_table.latest()), position, tallied=True)
    visibility_df = checkpoint(
        judge(views, OcclusionRules.BOTH).withColumnRenamed("scene_id", "upload_id")
    )
    write_report(out, visibility_df, views.pair_count, "upload_id")
    return visibility.flatten_report(visibility_df, "upload_id")
