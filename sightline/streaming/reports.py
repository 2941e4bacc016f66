"""Incremental updates to the standard report as viewers are added and boxes are edited."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightline.operators import edits
from sightline.operators.frames import aggregate, union
from sightline.operators.skew import join_group_attributes
from sightline.operators.views import Views
from sightline.operators.visibility import OcclusionRules, flatten_report, judge
from sightline.scratch import checkpoint
from sightline.sources.logs import SortedLog
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_viewers, tidy_viewers
from sightline.streaming import runner


def _write_range_partitioned(df: DataFrame, out: Output, table_name: str) -> SortedLog:
    """Write a static table once, range-partitioned by ``scene_id``, and return its log."""
    log = SortedLog(out.table(table_name), "scene_id")
    log.append(df, part=0)
    return log


def start_viewer_reports(
    viewers: DataFrame,
    boxes: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compute visibility for each incoming viewer against its whole scene, and append the rows to ``report``.

    The first run writes the boxes to ``scene_boxes``, so each micro-batch reads only the files for its own scenes.
    """
    boxes_by_scene = _write_range_partitioned(boxes, out, "scene_boxes")

    def process_batch(batch_df: DataFrame, part: int) -> None:
        visibility_df = judge(
            Views(boxes_by_scene.of_keys(batch_df), batch_df), OcclusionRules.BOTH
        )
        out.table("report").append(flatten_report(visibility_df, "viewer_id"), part)

    return runner.start(tidy_viewers(viewers), process_batch, out, trigger_interval)


def stream_viewer_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the viewers as a stream, appending each viewer's visibility results to the ``report`` table."""
    out = Output(spark, out_dir)
    viewers = runner.replay_table(data_dir, "viewers", out, against=["boxes"])
    start_viewer_reports(viewers, read_boxes(spark, data_dir), out).awaitTermination()
    return out.table("report").all()


def _get_box_versions_log(out: Output) -> SortedLog:
    return SortedLog(
        out.table("boxes"),
        "box_id",
        lambda versions: edits.keep_latest_by_key(versions, "box_id"),
    )


def _get_verdicts_log(out: Output) -> SortedLog:
    def keep_latest_per_scene(visibility_df: DataFrame) -> DataFrame:
        latest_parts = aggregate(visibility_df, ["scene_id"], "max(part) AS part")
        return join_group_attributes(
            visibility_df, latest_parts, ["scene_id", "part"]
        ).select(*visibility_df.columns)

    return SortedLog(
        out.table("verdicts"), "scene_id", keep_latest_per_scene, read_whole=True
    )


def start_report_refresh(
    edit_stream: DataFrame,
    boxes: DataFrame,
    viewers: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming edits into ``boxes``, and recompute ``verdicts`` for the affected scenes.

    Boxes are stored in two logs: ``boxes``, keyed by id, and ``scene_boxes``, keyed by scene. Each micro-batch writes
    only its own changes and the affected scenes' results, and reads only files that may contain those boxes and scenes.
    """
    boxes_by_id = _get_box_versions_log(out)
    verdicts_log = _get_verdicts_log(out)
    viewers_by_scene = _write_range_partitioned(viewers, out, "scene_viewers")
    boxes_by_scene = SortedLog(
        out.table("scene_boxes"),
        "scene_id",
        lambda df: edits.keep_latest_by_key(df, "scene_id", "box_id"),
    )
    for log in (boxes_by_id, boxes_by_scene):
        log.append(edits.to_base_versions(boxes), part=0)
    multi_scene_flags = aggregate(
        viewers, ["viewer_id"], "min(scene_id) < max(scene_id) AS in_two_scenes"
    )
    build_views = partial(
        Views, marked_in_place=multi_scene_flags.filter("in_two_scenes").isEmpty()
    )
    if not verdicts_log.table.parts():
        verdicts_log.append(
            judge(build_views(boxes, viewers), OcclusionRules.BOTH).selectExpr(
                "*", "0L AS part"
            ),
            part=0,
        )

    def process_batch(batch_df: DataFrame, part: int) -> None:
        out.table("invalid_edits").append(edits.invalid_edits(batch_df), part)
        changes = checkpoint(
            edits.filter_newer_than_stored(
                edits.get_latest_versions(batch_df),
                boxes_by_id.of_keys(batch_df, before=part),
            )
        )
        boxes_by_id.append(changes.drop("former_scene_id"), part)
        boxes_by_scene.append(edits.to_scene_changes(changes), part)
        affected_scenes = edits.get_affected_scenes(changes)
        active_boxes = checkpoint(
            edits.get_active_boxes(boxes_by_scene.of_keys(affected_scenes))
        )
        visibility_df = judge(
            build_views(active_boxes, viewers_by_scene.of_keys(affected_scenes)),
            OcclusionRules.BOTH,
        )
        # A row with only a scene id acts as a tombstone, superseding old results even if the scene has no boxes left.
        verdicts_log.append(
            union([visibility_df, affected_scenes]).selectExpr("*", f"{part}L AS part"),
            part,
        )

    return runner.start(
        edit_stream.dropDuplicates(["edit_id"]), process_batch, out, trigger_interval
    )


def read_current_boxes(out: Output) -> DataFrame:
    """Return the current boxes maintained by ``start_report_refresh``."""
    return edits.get_active_boxes(_get_box_versions_log(out).all())


def read_current_verdicts(out: Output) -> DataFrame:
    """Return the current visibility results from ``start_report_refresh``, one row per viewer and face."""
    visibility_df = _get_verdicts_log(out).all().filter("box_id IS NOT NULL")
    report_df = flatten_report(visibility_df, "scene_id", "viewer_id")
    return report_df.selectExpr("scene_id", "viewer_id", "box_id", "face", "visible")


def stream_report_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the box edits as a stream, keeping the ``boxes`` and ``verdicts`` tables up to date."""
    out = Output(spark, out_dir)
    edit_stream = runner.replay_table(
        data_dir, "box_edits", out, against=["boxes", "viewers"]
    )
    start_report_refresh(
        edit_stream, read_boxes(spark, data_dir), read_viewers(spark, data_dir), out
    ).awaitTermination()
    return read_current_verdicts(out)
