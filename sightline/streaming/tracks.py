"""Streaming jobs that compute visibility for moving viewers as their track points arrive.

Late points are always processed, so there is no watermark: previously seen ids remain in the
state store, where they are hash-partitioned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.faces import face_name, in_mask
from sightline.functions.times import utc_day, utc_hour
from sightline.operators.box_index import BoxIndex
from sightline.operators.faces import explode_faces
from sightline.operators.frames import aggregate, union
from sightline.operators.tracks import POINT_REJECTION_REASON, NearbyFaces, timed_points
from sightline.scratch import checkpoint
from sightline.sources.buckets import BucketedTable
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, clean_points
from sightline.streaming import runner

_BOX_HOUR = ["box_id", "hour_start"]
_DAY_BUCKETS = 2**16


def start_track_visibility(
    points: DataFrame,
    boxes: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append per-point visibility counts to ``point_visibility`` and rejected points to ``dropped_points``."""
    index = BoxIndex(boxes)

    def process_batch(batch_df: DataFrame, part: int) -> None:
        rejected_df = batch_df.selectExpr(
            "*", f"{POINT_REJECTION_REASON} AS reason"
        ).filter("reason IS NOT NULL")
        out.table("dropped_points").append(rejected_df, part)
        valid_df = timed_points(batch_df)
        counts_df = aggregate(
            union(
                [
                    NearbyFaces(valid_df, index).verdicts(),
                    valid_df.selectExpr("*", "0 AS in_range", "0 AS seen"),
                ]
            ),
            ["point_id", "track_id"],
            "sum(bit_count(in_range)) AS faces_in_range",
            "sum(bit_count(seen)) AS seen_faces",
            "count_if(seen <> 0) AS seen_boxes",
        )
        out.table("point_visibility").append(counts_df, part)

    return runner.start(
        clean_points(points).dropDuplicates(["point_id"]),
        process_batch,
        out,
        trigger_interval,
    )


def stream_track_visibility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the track points as a stream and count the nearby faces and boxes visible from each point."""
    out = Output(spark, out_dir)
    points = runner.replay_table(data_dir, "track_points", out, against=["boxes"])
    start_track_visibility(points, read_boxes(spark, data_dir), out).awaitTermination()
    return out.table("point_visibility").all()


def start_current_view(
    points: DataFrame,
    boxes: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the faces in range of each track's latest point into ``current_view``. State is one point per track."""
    index = BoxIndex(boxes)
    latest_df = aggregate(
        timed_points(clean_points(points)),
        ["track_id"],
        "max(struct(recorded_at, point_id, scene_id, x, y, z)) AS latest",
    )

    def process_batch(batch_df: DataFrame, part: int) -> None:
        faces_df = explode_faces(NearbyFaces(batch_df, index).verdicts()).filter(
            in_mask("in_range")
        )
        view_df = faces_df.selectExpr(
            "track_id",
            "point_id",
            "recorded_at",
            "box_id",
            f"{face_name()} AS face",
            f"{in_mask('seen')} AS visible",
        )
        # Add a key-only row per track so the upsert replaces the old view even when no faces are in range.
        out.keyed("current_view", "track_id").upsert(
            union([view_df, batch_df.select("track_id")]), part
        )

    return runner.start(
        latest_df.selectExpr("track_id", "latest.*"),
        process_batch,
        out,
        trigger_interval,
    )


def current_view(out: Output) -> DataFrame:
    """Read the current output of ``start_current_view``."""
    return out.keyed("current_view", "track_id").current().filter("box_id IS NOT NULL")


def stream_current_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the track points as a stream and maintain each moving viewer's latest view for a live display."""
    out = Output(spark, out_dir)
    points = runner.replay_table(data_dir, "track_points", out, against=["boxes"])
    start_current_view(points, read_boxes(spark, data_dir), out).awaitTermination()
    return current_view(out)


def start_box_views_hourly(
    points: DataFrame,
    boxes: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain hourly view counts per box in ``hourly_views``.

    Distinct track counts are not additive, so ``track_views`` stores per-track counts, bucketed by day. Each
    batch merges its counts into the affected days, then recomputes the totals for the affected box-hours.
    """
    index = BoxIndex(boxes)
    track_keys = [*_BOX_HOUR, "track_id"]
    track_views = BucketedTable(
        out.table("track_views"), utc_day("hour_start"), _DAY_BUCKETS
    )

    def process_batch(batch_df: DataFrame, part: int) -> None:
        sightings_df = (
            NearbyFaces(batch_df, index)
            .sightings()
            .selectExpr("*", f"{utc_hour('recorded_at')} AS hour_start")
        )
        counts_df = checkpoint(
            aggregate(sightings_df, track_keys, "count(*) AS points")
        )
        merged_df = track_views.merge(
            counts_df,
            lambda df: aggregate(df, track_keys, "sum(points) AS points"),
            part,
        )
        affected_df = merged_df.join(
            counts_df.selectExpr(*_BOX_HOUR).distinct(), _BOX_HOUR, "left_semi"
        )
        totals_df = aggregate(
            affected_df,
            _BOX_HOUR,
            "sum(points) AS point_count",
            "count(DISTINCT track_id) AS track_count",
        )
        out.keyed("hourly_views", *_BOX_HOUR).upsert(totals_df, part)

    return runner.start(
        timed_points(clean_points(points)).dropDuplicates(["point_id"]),
        process_batch,
        out,
        trigger_interval,
    )


def hourly_views(out: Output) -> DataFrame:
    """Read the current output of ``start_box_views_hourly``."""
    return out.keyed("hourly_views", *_BOX_HOUR).current()


def stream_box_views_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the track points as a stream and count the points and tracks that saw each box per hour."""
    out = Output(spark, out_dir)
    points = runner.replay_table(data_dir, "track_points", out, against=["boxes"])
    start_box_views_hourly(points, read_boxes(spark, data_dir), out).awaitTermination()
    return hourly_views(out)
