"""Streaming import of CSV reports whose lines may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightline.operators import meshes
from sightline.operators.frames import aggregate, top_n_per_group, union
from sightline.operators.skew import join_group_attributes
from sightline.scratch import checkpoint
from sightline.sources import report_csv
from sightline.sources.logs import SortedLog
from sightline.sources.store import Output
from sightline.streaming import runner

_COUNTS = ("visible_meshes", "hidden_meshes", "rejected_lines")


def _merge_file_counts(tallies: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per file. ``line_no`` is the file's first accepted line."""
    return aggregate(
        tallies,
        ["file_id"],
        "coalesce(bool_or(header_ok), false) AS header_ok",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _COUNTS),
        "min(line_no) AS line_no",
    )


def _get_log_by_file_id(out: Output, table_name: str) -> SortedLog:
    return SortedLog(out.table(table_name), "file_id")


def _get_tallies_log(out: Output) -> SortedLog:
    return SortedLog(out.table("tallies"), "file_id", _merge_file_counts)


def _markers(out: Output) -> SortedLog:
    def keep_first_per_file(markers: DataFrame) -> DataFrame:
        return top_n_per_group(markers, ["file_id"], "line_no", 1, "place").drop(
            "place"
        )

    return SortedLog(out.table("markers"), "file_id", keep_first_per_file)


def start_report_import(
    lines: DataFrame, out: Output, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append incoming lines to ``meshes`` or ``rejected_lines``, and update ``tallies`` and ``markers``.

    A line that arrives before its header is buffered in ``waiting_lines`` and imported by the micro-batch containing
    the header. Each micro-batch writes only its new rows to each table and looks up only the headers of its own files.
    """
    headers_log = _get_log_by_file_id(out, "headers")
    pending_log = _get_log_by_file_id(out, "waiting_lines")
    tallies_log = _get_tallies_log(out)
    markers_log = _markers(out)

    def process_batch(batch_df: DataFrame, part: int) -> None:
        new_headers = report_csv.read_headers(batch_df)
        data_lines = batch_df.filter("line_no > 1")
        headers_log.append(new_headers, part)
        if pending_log.table.parts():
            data_lines = data_lines.unionByName(
                pending_log.of_keys(new_headers, before=part)
            )
        parsed_df = checkpoint(
            report_csv.parse_lines(data_lines, headers_log.of_keys(batch_df))
        )
        valid_df = report_csv.accepted(parsed_df)
        invalid_df = report_csv.rejected(parsed_df)
        rejected_df = invalid_df.filter("reason <> 'no_header'")
        out.table("meshes").append(
            meshes.face_meshes(valid_df, ["file_id", "line_no"]), part
        )
        out.table("rejected_lines").append(rejected_df, part)
        pending_log.append(
            invalid_df.filter("reason = 'no_header'").drop("reason"), part
        )
        markers_log.append(meshes.markers(meshes.first_positions(valid_df)), part)
        partial_counts = [
            batch_df.select("file_id"),
            new_headers,
            valid_df.selectExpr(
                "*",
                "bigint(visible) AS visible_meshes",
                "bigint(NOT visible) AS hidden_meshes",
            ),
            rejected_df.selectExpr("file_id", "1L AS rejected_lines"),
        ]
        tallies_log.append(_merge_file_counts(union(partial_counts)), part)

    return runner.start(
        lines.dropDuplicates(["file_id", "line_no"]),
        process_batch,
        out,
        trigger_interval,
    )


def _get_pending_lines(out: Output) -> DataFrame:
    first_uncommitted_part = out.table("tallies").next_part()
    lines, headers = (
        _get_log_by_file_id(out, name).all(before=first_uncommitted_part)
        for name in ("waiting_lines", "headers")
    )
    unmatched_df = join_group_attributes(
        lines, headers.select("file_id", "header_ok"), ["file_id"], "left"
    ).filter("header_ok IS NULL")
    return unmatched_df.selectExpr(*lines.columns, "'no_header' AS reason")


def read_quarantined_lines(out: Output) -> DataFrame:
    """Return the lines rejected so far, including those whose header has not arrived."""
    return union([out.table("rejected_lines").all(), _get_pending_lines(out)])


def read_file_markers(out: Output) -> DataFrame:
    """Return one viewer marker per file. The marker is updated if an earlier line arrives late."""
    return _markers(out).all()


def read_file_tallies(out: Output) -> DataFrame:
    """Return the current import counts per file. Lines still waiting for a header count as rejected."""
    pending_counts = _get_pending_lines(out).selectExpr(
        "file_id", "1L AS rejected_lines"
    )
    totals = _merge_file_counts(union([_get_tallies_log(out).all(), pending_counts]))
    return totals.selectExpr(
        "file_id", "header_ok", *_COUNTS, "line_no AS marker_line_no"
    )


def stream_report_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the report lines as a stream, store their meshes, and return the import counts per file."""
    out = Output(spark, out_dir)
    start_report_import(
        runner.replay_table(data_dir, "report_lines", out), out
    ).awaitTermination()
    return read_file_tallies(out)
