"""Jobs that parse, normalise, validate and diff CSV reports previously exported by users."""

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import exports
from sightline.plans.common import report_rows
from sightline.scratch import checkpoint
from sightline.settings import partitions
from sightline.sources import report_csv
from sightline.sources.archive import ReportArchive
from sightline.sources.store import Output
from sightline.sources.tables import read_table


def read_report_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse exported reports into typed rows by header name. Writes ``rejected_lines`` with rejection reasons."""
    parsed = checkpoint(
        report_csv.parse_reports(read_table(spark, data_dir, "report_lines"))
    )
    Output(spark, out_dir).table("rejected_lines").replace(report_csv.rejected(parsed))
    return report_csv.accepted(parsed)


def distinct_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each report, returning each row's first line number and occurrence count."""
    return exports.distinct_faces(report_rows(spark, data_dir))


def write_report_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-export every report in canonical form: deduplicated, sorted and with the standard columns.

    Writes the ``reports`` CSV output, where ``ReportArchive`` can look up each report by ``file_id``.
    """
    rows = checkpoint(exports.canonicalize_rows(report_rows(spark, data_dir)))
    sorted_rows = rows.repartitionByRange(
        partitions(rows), "file_id", "row_no"
    ).sortWithinPartitions("file_id", "row_no")
    ReportArchive(Output(spark, out_dir), "file_id").replace(sorted_rows)
    return rows


def report_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct boxes from exported reports, flagging those with missing or inconsistent faces."""
    return exports.recover_boxes(report_rows(spark, data_dir))


def report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute visibility from each report's own geometry to find stored flags that match neither rule set."""
    return exports.recompute_visibility(
        checkpoint(report_rows(spark, data_dir))
    ).selectExpr(
        "file_id",
        "line_no",
        "box_id",
        "face",
        "visible AS stored_visible",
        "visible_both",
        "visible_los",
        "visible NOT IN (visible_both, visible_los) AS unsupported",
    )


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each export of a model against the previous one, listing faces added, removed, revealed or hidden."""
    return exports.diff_consecutive_exports(
        report_rows(spark, data_dir), read_table(spark, data_dir, "report_files")
    )
