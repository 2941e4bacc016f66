"""Tests that large reports are compressed losslessly. All test data, including any corrupt files, is synthetic."""

import gzip
from pathlib import Path

import pytest

from sightline.operators.views import Views
from sightline.operators.visibility import OcclusionRules, judge
from sightline.plans import reports
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_viewers
from tests.comparing import assert_same_rows
from tests.costs import villages
from tests.tables import write_tables
from tests.test_report_csv import read_csv_lines


@pytest.fixture(scope="module")
def packing_spark(spark):
    """Return a session with a row threshold low enough that even small reports are compressed."""
    session = spark.newSession()
    session.conf.set("spark.sightline.plainReportRows", 100)
    return session


@pytest.fixture
def village_dir(tmp_path) -> str:
    return write_tables(tmp_path / "in", **villages(20))


def report_files(spark, out_dir: str) -> list[Path]:
    return sorted(
        Path(Output(spark, out_dir).csv("report").latest_folder()).glob("part-*")
    )


def test_large_report_is_compressed_losslessly(
    spark, packing_spark, village_dir, out_dir
):
    reports.visibility_from_viewers(spark, village_dir, out_dir)
    uncompressed_lines = read_csv_lines(Output(spark, out_dir).csv("report"))
    reports.visibility_from_viewers(packing_spark, village_dir, out_dir)
    (compressed_file,) = report_files(spark, out_dir)
    assert compressed_file.stat().st_size < sum(map(len, uncompressed_lines)) / 5
    assert (
        gzip.decompress(compressed_file.read_bytes()).decode().splitlines()
        == uncompressed_lines
    )


def test_rows_for_each_box_share_one_partition(spark, village_dir, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    report = reports.visibility_from_viewers(session, village_dir, out_dir)
    box_partitions = set(
        report.selectExpr("box_id", "spark_partition_id() AS task").collect()
    )
    assert (
        len(box_partitions) == 20 * 25 and len({row.task for row in box_partitions}) > 1
    )


def test_partitioning_by_box_preserves_results_for_null_or_duplicate_ids(
    spark, village_dir
):
    boxes = read_boxes(spark, village_dir).selectExpr(
        "nullif(box_id % 20, 0) AS box_id", "* EXCEPT (box_id)"
    )
    viewers = read_viewers(spark, village_dir).selectExpr(
        "nullif(viewer_id, 1) AS viewer_id", "* EXCEPT (viewer_id)"
    )
    views = Views(boxes, viewers)
    expected = judge(views, OcclusionRules.BOTH)
    assert_same_rows(
        judge(views, OcclusionRules.BOTH, by_box=True)
        .select(expected.columns)
        .toArrow(),
        expected.toArrow(),
    )
