"""Tests for the command-line interface."""

from sightline import cli
from sightline.catalogue import JOBS
from sightline.sources.store import Output
from tests.tables import UNIT_BOX, write_tables


def test_runs_job_with_options(spark, tmp_path, out_dir, capsys):
    data_dir = write_tables(tmp_path / "in", boxes=[(1, 1, *UNIT_BOX)])
    cli.main(
        [
            "visibility_at",
            "--data-dir",
            data_dir,
            "--out-dir",
            out_dir,
            "--position",
            "0.5",
            "0.5",
            "-5",
        ],
        spark,
    )
    result = spark.read.parquet(capsys.readouterr().out.strip())
    assert {row.face for row in result.collect() if row.visible} == {"top", "bottom"}
    assert Output(spark, out_dir).csv("report").latest().count() == 6


def test_writes_result_table_for_job_without_own_outputs(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", boxes=[(1, 1, *UNIT_BOX)])
    cli.main(
        [
            "height_grid",
            "--data-dir",
            data_dir,
            "--out-dir",
            out_dir,
            "--cell-size",
            "0.01",
        ],
        spark,
    )
    assert Output(spark, out_dir).table("result").latest().count() == 100 * 100


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
