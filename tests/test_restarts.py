"""Jobs that persist output can be interrupted and rerun without data loss or duplicates."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sightline.catalogue import JOBS
from sightline.plans import box_tables, requests
from sightline.sources.archive import ReportArchive
from sightline.sources.buckets import BucketedTable
from sightline.sources.store import KeyedTable, Output, Table
from sightline.sources.tables import read_boxes, read_viewers
from sightline.streaming import reports, runner, tracks
from tests.comparing import assert_same_rows, run_sql, get_job_sql
from tests.tables import START_TIME, UNIT_BOX, to_arrow_table, at, write_tables

# The (table, part) write at which to inject a failure into each job.
STOP_POINTS = {
    "stream_report_refresh": ("verdicts", 2),
    "stream_viewer_reports": ("report", 2),
    "stream_track_visibility": ("point_visibility", 2),
    "stream_current_view": ("current_view", 2),
    "stream_box_views_hourly": ("hourly_views", 2),
    "stream_report_import": ("tallies", 2),
    "append_boxes": ("boxes", 1),
    "replace_scene_boxes": ("boxes", 1),
    "merge_box_edits": ("boxes", 1),
    "run_view_requests": ("finished_runs", 0),
}


@pytest.fixture(scope="module")
def stopped_while_writing():
    """Yield a context manager that fails one write after its files are written but before they are committed."""
    original_publish = Table.publish
    failing_paths = set()

    def publish_with_injected_failure(self, write, part=None, note=None):
        def write_and_maybe_fail(folder: str) -> None:
            write(folder)
            if folder.rsplit("-", 1)[0] in failing_paths:
                raise RuntimeError("stopped on purpose")

        original_publish(self, write_and_maybe_fail, part, note)

    @contextmanager
    def inject_failure(out_dir: str, table: str, part: int):
        failing_paths.add(folder := f"{out_dir}/{table}/{part:08d}")
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        failing_paths.remove(folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", publish_with_injected_failure)
        yield inject_failure


@pytest.fixture(scope="module")
def resumed(side_by_side, stopped_while_writing, spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("resumed")

    def interrupt_resume_and_rerun(job_name: str):
        out = Output(spark, folder / job_name)
        with stopped_while_writing(out.path, *STOP_POINTS[job_name]):
            JOBS[job_name](spark, awkward_dir, out.path)
        table = out.table(STOP_POINTS[job_name][0])
        return [
            (JOBS[job_name](spark, awkward_dir, out.path).toArrow(), table.parts())
            for _ in range(2)
        ]

    return side_by_side("resumed", interrupt_resume_and_rerun)


@pytest.mark.parametrize("name", STOP_POINTS)
def test_interrupted_job_resumes_and_rerun_is_idempotent(resumed, awkward_dir, name):
    (rows, parts), (rerun_rows, rerun_parts) = resumed[(name,)].result()
    assert_same_rows(rows, run_sql(get_job_sql(name), awkward_dir))
    assert_same_rows(rerun_rows, rows)
    assert rerun_parts == parts


def test_replay_accepts_appended_rows_and_rejects_other_changes(
    spark, tmp_path, out_dir
):
    boxes = [(1, 1, *UNIT_BOX), (2, 1, *UNIT_BOX)]
    viewers = [(1, 1, 3, 3, 5), (2, 1, 9, 9, 9)]

    def run(box_count: int, viewer_count: int) -> list[int]:
        folder = tmp_path / f"{box_count}-{viewer_count}"
        data_dir = write_tables(
            folder, boxes=boxes[:box_count], viewers=viewers[:viewer_count]
        )
        return sorted(
            row.viewer_id
            for row in reports.stream_viewer_reports(spark, data_dir, out_dir).collect()
        )

    assert run(1, 1) == [1] * 6
    assert run(1, 2) == [1] * 6 + [2] * 6
    with pytest.raises(ValueError, match="other boxes"):
        run(2, 2)
    with pytest.raises(ValueError, match="no longer has"):
        run(1, 1)


def test_bucketed_merge_bounds_files_read_and_retains_late_rows(spark, out_dir):
    totals = BucketedTable(Output(spark, out_dir).table("totals"), "day", 1024)
    files_read = []

    def sum_points_by_day(df):
        files_read.append(len(df.inputFiles()))
        return df.groupBy("day").sum("points").toDF("day", "points")

    for part in range(1, 31):
        totals.merge(
            spark.sql(f"SELECT explode(array({part}, 1)) AS day, 1L AS points"),
            sum_points_by_day,
            part,
        )
    assert max(files_read) == 1
    assert dict(totals.read().collect()) == dict.fromkeys(range(2, 31), 1) | {1: 31}


def test_writes_one_report_per_run_when_queue_grows_after_failure(
    stopped_while_writing, spark, tmp_path, out_dir
):
    runs = [
        (1, 1, None, None, None, None, START_TIME),
        (2, 1, "los", *"0x0", START_TIME),
        (3, 1, "los", *"999", START_TIME),
    ]
    initial_dir, extended_dir = (
        write_tables(tmp_path / str(n), boxes=[(1, 1, *UNIT_BOX)], view_runs=runs[:n])
        for n in (2, 3)
    )
    with stopped_while_writing(out_dir, "finished_runs", 0):
        requests.run_view_requests(spark, initial_dir, out_dir)
    requests.run_view_requests(spark, extended_dir, out_dir)
    finished_df = (
        Output(spark, out_dir)
        .table("finished_runs")
        .all()
        .select("run_id", "faces", "reason")
    )
    assert sorted(map(tuple, finished_df.collect())) == [
        (1, 6, None),
        (2, None, "bad_viewer_y"),
        (3, 6, None),
    ]
    archive = ReportArchive(Output(spark, out_dir), "run_id")
    assert [archive.find(run_id).count() for run_id in (1, 2, 3)] == [6, 0, 6]
    assert archive.reports.all().count() == 12


def test_keyed_table_reads_are_consistent_across_snapshots(spark, out_dir):
    table = KeyedTable(
        Output(spark, out_dir).table("rows"), ["id"], parts_per_snapshot=2
    )
    for part in range(6):
        table.upsert(spark.range(part, 7).selectExpr("id", f"{part} AS written"))
    for before in range(1, 7):
        assert sorted(map(tuple, table.current(before).collect())) == [
            (i, min(i, before - 1)) for i in range(7)
        ]
    assert not any("/rows/00000000" in path for path in table.current().inputFiles())


def test_rejected_uploads_preserve_raw_text(spark, tmp_path, out_dir):
    uploads = [
        (1, 1, 1, *"000111", START_TIME),
        (1, 2, 1, "0", "1,5", "n/a", "1", None, "1", START_TIME),
    ]
    data_dir = write_tables(tmp_path / "in", box_uploads=uploads * 2)
    for _ in range(2):
        box_tables.load_boxes(spark, data_dir, out_dir)
    out = Output(spark, out_dir)
    assert [row[4:] for row in out.table("boxes").latest().collect()] == [UNIT_BOX]
    assert [row[4:] for row in out.table("rejected_uploads").latest().collect()] == [
        (*uploads[1][3:9], "y_min")
    ]


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_load_viewers_rejects_duplicate_or_null_primary_key(spark, tmp_path, ids):
    with pytest.raises(ValueError, match="filled and unique"):
        box_tables.load_viewers(
            spark,
            write_tables(
                tmp_path, viewers=[(viewer_id, 1, 0, 0, 0) for viewer_id in ids]
            ),
        )


def test_load_viewers_rejects_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table("viewers", []).drop_columns("z"), tmp_path / "viewers.parquet"
    )
    with pytest.raises(ValueError, match="z double"):
        box_tables.load_viewers(spark, str(tmp_path))


def stream_rows_one_by_one(
    spark, landing_dir: Path, table: str, rows: list[tuple], start_query
):
    """Write each row as a file and run the query to completion, yielding after each so the caller can inspect output."""
    landing_dir.mkdir()
    for i, row in enumerate(rows):
        pq.write_table(to_arrow_table(table, [row]), landing_dir / f"{i}.parquet")
        start_query(
            runner.read_parquet_stream(spark, str(landing_dir), table, 1)
        ).awaitTermination()
        yield


def test_late_update_does_not_undo_delete(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", boxes=[(1, 1, *UNIT_BOX)], viewers=[(1, 1, 3, 3, 5)]
    )
    out = Output(spark, out_dir)
    edits = [
        (1, 1, 1, "delete", *[None] * 6, at(5), START_TIME),
        (2, 1, 1, "update", *UNIT_BOX, at(1), START_TIME),
    ]

    def start_query(stream_df):
        return reports.start_report_refresh(
            stream_df, read_boxes(spark, data_dir), read_viewers(spark, data_dir), out
        )

    batches = stream_rows_one_by_one(
        spark, tmp_path / "landing", "box_edits", edits, start_query
    )
    assert [reports.read_current_verdicts(out).count() for _ in batches] == [0, 0]


def test_current_view_ignores_late_points_and_can_become_empty(
    spark, tmp_path, out_dir
):
    boxes_df = read_boxes(
        spark, write_tables(tmp_path / "in", boxes=[(1, 1, *UNIT_BOX)])
    )
    out = Output(spark, out_dir)
    points = [
        (2, 1, 1, 3, 3, 5, at(5), START_TIME),
        (1, 1, 1, 2, 2, 5, at(1), START_TIME),
        (3, 1, 1, 99, 3, 5, at(9), START_TIME),
    ]
    batches = stream_rows_one_by_one(
        spark,
        tmp_path / "landing",
        "track_points",
        points,
        lambda stream_df: tracks.start_current_view(stream_df, boxes_df, out),
    )
    assert [
        [row.point_id for row in tracks.current_view(out).collect()] for _ in batches
    ] == [[2] * 6, [2] * 6, []]
