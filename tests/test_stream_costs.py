"""Micro-batch I/O stays bounded regardless of table size and the number of previous batches."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sightline.settings import BROADCAST_ROWS, FILE_ROWS
from sightline.sources.logs import SortedLog
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_viewers
from sightline.streaming import imports, reports, runner
from tests.comparing import assert_same_rows, run_sql, get_job_sql
from tests.tables import REPORT_HEADER, START_TIME, to_arrow_table, at, write_tables
from tests.test_belts import create_session
from tests.test_report_csv import line

NUM_BATCHES = 30


def create_micro_batch_stream(
    spark, folder: Path, table: str, batches: list[list[tuple]]
):
    """Create a file stream with one micro-batch per list of rows."""
    folder.mkdir()
    for i, rows in enumerate(batches):
        pq.write_table(to_arrow_table(table, rows), folder / f"{i}.parquet")
        os.utime(folder / f"{i}.parquet", (1000 + i, 1000 + i))
    return runner.read_parquet_stream(spark, str(folder), table, 1)


def measure_bytes_by_part(out: Output) -> Counter:
    bytes_by_part = Counter()
    for file in Path(out.path).glob("*/*-*/*.parquet"):
        bytes_by_part[int(file.parent.name[:8])] += file.stat().st_size
    return bytes_by_part


def make_random_box(rng: random.Random) -> tuple:
    x = rng.randrange(-400, 400) / 8
    y = rng.randrange(-400, 400) / 8
    return x, y, 0, x + rng.randint(1, 9), y + rng.randint(1, 9), rng.randint(1, 9)


def refresh_in_batches(spark, folder: Path, out: Output) -> tuple:
    rng = random.Random(0)
    edited_box_ids = [rng.randrange(0, 60_000, 500) for _ in range(8 * NUM_BATCHES)]
    edits = [
        (
            i,
            box_id,
            box_id // 3 + i % 2,
            "update" if i % 7 else "delete",
            *make_random_box(rng),
            at(i % 50),
            START_TIME,
        )
        for i, box_id in enumerate(edited_box_ids)
    ]
    data_dir = write_tables(
        folder,
        boxes=[(i, i // 3, *make_random_box(rng)) for i in range(60_000)],
        viewers=[
            (scene_id, scene_id, 0, 0, 2)
            for scene_id in {edit[2] for edit in edits} | set(range(1000))
        ],
        box_edits=edits,
    )
    stream_df = create_micro_batch_stream(
        spark,
        folder / "landing",
        "box_edits",
        [edits[i::NUM_BATCHES] for i in range(NUM_BATCHES)],
    )
    boxes_df = read_boxes(spark, data_dir)
    viewers_df = read_viewers(spark, data_dir)
    reports.start_report_refresh(
        stream_df, boxes_df, viewers_df, out
    ).awaitTermination()
    return reports.read_current_verdicts(out).toArrow(), data_dir


def import_in_batches(spark, folder: Path, out: Output) -> tuple:
    def make_file_lines(file_id: int) -> list[tuple]:
        return [
            (file_id, 1, REPORT_HEADER),
            (file_id, 2, line(x1=str(file_id**0.5))),
            (file_id, 3, "made-up junk"),
        ]

    rng = random.Random(0)
    backlog = [
        row
        for file_id in range(60_000)
        for row in make_file_lines(file_id)[file_id % 2 :]
    ]
    updated_file_ids = rng.sample(range(60_000), 4 * NUM_BATCHES)
    late_rows = [
        row
        for file_id in updated_file_ids
        for row in (*make_file_lines(file_id), (file_id, 4, line()))
    ]
    rng.shuffle(late_rows)
    stream_df = create_micro_batch_stream(
        spark,
        folder / "landing",
        "report_lines",
        [backlog, *(late_rows[i::NUM_BATCHES] for i in range(NUM_BATCHES))],
    )
    imports.start_report_import(stream_df, out).awaitTermination()
    return imports.read_file_tallies(out).toArrow(), write_tables(
        folder, report_lines=backlog + late_rows
    )


STREAM_RUNNERS = {
    "stream_report_refresh": refresh_in_batches,
    "stream_report_import": import_in_batches,
}


@pytest.fixture(scope="module")
def streamed(side_by_side, spark, tmp_path_factory):
    folders = {
        job_name: tmp_path_factory.mktemp(job_name) for job_name in STREAM_RUNNERS
    }

    def run(job_name: str) -> tuple:
        session = create_session(spark, {"spark.sql.shuffle.partitions": 1})
        out = Output(session, folders[job_name] / "out")
        return *STREAM_RUNNERS[job_name](
            session, folders[job_name], out
        ), measure_bytes_by_part(out)

    return side_by_side("streamed", run)


@pytest.mark.parametrize("name", STREAM_RUNNERS)
def test_small_batches_of_scattered_keys_have_bounded_write_amplification(
    streamed, name
):
    result, data_dir, bytes_by_part = streamed[(name,)].result()
    assert_same_rows(result, run_sql(get_job_sql(name), data_dir))
    initial_bytes, *batch_bytes = (
        bytes_by_part[part] for part in sorted(bytes_by_part)
    )
    assert (
        len(batch_bytes) == NUM_BATCHES and sorted(batch_bytes)[-2] < initial_bytes / 20
    )
    assert sum(batch_bytes[-5:]) < 1.5 * sum(batch_bytes[:5])


def test_viewer_batch_prunes_files_by_scene(spark, tmp_path, out_dir, monkeypatch):
    session = create_session(spark, {FILE_ROWS.key: 100})
    rng = random.Random(0)
    boxes = [(i, i % 200 if i % 3 else 77, *make_random_box(rng)) for i in range(3000)]
    views_cls, files_by_batch = reports.Views, []
    monkeypatch.setattr(
        reports,
        "Views",
        lambda *args: files_by_batch.append(args[0].inputFiles()) or views_cls(*args),
    )
    stream_df = create_micro_batch_stream(
        session,
        tmp_path / "landing",
        "viewers",
        [[(1, 4, 0, 0, 2), (2, 190, 0, 0, 2)], [(3, 77, 0, 0, 2)]],
    )
    out = Output(session, out_dir)
    boxes_df = read_boxes(session, write_tables(tmp_path, boxes=boxes))
    reports.start_viewer_reports(stream_df, boxes_df, out).awaitTermination()
    for files, scene_ids in zip(files_by_batch, ({4, 190}, {77}), strict=True):
        assert all(
            scene_ids & set(pq.read_table(file)["scene_id"].to_pylist())
            for file in files
        )
    assert len(files_by_batch[0]) <= 4 < len(files_by_batch[1]) < 15
    assert out.table("report").all().count() == 6 * sum(
        box[1] in (4, 190, 77) for box in boxes
    )


@pytest.mark.parametrize("most_keys", [1000, 0], ids=["few keys", "too many to list"])
def test_sorted_log_reads_are_consistent_across_compaction(spark, out_dir, most_keys):
    session = create_session(spark, {BROADCAST_ROWS.key: most_keys})
    table = Output(session, out_dir).table("log")
    log = SortedLog(table, "id", lambda df: df.groupBy("id").sum("n").toDF("id", "n"))
    for part in range(11):
        log.append(
            session.sql(f"SELECT explode(array(0L, {part}L)) AS id, 1L AS n"), part
        )
    assert dict(log.all().collect()) == dict.fromkeys(range(11), 1) | {0: 12}
    assert len(log.all().inputFiles()) == 4
    for before in (8, 9, 10):
        assert dict(log.of_keys(session.range(2), before).collect()) == {
            0: before + 1,
            1: 1,
        }
