"""Rows per task stay constant as tables grow, even when the session configures few shuffle partitions."""

import pytest

from sightline.catalogue import JOBS
from sightline.settings import (
    TASK_ROWS,
    tune_shuffle_partitions,
    increase_shuffle_partitions,
    partitions,
)
from tests.costs import measure_shuffle_cost, villages
from tests.tables import START_TIME, at, write_tables
from tests.test_belts import create_session

# Use one shuffle partition and prevent AQE coalescing so that a few hundred rows simulate a full-size task.
SMALL_TASKS_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    TASK_ROWS.key: 400,
}


@pytest.fixture(scope="module")
def two_sizes(tmp_path_factory) -> list[str]:
    def make_tables(scene_count: int) -> dict:
        edits = [
            (i, 25 * i, i, "update", 0, 0, 0, 3, 3, 9, at(i), START_TIME)
            for i in range(scene_count)
        ]
        points = [
            (i, i // 2, i // 2, 7.5 + i % 2, 7.5, 6, at(i), START_TIME)
            for i in range(2 * scene_count)
        ]
        return villages(scene_count) | {"box_edits": edits, "track_points": points}

    return [
        write_tables(tmp_path_factory.mktemp("villages"), **make_tables(scene_count))
        for scene_count in (8, 48)
    ]


@pytest.fixture(scope="module")
def costs(side_by_side, spark, two_sizes):
    def measure_at_both_sizes(job_name):
        session = create_session(spark, SMALL_TASKS_CONF)
        return [
            measure_shuffle_cost(session, lambda: JOBS[job_name](session, data_dir))
            for data_dir in two_sizes
        ]

    return side_by_side("costs", measure_at_both_sizes)


def test_partition_tuning_scales_with_row_count_and_preserves_user_config(spark):
    user_key = "spark.sql.files.minPartitionNum"
    tuned_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = create_session(spark, {TASK_ROWS.key: 10, user_key: 5})
    df = session.range(1)
    tune_shuffle_partitions(df, 200)
    increase_shuffle_partitions(df, 100)
    assert (
        partitions(df),
        session.conf.get(tuned_key),
        session.conf.get(user_key),
    ) == (20, "20", "5")
    tune_shuffle_partitions(df, 10)
    assert (
        partitions(df),
        session.conf.get(tuned_key, None),
        session.conf.get(user_key),
    ) == (3, None, "5")


def measure_max_task_load(spark, job_name: str, data_dir: str) -> float:
    """Return the rows read per task in the job's most heavily loaded stage, as a multiple of the target task size."""
    session = create_session(spark, SMALL_TASKS_CONF)
    return (
        measure_shuffle_cost(
            session, lambda: JOBS[job_name](session, data_dir)
        ).rows_per_task
        / SMALL_TASKS_CONF[TASK_ROWS.key]
    )


def test_scene_counting_pass_has_sufficient_parallelism(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, boxes=villages(100)["boxes"], viewers=villages(4)["viewers"]
    )
    assert measure_max_task_load(spark, "blocker_chains", data_dir) < 3


def test_parallelism_scales_with_edit_count_despite_few_boxes(spark, tmp_path):
    edits = [
        (i, 1000 + i, 100 + i // 25, "insert", i, 0, 0, i + 1, 3, 9, at(i), START_TIME)
        for i in range(2500)
    ]
    assert (
        measure_max_task_load(
            spark,
            "edit_visibility_changes",
            write_tables(tmp_path, **villages(4), box_edits=edits),
        )
        < 3
    )


def test_parallelism_scales_with_track_point_count_despite_few_boxes(spark, tmp_path):
    points = [
        (i, i // 50, 0, 7.5 + 3 * i, 7.5, 6, at(i), START_TIME) for i in range(2500)
    ]
    assert (
        measure_max_task_load(
            spark,
            "face_exposure_time",
            write_tables(tmp_path, **villages(1), track_points=points),
        )
        < 3
    )
