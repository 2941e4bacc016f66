"""Helpers for measuring shuffle and scan costs from Spark stage metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class ShuffleCost(NamedTuple):
    """Total shuffle rows written, and the highest per-stage average of shuffle rows read per task."""

    shuffled_rows: int
    rows_per_task: float
    # Total rows read from shuffles and from files, respectively, across all stages.
    fetched_rows: int
    scanned_rows: int


def measure_shuffle_cost(spark, build_df: Callable[[], DataFrame]) -> ShuffleCost:
    """Measure the cost of building a DataFrame and fully evaluating it."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return ShuffleCost(
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
        sum(stage.shuffleReadRecords() for stage in stages),
        sum(stage.inputRecords() for stage in stages),
    )


def villages(num_scenes: int, grid_size: int = 5) -> dict[str, list]:
    """Generate tables of small scenes, each with two viewers and a square grid of boxes of varying height."""
    boxes = []
    for scene_id in range(num_scenes):
        for i in range(grid_size * grid_size):
            x = 4 * (i % grid_size) + i % 3 / 8
            y = 4 * (i // grid_size) + i % 7 / 16
            boxes.append(
                (len(boxes), scene_id, x, y, 0, x + 3, y + 3, 1 + (i + scene_id) % 5)
            )
    positions = [(-3.25, 6.5, 4), (9.75, -5.125, 60)]
    viewers = [
        (2 * scene_id + i, scene_id, *position)
        for scene_id in range(num_scenes)
        for i, position in enumerate(positions)
    ]
    return {"boxes": boxes, "viewers": viewers}
