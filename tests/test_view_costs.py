"""Boxes in small views are shuffled about once per visibility evaluation."""

from sightline.catalogue import JOBS
from tests.costs import measure_shuffle_cost, villages
from tests.tables import write_tables


def measure_shuffle_rows_per_pair(spark, job_name: str, folder) -> float:
    """Return the number of rows a job shuffles per box-viewer pair."""
    data_dir = write_tables(folder, **villages(20))
    pair_count = 20 * 25 * 2
    return (
        measure_shuffle_cost(
            spark, lambda: JOBS[job_name](spark, data_dir)
        ).shuffled_rows
        / pair_count
    )


def test_nearest_blocker_replicates_few_boxes(spark, tmp_path):
    assert measure_shuffle_rows_per_pair(spark, "nearest_blocker", tmp_path) < 3.3


def test_culling_sweep_reuses_sector_partitioning(spark, tmp_path):
    assert (
        measure_shuffle_rows_per_pair(spark, "approx_occlusion_culling", tmp_path) < 9
    )


def test_line_of_sight_evaluation_replicates_few_boxes(spark, tmp_path):
    assert measure_shuffle_rows_per_pair(spark, "viewer_overlap", tmp_path) < 7
