"""When both occlusion rules apply, faces above the horizon are not reshuffled after the sweep."""

from sightline.plans.occlusion import eye_height_sweep
from tests.costs import measure_shuffle_cost, villages
from tests.tables import write_tables


def test_eye_height_sweep_shuffles_few_rows_per_box(spark, tmp_path):
    data_dir = write_tables(tmp_path, **villages(20))
    pair_count = 20 * 25 * 2 * 4
    assert (
        measure_shuffle_cost(
            spark, lambda: eye_height_sweep(spark, data_dir)
        ).shuffled_rows
        < 3 * pair_count
    )
