"""The standard report is shuffled at box granularity and exploded into faces only on write."""

from sightline.plans.reports import visibility_from_viewers
from tests.costs import measure_shuffle_cost, villages
from tests.tables import write_tables


def test_report_shuffles_fewer_rows_than_it_outputs(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", **villages(20))
    pair_count = 20 * 25 * 2
    assert (
        measure_shuffle_cost(
            spark, lambda: visibility_from_viewers(spark, data_dir, out_dir)
        ).shuffled_rows
        < 6 * pair_count
    )
