"""Tests that computing occlusion layers for a small view replicates few of its boxes."""

from sightline.plans.explanations import occlusion_layers
from tests.costs import measure_shuffle_cost, villages
from tests.tables import write_tables


def test_small_view_shuffles_each_box_about_twice_per_layer(spark, tmp_path):
    data_dir = write_tables(tmp_path, **villages(20))
    num_pairs = 20 * 25 * 2
    assert (
        measure_shuffle_cost(
            spark, lambda: occlusion_layers(spark, data_dir)
        ).shuffled_rows
        < 13 * num_pairs
    )
