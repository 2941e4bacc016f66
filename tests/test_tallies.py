"""A single pass computes the scene sizes, the pair count and the box checksum."""

import pytest

from sightline.operators.views import ChecksummedViews, Views, ViewsFromPosition
from sightline.sources.tables import read_boxes, read_viewers
from tests.tables import write_tables

EYE = (3, 3, 5)
BOXES = [
    (1, 1, 0, 0, 0, 1, 1, 1),
    (2, 1, 0, 0, 0, 1, 1, None),
    (3, 2, 0, 0, 0, 1, 1, 1),
]
TALLIED_VIEW_FACTORIES = {
    "stored eyes": lambda boxes_df, viewers_df: Views(
        boxes_df, viewers_df, thin=False, tallied=True
    ),
    "one position": lambda boxes_df, viewers_df: ViewsFromPosition(
        boxes_df, EYE, tallied=True
    ),
    "with checksum": lambda boxes_df, viewers_df: ChecksummedViews(boxes_df, EYE),
}


def create_tallied_views(kind: str, spark, data_dir: str) -> Views:
    return TALLIED_VIEW_FACTORIES[kind](
        read_boxes(spark, data_dir), read_viewers(spark, data_dir)
    )


@pytest.mark.parametrize("kind", TALLIED_VIEW_FACTORIES)
def test_pair_count_includes_skewed_and_non_skewed_scenes(
    strained_spark, awkward_dir, kind
):
    views = create_tallied_views(kind, strained_spark, awkward_dir)
    hot_scenes = views.hot_scenes.collect()
    assert all(scene.scene_id is not None for scene in hot_scenes)
    assert (
        sum(scene.left_rows * scene.right_rows for scene in hot_scenes)
        < views.pair_count
        == views.all_pairs().count()
    )


@pytest.mark.parametrize("kind", TALLIED_VIEW_FACTORIES)
def test_empty_tables_have_no_pairs(spark, tmp_path, kind):
    views = create_tallied_views(
        kind, spark, write_tables(tmp_path, boxes=[], viewers=[])
    )
    assert (views.pair_count, views.hot_scenes) == (0, None)


@pytest.mark.parametrize("kind", TALLIED_VIEW_FACTORIES)
def test_each_box_is_read_once(spark, tmp_path, kind):
    data_dir = write_tables(tmp_path, boxes=BOXES, viewers=[(1, 1, *EYE)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    boxes_df = read_boxes(spark, data_dir)
    TALLIED_VIEW_FACTORIES[kind](
        boxes_df.mapInArrow(count_rows, boxes_df.schema), read_viewers(spark, data_dir)
    )
    assert rows_read.value == len(BOXES)


def test_checksum_depends_on_values_but_not_row_order(spark, tmp_path):
    def compute_checksum(name: str, boxes: list) -> str:
        return ChecksummedViews(
            read_boxes(spark, write_tables(tmp_path / name, boxes=boxes)), EYE
        ).checksum

    boxes_with_moved_null = [BOXES[0], (2, 1, 0, 0, 0, 1, None, 1), BOXES[2]]
    assert (
        compute_checksum("reversed", BOXES[::-1])
        == compute_checksum("plain", BOXES)
        != compute_checksum("moved", boxes_with_moved_null)
    )
