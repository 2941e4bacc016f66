"""Tests that small scenes are excluded from the set cover iterations for a large scene."""

from sightline.operators.cover import greedy_set_cover
from sightline.settings import BROADCAST_ROWS, HOT_GROUP_ROWS
from tests.costs import measure_shuffle_cost
from tests.test_belts import create_session


def test_small_scenes_are_shuffled_once_alongside_large_scene(spark):
    session = create_session(spark, {HOT_GROUP_ROWS.key: 50, BROADCAST_ROWS.key: 10})
    large_scene_rows = [(0, 0, box_id, 3) for box_id in range(40)] + [
        (0, 1, box_id, 6) for box_id in range(20, 50)
    ]
    small_scene_rows = [
        (scene_id, 1 + scene_id, 100 * scene_id + i, 1)
        for scene_id in range(1, 101)
        for i in range(50)
    ]
    sightings = session.createDataFrame(
        large_scene_rows + small_scene_rows,
        "scene_id BIGINT, viewer_id BIGINT, box_id BIGINT, seen INT",
    )
    expected = [(0, 1, 0, 80, 80), (0, 2, 1, 40, 120)] + [
        (scene_id, 1, 1 + scene_id, 50, 50) for scene_id in range(1, 101)
    ]
    assert sorted(map(tuple, greedy_set_cover(sightings).collect())) == expected
    assert measure_shuffle_cost(
        session, lambda: greedy_set_cover(sightings)
    ).shuffled_rows < 1.5 * len(small_scene_rows)
