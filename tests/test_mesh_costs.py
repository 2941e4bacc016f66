"""Tests that a small scene's faces are merged in a single task, with the same result as the distributed merge."""

from sightline.operators.simplifying import simplify_faces
from sightline.settings import HOT_GROUP_ROWS
from sightline.sources.tables import read_boxes
from tests.comparing import assert_same_rows
from tests.costs import measure_shuffle_cost, villages
from tests.tables import write_tables
from tests.test_belts import create_session


def test_small_scenes_shuffle_boxes_instead_of_faces(spark, tmp_path):
    data_dir = write_tables(tmp_path, **villages(20))

    def build_mesh(session):
        return simplify_faces(
            read_boxes(session, data_dir).selectExpr("*", "int(box_id % 64) AS seen"),
            (4.0, 16.0),
        )

    assert (
        measure_shuffle_cost(spark, lambda: build_mesh(spark)).shuffled_rows
        < 2 * 20 * 25
    )
    assert_same_rows(
        build_mesh(spark).toArrow(),
        build_mesh(create_session(spark, {HOT_GROUP_ROWS.key: 60})).toArrow(),
    )
