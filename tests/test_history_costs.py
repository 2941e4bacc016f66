"""Tests that visibility history shuffles few rows per box-viewer pair and handles null and duplicate IDs."""

import pytest

from sightline.plans.occlusion import visibility_history
from sightline.settings import HOT_GROUP_ROWS
from sightline.sources.store import Output
from tests.comparing import assert_same_rows, run_sql, get_job_sql
from tests.costs import measure_shuffle_cost, villages
from tests.tables import START_TIME, UNIT_BOX, at, write_tables
from tests.test_belts import create_session


def test_shuffle_writes_and_reads_per_pair_are_bounded(spark, tmp_path):
    tables = villages(8)
    edits = [
        (i, 25 * i, i, "update", 0, 0, 0, 3, 3, 9, at(i), START_TIME) for i in range(8)
    ]
    data_dir = write_tables(tmp_path, **tables, box_edits=edits)
    num_pairs = 2 * len(tables["boxes"])
    cost = measure_shuffle_cost(spark, lambda: visibility_history(spark, data_dir))
    assert cost.shuffled_rows < 8 * num_pairs and cost.fetched_rows < 12 * num_pairs


@pytest.mark.parametrize(
    "most_rows", [HOT_GROUP_ROWS.default, 2], ids=["one run", "many runs"]
)
def test_each_version_in_long_history_is_valid_until_next_edit(
    spark, tmp_path, out_dir, most_rows
):
    edits = [
        (
            i,
            1,
            1,
            "update" if i % 4 else "delete",
            2,
            -1,
            0,
            3,
            2,
            1 + i % 3 * 4,
            at(i),
            START_TIME,
        )
        for i in range(11)
    ]
    boxes = [(1, 1, 2, -1, 0, 3, 2, 9), (2, 1, 6, 0, 0, 7, 1, 3)]
    data_dir = write_tables(
        tmp_path, boxes=boxes, viewers=[(1, 1, 0, 0.5, 4)], box_edits=edits
    )
    periods = visibility_history(
        create_session(spark, {HOT_GROUP_ROWS.key: most_rows}), data_dir, out_dir
    )
    assert_same_rows(
        periods.toArrow(), run_sql(get_job_sql("visibility_history"), data_dir)
    )
    edited_versions = (
        Output(spark, out_dir)
        .table("box_versions")
        .latest()
        .filter("last_edit_id IS NOT NULL")
    )
    durations = edited_versions.selectExpr(
        "last_edit_id", "valid_until - valid_from"
    ).collect()
    assert sorted(map(tuple, durations)) == [
        (i, at(1) - at(0) if i < 10 else None) for i in range(11) if i % 4
    ]


def test_deduplicates_identical_rows_and_excludes_conflicting_ids(spark, tmp_path):
    nearby_box, eye = (6, 0, 0, 7, 1, 1), (3, 3, 5)
    data_dir = write_tables(
        tmp_path,
        boxes=[
            *[(1, 1, *UNIT_BOX), (2, 1, *nearby_box)] * 2,
            (None, 2, *UNIT_BOX),
            (None, 3, *UNIT_BOX),
            (None, 3, *nearby_box),
            (4, 4, *UNIT_BOX),
            (5, None, *UNIT_BOX),
            (6, 6, 0, 0, 0, 1, 1, None),
        ],
        viewers=[
            *((i, i, *eye) for i in (1, 1, 2, 3, 4, 6)),
            (4, 4, 3, 4, 5),
            (5, None, *eye),
            (7, 1, 3, None, 5),
        ],
        box_edits=[
            (1, 1, 1, "delete", *UNIT_BOX, at(5), START_TIME),
            (2, None, 1, "insert", *nearby_box, at(6), START_TIME),
        ]
        * 2,
    )
    top_faces = (
        visibility_history(spark, data_dir)
        .filter("face = 'top'")
        .orderBy("viewer_id", "box_id")
    )
    actual = top_faces.selectExpr(
        "viewer_id", "box_id", "period_no", "seen_from", "seen_until IS NULL"
    ).collect()
    assert list(map(tuple, actual)) == [
        (1, 1, 1, None, False),
        (1, 2, 1, None, True),
        (2, None, 1, None, True),
    ]
