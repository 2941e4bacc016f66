"""Tests that a refresh shuffles each box-viewer pair once to compute visibility, and not again to flag or write it."""

import pytest

from sightline.operators.views import Views
from sightline.operators.visibility import OcclusionRules, flatten_report, judge
from sightline.settings import FILE_ROWS, HOT_GROUP_ROWS
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_viewers
from sightline.streaming import reports
from tests.comparing import assert_same_rows
from tests.costs import measure_shuffle_cost, villages
from tests.tables import UNIT_BOX, write_tables
from tests.test_belts import create_session
from tests.test_stream_costs import create_micro_batch_stream


def compute_initial_verdicts(spark, tmp_path, data_dir: str):
    output = Output(spark, tmp_path / "out")
    edit_stream = create_micro_batch_stream(
        spark, tmp_path / "landing", "box_edits", []
    )
    boxes = read_boxes(spark, data_dir)
    viewers = read_viewers(spark, data_dir)
    reports.start_report_refresh(edit_stream, boxes, viewers, output).awaitTermination()
    return reports.read_current_verdicts(output)


def test_refresh_shuffles_fewer_than_two_rows_per_pair(spark, tmp_path):
    boxes = villages(8)["boxes"]
    viewers = [(i, i % 8, -3.1 - i / 64, 1.3, 0.25) for i in range(8 * 40)]
    session = create_session(spark, {FILE_ROWS.key: 1000})
    data_dir = write_tables(tmp_path, boxes=boxes, viewers=viewers)
    cost = measure_shuffle_cost(
        session, lambda: compute_initial_verdicts(session, tmp_path, data_dir)
    )
    assert cost.shuffled_rows < 2 * 40 * len(boxes)


def make_edge_case_scenes() -> dict[str, list]:
    boxes, viewers = villages(3).values()
    edge_case_boxes = [
        *boxes[:30],
        (None, 1, *UNIT_BOX),
        (900, None, *UNIT_BOX),
        (901, 2, 0, 0, 0, 1, 1, None),
    ]
    edge_case_viewers = [
        viewers[0],
        (None, 1, 3, 3, 5),
        (90, None, 3, 3, 5),
        (91, 2, None, 3, 5),
        (92, 7, 3, 3, 5),
    ]
    return {
        "boxes": [
            *boxes,
            *edge_case_boxes,
            (60, 2, *UNIT_BOX),
            (61, 1, *UNIT_BOX),
            (902, 8, *UNIT_BOX),
        ],
        "viewers": [
            *viewers,
            *edge_case_viewers,
            (4, 2, 30, 30, 9),
            *((i, 8, i - 200, 3, 5) for i in range(100, 300)),
        ],
    }


@pytest.mark.parametrize(
    "most_rows",
    [HOT_GROUP_ROWS.default, 160],
    ids=["no hot scene", "hot by boxes and by eyes"],
)
def test_in_place_marking_matches_join_on_edge_case_rows(spark, tmp_path, most_rows):
    session = create_session(spark, {HOT_GROUP_ROWS.key: most_rows})
    data_dir = write_tables(tmp_path, **make_edge_case_scenes())
    tables = read_boxes(session, data_dir), read_viewers(session, data_dir)
    joined, in_place = (
        judge(Views(*tables, marked_in_place=enabled), OcclusionRules.BOTH)
        for enabled in (False, True)
    )
    assert_same_rows(in_place.select(joined.columns).toArrow(), joined.toArrow())
    assert sorted(in_place.dtypes) == sorted(joined.dtypes)


def test_viewer_id_in_two_scenes_is_treated_as_one_view(spark, tmp_path):
    tables = make_edge_case_scenes()
    data_dir = write_tables(
        tmp_path,
        boxes=tables["boxes"],
        viewers=[*tables["viewers"], (1, 2, -1, 1, 0.5)],
    )
    actual = compute_initial_verdicts(spark, tmp_path, data_dir)
    batch_result = judge(
        Views(read_boxes(spark, data_dir), read_viewers(spark, data_dir)),
        OcclusionRules.BOTH,
    )
    expected = flatten_report(
        batch_result.filter("box_id IS NOT NULL"), "scene_id", "viewer_id"
    ).select(actual.columns)
    assert_same_rows(actual.toArrow(), expected.toArrow())
