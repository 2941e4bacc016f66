"""Tests for both occlusion rules against hand-computed scenes and the exact reference model."""

import random

import pytest

from sightline.functions.faces import FACE_NAMES
from sightline.plans import geometry, occlusion, reports, sight_checks
from tests.model import compute_hidden_flags, is_near_tie
from tests.tables import START_TIME, UNIT_BOX, write_tables

FOUR_BOXES = [UNIT_BOX, (1, 0, 0, 2, 1, 2), (0, 1, 0, 1, 2, 3), (1, 1, 0, 2, 2, 1)]
ALL = " ".join(FACE_NAMES)

# Each case is (boxes, viewpoint, faces hidden per box by the horizon rule, faces hidden per box by line of sight).
EDGE_CASE_SCENES = {
    "a box hides its own faces": ([UNIT_BOX], (3, 3, 5), [""], ["back bottom left"]),
    "top and bottom tie from overhead": ([UNIT_BOX], (0.5, 0.5, 5), [""], [""]),
    "the eye is inside": (
        [UNIT_BOX],
        (0.5, 0.5, 0.5),
        [""],
        ["back bottom front left right"],
    ),
    "the eye is below": ([UNIT_BOX], (0.5, 0.5, -5), [""], ["back front left right"]),
    "the horizon has no direction": (
        [(4, 0, 0, 5, 1, 1), (-2, 0, 0, -1, 1, 10)],
        (0, 0.5, 2),
        [ALL, ""],
        ["back bottom front right", "back bottom front left"],
    ),
    "twins do not hide each other": (
        [UNIT_BOX] * 2,
        (3, 3, 5),
        ["back bottom left"] * 2,
        ["back bottom left"] * 2,
    ),
    "sight lines are level": (
        [(1, 0, 0, 2, 1, 1), (3, 0, 0, 4, 1, 1)],
        (0, 0.5, 0.5),
        ["", ALL],
        ["back bottom front right", ALL],
    ),
}


def faces(*names_per_box: str) -> set[tuple[int, str]]:
    return {
        (box_id, face)
        for box_id, names in enumerate(names_per_box, start=1)
        for face in names.split()
    }


def compute_flags_by_scene(
    spark, folder, scenes: list[tuple[list, tuple]]
) -> list[dict]:
    """Return both rules' occlusion flags for each single-viewpoint scene, numbering its boxes from 1."""
    data_dir = write_tables(
        folder,
        boxes=[
            (100 * scene_id + box_no, scene_id, *box)
            for scene_id, (boxes, _) in enumerate(scenes)
            for box_no, box in enumerate(boxes, 1)
        ],
        viewers=[
            (scene_id, scene_id, *viewpoint)
            for scene_id, (_, viewpoint) in enumerate(scenes)
        ],
    )
    horizon_hidden = {
        (row.box_id, row.face): row.horizon_hidden
        for row in occlusion.horizon_occlusion(spark, data_dir).collect()
    }
    report = {
        (row.box_id, row.face): row.visible
        for row in reports.visibility_from_viewers(spark, data_dir).collect()
    }
    flags = [{} for _ in scenes]
    for row in occlusion.los_occlusion(spark, data_dir).collect():
        flags[row.viewer_id][row.box_id % 100, row.face] = face_flags = (
            horizon_hidden[row.box_id, row.face],
            row.los_hidden,
        )
        assert report[row.box_id, row.face] == (not any(face_flags))
    return flags


@pytest.fixture(scope="module")
def four_boxes(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("four"),
        boxes=[(box_id, 1, *box) for box_id, box in enumerate(FOUR_BOXES, start=1)],
        viewers=[(7, 1, 3, 3, 5), (9, 1, 3, 3, 5)],
        sight_checks=[
            (i, *face, 3, 3, 5, START_TIME, None)
            for i, face in enumerate(sorted(faces(*[ALL] * 4)))
        ],
    )


@pytest.mark.parametrize(
    ("job", "second_box"),
    [
        (reports.visibility_from_viewers, "front top"),
        (reports.visibility_at, "front top"),
        (reports.visibility_los_only, "front right top"),
    ],
)
def test_visible_faces_of_four_boxes(spark, four_boxes, job, second_box):
    rows = job(spark, four_boxes).collect()
    assert len(rows) == 24
    assert {(row.box_id, row.face) for row in rows if row.visible} == faces(
        "", second_box, *["front right top"] * 2
    )


def test_measures_and_crossings_of_four_boxes(spark, four_boxes):
    row = (
        geometry.face_measures(spark, four_boxes)
        .filter("viewer_id = 7 AND box_id = 2 AND face = 'right'")
        .first()
    )
    assert row[3:] == pytest.approx((2, 0.5, 1, 2.692582, -0.978322), abs=1e-6)
    assert sight_checks.sight_line_crossings(spark, four_boxes).count() == 198


def test_edge_case_scenes(spark, tmp_path):
    flags_by_scene = compute_flags_by_scene(
        spark, tmp_path, [scene[:2] for scene in EDGE_CASE_SCENES.values()]
    )
    for (name, (_, _, horizon_hidden, los_hidden)), flags in zip(
        EDGE_CASE_SCENES.items(), flags_by_scene
    ):
        assert {face for face, (hidden, _) in flags.items() if hidden} == faces(
            *horizon_hidden
        ), name
        assert {face for face, (_, hidden) in flags.items() if hidden} == faces(
            *los_hidden
        ), name


def test_equal_slopes_and_null_coordinates_cause_no_occlusion(spark, tmp_path):
    collinear_boxes = [(step, step, -step) * 2 for step in (1, 3, 7, 11)]
    flags_by_scene = compute_flags_by_scene(
        spark,
        tmp_path,
        [(collinear_boxes, (0, 0, 0)), ([(None, *UNIT_BOX[1:])], (3, 3, 5))],
    )
    assert [set(flags.values()) for flags in flags_by_scene] == [{(False, False)}] * 2


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_random_scenes_match_exact_model(request, tmp_path, session):
    rng = random.Random(session)
    scenes = [
        (
            [
                tuple(rng.randint(-3, 3) for _ in range(6))
                for _ in range(rng.randint(1, 7))
            ],
            tuple(rng.randint(-8, 8) / 2 for _ in range(3)),
        )
        for _ in range(400)
    ]
    for (boxes, viewpoint), flags in zip(
        scenes,
        compute_flags_by_scene(request.getfixturevalue(session), tmp_path, scenes),
    ):
        assert flags == compute_hidden_flags(
            dict(enumerate(boxes, start=1)), viewpoint
        ), (boxes, viewpoint)


def test_decimal_coordinates_differ_from_exact_model_only_on_near_ties(spark, tmp_path):
    rng = random.Random(0)

    def make_random_coordinates(count: int) -> tuple:
        return tuple(rng.randint(-30, 30) / 10 for _ in range(count))

    scenes = [
        ([make_random_coordinates(6) for _ in range(6)], make_random_coordinates(3))
        for _ in range(300)
    ]
    mismatch_count = 0
    for (boxes, viewpoint), flags in zip(
        scenes, compute_flags_by_scene(spark, tmp_path, scenes)
    ):
        boxes_by_id = dict(enumerate(boxes, start=1))
        for face, expected in compute_hidden_flags(boxes_by_id, viewpoint).items():
            mismatch_count += flags[face] != expected
            assert flags[face] == expected or is_near_tie(
                boxes_by_id, viewpoint, *face
            ), (boxes, viewpoint, face)
    assert mismatch_count < 0.005 * 300 * 36


def test_stacked_boxes_match_exact_model(strained_spark, tmp_path):
    rng = random.Random(0)

    def make_scene() -> tuple[list, tuple]:
        stacked_boxes = [
            (0, 0, rng.randint(-3, 3), 2, 1, rng.randint(-2, 5)) for _ in range(7)
        ]
        other_boxes = [tuple(rng.randint(-3, 3) for _ in range(6)) for _ in range(2)]
        return stacked_boxes + other_boxes, (
            rng.randint(-1, 3),
            rng.randint(-2, 4) / 2,
            rng.randint(-4, 8),
        )

    scenes = [make_scene() for _ in range(200)]
    for (boxes, viewpoint), flags in zip(
        scenes, compute_flags_by_scene(strained_spark, tmp_path, scenes)
    ):
        assert flags == compute_hidden_flags(
            dict(enumerate(boxes, start=1)), viewpoint
        ), (boxes, viewpoint)


def test_position_must_be_finite(spark, four_boxes):
    with pytest.raises(ValueError, match="finite"):
        reports.visibility_at(spark, four_boxes, position=(0, float("nan"), 0))
