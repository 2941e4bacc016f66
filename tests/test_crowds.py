"""Tests for correctness and candidate pair pruning on towers and other scenes skewed into a few sectors."""

import random

import pytest

from sightline.catalogue import JOBS
from sightline.functions.faces import FACE_NAMES
from sightline.operators.crowds import Sectors
from sightline.operators.line_of_sight import build_face_candidate_joins
from sightline.operators.views import ViewsFromPosition
from sightline.settings import SECTOR_BOXES
from sightline.sources.tables import read_boxes
from tests.comparing import assert_same_rows, run_sql, get_job_sql
from tests.model import compute_hidden_flags
from tests.tables import REPORT_HEADER, get_face_corners, write_tables
from tests.test_rules import compute_flags_by_scene

EYES = [(30, 21, 2), (4, 40, 70), (4, 4, 99), (4, 4, 10.5), (-9, 0, -3)]


def make_tower(num_floors: int, steps: int = 8) -> list[tuple]:
    """Build a stack of boxes, one per floor, with each wall offset outward by a small random margin."""
    rng = random.Random(num_floors)
    margins = [
        [rng.randrange(steps) / steps for _ in range(4)] for _ in range(num_floors)
    ]
    return [
        (-west, -south, z, 8 + east, 8 + north, z + 1)
        for z, (west, south, east, north) in enumerate(margins)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    pyramid = [(z / 8, z / 8, z, 8 - z / 8, 8 - z / 8, z + 1) for z in range(30)]
    flat_row = [(x, 0, 0, x + 1, 8, 1) for x in range(40)]
    scenes = list(enumerate([make_tower(60), pyramid, flat_row]))
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        boxes=[
            (100 * scene_id + i, scene_id, *box)
            for scene_id, boxes in scenes
            for i, box in enumerate(boxes)
        ],
        viewers=[
            (100 * scene_id + i, scene_id, *eye)
            for scene_id, _ in scenes
            for i, eye in enumerate(EYES)
        ],
    )


@pytest.fixture(scope="module")
def in_cells(side_by_side, strained_spark, crowded_dir):
    return side_by_side(
        "in_cells", lambda name: JOBS[name](strained_spark, crowded_dir).toArrow()
    )


def report_lines(file_id: int, boxes: list[tuple], eye: tuple) -> list[tuple]:
    rows = [
        (i, face, *get_face_corners(box, face), *eye, "true")
        for i, box in enumerate(boxes)
        for face in FACE_NAMES
    ]
    return [
        (file_id, i, line)
        for i, line in enumerate(
            [REPORT_HEADER, *(",".join(map(str, row)) for row in rows)], 1
        )
    ]


def test_tower_report_audit_uses_cells_and_matches_sql(spark, tmp_path, monkeypatch):
    lines = [
        line
        for file_id, eye in enumerate(EYES)
        for line in report_lines(file_id, make_tower(300), eye)
    ]
    data_dir = write_tables(tmp_path, report_lines=lines)
    original_in_cells = Sectors._in_cells
    cell_joins = []
    monkeypatch.setattr(
        Sectors,
        "_in_cells",
        lambda *args: cell_joins.append(original_in_cells(*args)) or cell_joins[-1],
    )
    session = spark.newSession()
    session.conf.set(SECTOR_BOXES.key, 6)
    audit = JOBS["report_audit"](session, data_dir).toArrow()
    assert_same_rows(audit, run_sql(get_job_sql("report_audit"), data_dir))
    assert cell_joins[0].targets.count() > len(lines) / 2


def test_small_towers_match_reference_model(strained_spark, tmp_path):
    scenes = [(make_tower(25), eye) for eye in EYES]
    for (boxes, eye), flags in zip(
        scenes, compute_flags_by_scene(strained_spark, tmp_path, scenes)
    ):
        assert flags == compute_hidden_flags(dict(enumerate(boxes, start=1)), eye), eye


def test_tower_is_partitioned_into_small_cells_with_few_candidate_pairs(
    spark, tmp_path
):
    boxes = [
        (box_id, 1, *box) for box_id, box in enumerate(make_tower(8000, steps=1024))
    ]
    views = ViewsFromPosition(
        read_boxes(spark, write_tables(tmp_path, boxes=boxes)), EYES[0]
    )
    sector_join, (targets, blockers, join_keys) = build_face_candidate_joins(
        Sectors.of(views), "true"
    )
    assert sector_join.targets.isEmpty() and targets.count() == 48_000
    cell_counts = (
        targets.groupBy(join_keys)
        .count()
        .join(
            blockers.groupBy(join_keys).count().toDF(*join_keys, "blockers"), join_keys
        )
    )
    max_cell_rows, num_pairs = cell_counts.selectExpr(
        "max(count)", "sum(count * blockers)"
    ).first()
    assert max_cell_rows < 48_000 / 50 and num_pairs < 48_000**2 / 20
