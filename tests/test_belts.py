"""Tests that evaluating very large views in belts gives the same results, with candidate pairs linear in scene size."""

import random

import pytest

from sightline.catalogue import JOBS
from sightline.operators import belts
from sightline.operators.crowds import Sectors
from sightline.operators.line_of_sight import find_unoccluded_in_sectors
from sightline.operators.views import ViewsFromPosition
from sightline.plans import occlusion
from sightline.settings import BELT_BOXES, HOT_GROUP_ROWS, VAST_VIEW_BOXES
from tests.comparing import assert_same_rows, run_sql, get_job_sql
from tests.conftest import SMALL_LIMITS_CONF
from tests.model import compute_hidden_flags
from tests.tables import write_tables
from tests.test_scaling import make_grid_city

# Flat scenes: (eye height as a function of grid size, whether to add very tall and very deep outlier boxes).
LEVEL_SCENES = {
    "low eye": (lambda grid_size: 3.5, False),
    "high eye": (lambda grid_size: 2.0 * grid_size, False),
    "high eye, masts and a pit": (lambda grid_size: 2.0 * grid_size, True),
}


def create_session(spark, conf: dict):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def make_level_scene(spark, grid_size: int, with_outliers: bool = False):
    z_max_expr = (
        f"IF(box_id % {grid_size * grid_size // 12 + 7} = 5, {3 * grid_size}D, 2D)"
        if with_outliers
        else "2D"
    )
    z_min_expr = f"IF(box_id = 3, {-20 * grid_size}D, 0D)" if with_outliers else "0D"
    return make_grid_city(spark, grid_size).selectExpr(
        "* EXCEPT (z_min, z_max)", f"{z_min_expr} AS z_min", f"{z_max_expr} AS z_max"
    )


def count_candidate_pairs(targets, blockers, join_keys) -> int:
    """Count the target-blocker pairs a join would test without short-circuiting on the first blocker."""
    key_counts = (
        targets.groupBy(join_keys)
        .count()
        .join(
            blockers.groupBy(join_keys).count().toDF(*join_keys, "blockers"), join_keys
        )
    )
    return key_counts.selectExpr("coalesce(sum(count * blockers), 0)").first()[0]


@pytest.fixture(scope="module")
def in_belts(side_by_side, spark, awkward_dir):
    session = create_session(
        spark, SMALL_LIMITS_CONF | {VAST_VIEW_BOXES.key: 6, BELT_BOXES.key: 1}
    )
    return side_by_side(
        "in_belts", lambda name: JOBS[name](session, awkward_dir).toArrow()
    )


@pytest.mark.parametrize(
    "name",
    ["los_occlusion", "visibility_los_only", "viewer_summary", "rule_comparison"],
)
def test_edge_case_scenes_match_sql(in_belts, awkward_dir, name):
    assert_same_rows(
        in_belts[(name,)].result(), run_sql(get_job_sql(name), awkward_dir)
    )


def test_random_scenes_match_reference_model(spark, tmp_path):
    rng = random.Random(0)

    def make_random_box() -> tuple:
        min_corner = [rng.randint(-6, 6), rng.randint(-6, 6), rng.randint(-1, 2)]
        return (*min_corner, *(start + rng.randint(-1, 3) for start in min_corner))

    scenes = [
        (
            {i: make_random_box() for i in range(14)},
            tuple(rng.randint(-8, 8) / 2 for _ in "xyz"),
        )
        for _ in range(120)
    ]
    data_dir = write_tables(
        tmp_path,
        boxes=[
            (100 * scene_id + i, scene_id, *box)
            for scene_id, (boxes, _) in enumerate(scenes)
            for i, box in boxes.items()
        ],
        viewers=[
            (scene_id, scene_id, *eye) for scene_id, (_, eye) in enumerate(scenes)
        ],
    )
    session = create_session(
        spark, {HOT_GROUP_ROWS.key: 10, VAST_VIEW_BOXES.key: 1, BELT_BOXES.key: 1}
    )
    rows = occlusion.los_occlusion(session, data_dir).collect()
    assert {(row.box_id, row.face): row.los_hidden for row in rows} == {
        (100 * scene_id + i, face): hidden
        for scene_id, (boxes, eye) in enumerate(scenes)
        for (i, face), (_, hidden) in compute_hidden_flags(boxes, eye).items()
    }


@pytest.fixture(scope="module")
def growth(side_by_side, spark):
    original_unhidden = belts.unhidden
    pair_counts = {}

    def unhidden_spy(targets, blockers, keys):
        pair_counts[targets.sparkSession] = pair_counts.get(
            targets.sparkSession, 0
        ) + count_candidate_pairs(targets, blockers, keys)
        return original_unhidden(targets, blockers, keys)

    def measure_scaling(scene: str) -> list[tuple]:
        (eye_height, with_outliers), results = LEVEL_SCENES[scene], []
        for grid_size in (120, 240):
            session = create_session(
                spark, {HOT_GROUP_ROWS.key: 10_000, VAST_VIEW_BOXES.key: 10_000}
            )
            eye = (2 * grid_size + 0.25, 2 * grid_size - 0.5, eye_height(grid_size))
            views = ViewsFromPosition(
                make_level_scene(session, grid_size, with_outliers), eye
            )
            unoccluded_dfs = belts.find_unoccluded_faces(
                views
            ), find_unoccluded_in_sectors(Sectors.of(views))
            results.append(
                (
                    pair_counts[session],
                    *(
                        df.select("box_id", "face_no").toArrow()
                        for df in unoccluded_dfs
                    ),
                )
            )
        return results

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(belts, "unhidden", unhidden_spy)
        yield side_by_side("growth", measure_scaling)


@pytest.mark.parametrize("scene", LEVEL_SCENES)
def test_candidate_pairs_scale_near_linearly_with_flat_scene_size(growth, scene):
    (small_pair_count, *small_results), (large_pair_count, *large_results) = growth[
        (scene,)
    ].result()
    assert large_pair_count < 5 * small_pair_count
    assert large_results[0].num_rows > 0.8 * 240**2
    assert_same_rows(*small_results)
    assert_same_rows(*large_results)


def test_street_level_view_prunes_most_faces_before_shuffle(spark):
    session = create_session(
        spark, {HOT_GROUP_ROWS.key: 10_000, VAST_VIEW_BOXES.key: 10_000}
    )
    views = ViewsFromPosition(make_grid_city(session, 150), (299.5, 299.5, 2))
    pairs = views.pairs_to_judge(belts.get_eyes_with_sectors(views))
    assert belts._explode_unscreened_faces(pairs, views).count() < 0.05 * 6 * 150**2
