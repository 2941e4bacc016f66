"""Tests that compare approximate results with exact brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from sightline.plans import estimates, occlusion, sight_checks
from sightline.plans.common_sql import BOX_FIELDS, IS_FRONT_FACING, build_query
from tests.comparing import run_sql
from tests.model import estimate_visible_fraction
from tests.tables import write_tables


@pytest.fixture(
    params=[("spark", "medium_dir"), ("strained_spark", "awkward_dir")],
    ids=["sample", "awkward"],
)
def setup(request):
    return tuple(map(request.getfixturevalue, request.param))


def join_with_exact_results(estimate_df, sql: str, data_dir: str, join_keys: list[str]):
    expected = run_sql(build_query(sql), data_dir).to_pandas()
    merged = estimate_df.toPandas().merge(
        expected, on=join_keys, how="outer", validate="1:1", indicator=True
    )
    assert len(merged) and (merged["_merge"] == "both").all()
    return merged


def test_culling_has_no_false_positives_and_high_recall_per_view(setup):
    sql = "SELECT viewer_id, box_id, face, los_hidden FROM viewer_verdicts"
    rows = join_with_exact_results(
        estimates.approx_occlusion_culling(*setup),
        sql,
        setup[1],
        ["viewer_id", "box_id", "face"],
    )
    assert not (rows.culled & ~rows.los_hidden).any()
    assert rows[rows.los_hidden].groupby("viewer_id").culled.mean().min() >= 0.9


def test_visible_share_is_within_tolerance(setup):
    sql = """SELECT viewer_id, count(*) AS n, avg((NOT los_hidden)::INT) AS truth FROM viewer_verdicts
        WHERE d2 IS NOT NULL GROUP BY 1"""
    rows = join_with_exact_results(
        estimates.approx_visible_share(*setup), sql, setup[1], ["viewer_id"]
    )
    assert (rows.measured_faces == rows.n).all()
    assert (rows.seen_share - rows.truth).abs().max() <= 0.03


@pytest.fixture(scope="module")
def city_dir(tmp_path_factory) -> str:
    """Write a city of 14,400 boxes with street-level, rooftop, aerial and distant viewers."""
    heights = np.random.default_rng(0).integers(1, 9, (120, 120))
    boxes = [
        (120 * x + y, 1, 4 * x, 4 * y, 0, 4 * x + 3, 4 * y + 3, z)
        for (x, y), z in np.ndenumerate(heights)
    ]
    eyes = [(239.5, 239.5, 2), (100, 300, 9), (240, 240, 300), (-2000, 100, 20)]
    return write_tables(
        tmp_path_factory.mktemp("city"),
        boxes=boxes,
        viewers=[(i, 1, *eye) for i, eye in enumerate(eyes)],
    )


@pytest.fixture(scope="module")
def city_verdicts(spark, city_dir):
    return occlusion.los_occlusion(spark, city_dir).toArrow().to_pandas()


def test_city_visible_share_is_sampled_and_within_tolerance(
    spark, city_dir, city_verdicts
):
    shares = (
        estimates.approx_visible_share(spark, city_dir)
        .toPandas()
        .set_index("viewer_id")
        .seen_share
    )
    errors = (shares - 1 + city_verdicts.groupby("viewer_id").los_hidden.mean()).abs()
    assert 1e-6 < errors.max() <= 0.03


def test_city_culling_is_approximate_with_no_false_positives_and_high_recall(
    spark, city_dir, city_verdicts
):
    rows = (
        estimates.approx_occlusion_culling(spark, city_dir)
        .toArrow()
        .to_pandas()
        .merge(city_verdicts)
    )
    assert not (rows.culled & ~rows.los_hidden).any()
    assert 0.9 <= rows[rows.los_hidden].groupby("viewer_id").culled.mean().min() < 1


def test_sight_distance_rank_error_is_within_half_a_percent(setup):
    sql = "SELECT scene_id, list(distance_2d ORDER BY d2) AS distances FROM faces_in_sight GROUP BY 1"
    for row in join_with_exact_results(
        estimates.approx_sight_distances(*setup), sql, setup[1], ["scene_id"]
    ).itertuples():
        assert (n := len(row.distances)) == row.sightings
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert row.distances[min_rank - 1] <= value <= row.distances[max_rank - 1]


def test_face_reach_is_within_tolerance(setup):
    sql = """SELECT scene_id, coalesce(day, 'ALL') AS period, count(*) AS n, count(DISTINCT (box_id, face)) AS truth
        FROM (SELECT *, strftime(recorded_at, '%Y-%m-%d') AS day FROM close_verdicts WHERE NOT los_hidden)
        GROUP BY scene_id, ROLLUP (day)"""
    rows = join_with_exact_results(
        estimates.approx_face_reach(*setup), sql, setup[1], ["scene_id", "period"]
    )
    assert (rows.sightings == rows.n).all()
    assert (
        (rows.distinct_faces - rows.truth).abs() <= np.maximum(0.05 * rows.truth, 2)
    ).all()


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "small_dir"), ("strained_spark", "awkward_dir")]
)
def test_area_fraction_is_within_tolerance(request, session, folder):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    boxes_by_scene = defaultdict(dict)
    for row in run_sql(
        build_query(f"SELECT scene_id, box_id, [{BOX_FIELDS}] AS box FROM solid_boxes"),
        data_dir,
    ).to_pylist():
        boxes_by_scene[row["scene_id"]][row["box_id"]] = row["box"]
    sql = f"""SELECT check_id, scene_id, x, y, z, {IS_FRONT_FACING} AS turned FROM usable_checks SEMI
        JOIN solid_boxes USING (box_id)"""
    rows = join_with_exact_results(
        sight_checks.visible_area_fraction(spark, data_dir), sql, data_dir, ["check_id"]
    )
    assert (rows.facing == rows.turned).all() and (
        rows[~rows.facing].area_fraction == 0
    ).all()
    errors = []
    for row in rows[rows.facing].itertuples():
        boxes = boxes_by_scene[row.scene_id]
        expected = estimate_visible_fraction(
            boxes[row.box_id], row.face, (row.x, row.y, row.z), list(boxes.values())
        )
        errors.append(abs(row.area_fraction - expected))
    assert np.mean(errors) <= 0.01 and max(errors) <= 0.1
