"""Tests for the operators that keep large, skewed data evenly partitioned, and for query plan structure."""

import random
import re
from types import SimpleNamespace

import pytest

from sightline import scratch
from sightline.catalogue import JOBS
from sightline.functions.faces import BOX_COORDINATES
from sightline.functions.sight import min_distance_sq
from sightline.operators import (
    blockers,
    contacts,
    cover,
    graphs,
    numbering,
    sectors,
    skew,
)
from sightline.operators.box_index import BoxIndex
from sightline.operators.crowds import Sectors
from sightline.operators.horizon import prepare_sweep_faces
from sightline.operators.line_of_sight import find_unoccluded_in_sectors
from sightline.operators.views import ViewsFromPosition
from sightline.settings import BROADCAST_ROWS, HOT_GROUP_ROWS, WIDE_SCENE_TILES
from tests.comparing import assert_same_rows


def make_grid_city(spark, side: int):
    return spark.range(side * side).selectExpr(
        "id AS box_id",
        "1L AS scene_id",
        f"double(id % {side}) * 4 AS x_min",
        f"double(id DIV {side}) * 4 AS y_min",
        "0D AS z_min",
        "x_min + 3 AS x_max",
        "y_min + 3 AS y_max",
        "double(1 + id % 7) AS z_max",
    )


def compute_max_key_fraction(df, key: str) -> float:
    return (
        df.selectExpr(f"{key} AS key")
        .groupBy("key")
        .count()
        .selectExpr("max(count) / sum(count)")
        .first()[0]
    )


@pytest.mark.parametrize(
    "position", [(200.5, 200.5, 2), (-50_000, 30_000, 10)], ids=["inside", "far away"]
)
def test_single_view_is_partitioned_across_sectors_with_low_replication(
    spark, position
):
    views = ViewsFromPosition(make_grid_city(spark, 100), position)
    replicated_df = sectors.partition_boxes_by_sector(
        sectors.get_pairs_with_sectors(views), views.key
    )
    assert replicated_df.count() < 2.1 * 100**2
    assert compute_max_key_fraction(replicated_df, "sector") < 0.02


@pytest.mark.parametrize(
    "position", [(600, 600, 2), (-500_000, 300_000, 10)], ids=["inside", "far away"]
)
def test_large_view_is_partitioned_across_bands(spark, position):
    faces_df = prepare_sweep_faces(
        ViewsFromPosition(make_grid_city(spark, 300), position)
    )
    assert faces_df.count() == 6 * 300**2
    assert compute_max_key_fraction(faces_df, "band") < 0.1


def test_rings_reduce_sector_skew_for_high_viewpoint_without_changing_results(spark):
    views = ViewsFromPosition(make_grid_city(spark, 240), (-100, -100, 900))
    baseline_df, ringed_df = (
        sectors.explode_boxes_to_sectors(sectors.get_pairs_with_sectors(views, rings=r))
        for r in (False, True)
    )
    assert ringed_df.count() < 2 * baseline_df.count()
    assert (
        compute_max_key_fraction(ringed_df, "sector")
        < compute_max_key_fraction(baseline_df, "sector") / 10
    )
    visible_dfs = [
        find_unoccluded_in_sectors(Sectors(df, views.key, False)).select(
            "box_id", "face_no"
        )
        for df in (baseline_df, ringed_df)
    ]
    assert_same_rows(*(faces_df.toArrow() for faces_df in visible_dfs))


def test_identical_boxes_are_deduplicated_to_two_representatives(spark):
    duplicates_df = make_grid_city(spark, 100).selectExpr(
        "box_id",
        "scene_id",
        *(f"0D AS {a}_min" for a in "xyz"),
        *(f"1D AS {a}_max" for a in "xyz"),
    )
    deduplicated = ViewsFromPosition(duplicates_df, (3, 3, 5)).thinned
    assert sorted(row.copies for row in deduplicated.kept.collect()) == [1, 9999]
    assert (
        deduplicated.restore(deduplicated.kept.select("box_id")).distinct().count()
        == 10_000
    )


def test_stack_is_pruned_to_two_tallest_unless_viewpoint_is_vertically_aligned(spark):
    stack_df = make_grid_city(spark, 40).selectExpr(
        "box_id",
        "scene_id",
        "0D AS x_min",
        "0D AS y_min",
        "2D AS x_max",
        "2D AS y_max",
        "z_min",
        "box_id + 1D AS z_max",
    )
    for position, expected_count in (((3, 3, 5), 2), ((1, 2, 5), 1600)):
        assert (
            ViewsFromPosition(stack_df, position)
            .without_overtopped()
            .pairs_to_judge()
            .count()
            == expected_count
        )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_aware_join_distributes_hot_key_across_partitions(
    strained_spark, hot_side
):
    skewed_df = strained_spark.range(3000).selectExpr(
        "id", "IF(id < 2700, 0, id) AS key"
    )
    lookup_df = strained_spark.range(2900).selectExpr("id AS key", "-id AS fact")
    joined_df = skew.skew_aware_join(
        *((skewed_df, lookup_df) if hot_side == "left" else (lookup_df, skewed_df)),
        ["key"],
    )
    expected_df = skewed_df.join(lookup_df, "key")
    assert sorted(joined_df.select("id", "fact").collect()) == sorted(
        expected_df.select("id", "fact").collect()
    )
    assert compute_max_key_fraction(joined_df, "spark_partition_id()") < 0.7


@pytest.mark.parametrize(
    "broadcast_rows", [0, 300, 10**6], ids=["neither", "probes", "index"]
)
def test_index_search_is_independent_of_broadcast_side(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, broadcast_rows)
    session.conf.set(WIDE_SCENE_TILES.key, 16)
    probes_df = session.range(20).selectExpr(
        "id", "1L AS scene_id", "id * 13.5D - 9 AS x", "id * id * 0.75D AS y"
    )
    matches_df = BoxIndex(make_grid_city(session, 60)).search(
        probes_df, "id", f"{min_distance_sq('xy')} <= 25"
    )
    boxes = make_grid_city(session, 60).collect()
    expected = [
        (p.id, b.box_id)
        for p in probes_df.collect()
        for b in boxes
        if max(b.x_min - p.x, p.x - b.x_max, 0) ** 2
        + max(b.y_min - p.y, p.y - b.y_max, 0) ** 2
        <= 25
    ]
    assert sorted(map(tuple, matches_df.select("id", "box_id").collect())) == expected


@pytest.mark.parametrize("side", [30, 90])
def test_index_search_reads_few_tiles_regardless_of_scene_size_and_units(spark, side):
    city_df = make_grid_city(spark, side)
    scaled_df = city_df.selectExpr(
        "-1 - box_id AS box_id",
        "2L AS scene_id",
        *(f"{c} / 1000 AS {c}" for c in BOX_COORDINATES),
    )
    tower_df = city_df.selectExpr(
        "box_id + 10000",
        "3L",
        "box_id % 7 / 64",
        "0D",
        "box_id",
        "5D",
        "5D",
        "box_id + 0.5D",
    )
    slab_df = spark.sql("SELECT 99999L, 1L, 0D, 0D, -1D, 999D, 999D, 0D")
    index = BoxIndex(city_df.union(scaled_df).union(tower_df).union(slab_df))
    assert (
        index._boxes.table.groupBy("scene_id", "tile")
        .count()
        .where("count > 16")
        .isEmpty()
    )
    intersects_tile = " AND ".join(
        f"{a}_lo <= {a}_max AND {a}_min <= {a}_hi" for a in "xyz"
    )
    tiles_read_df = (
        index.thinned.kept.join(index._leaves.table, "scene_id")
        .where(intersects_tile)
        .groupBy("scene_id")
        .count()
    )
    assert all(count < 3 * side**2 for _, count in tiles_read_df.collect())
    assert contacts.find_touching_pairs(index).count() == 2 * side**2


def test_set_cover_with_hundreds_of_viewers_matches_greedy_reference(spark):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS.key, 3000)
    rows = [
        (1, viewer, box, rng.randrange(1, 64))
        for viewer in range(300)
        for box in rng.sample(range(40), 20)
    ]
    faces_by_viewer = {viewer: set() for viewer in range(300)}
    for _, viewer, box, mask in rows:
        faces_by_viewer[viewer] |= {
            (box, face_no) for face_no in range(6) if mask >> face_no & 1
        }
    covered, expected = set(), []
    while (
        new_faces := faces_by_viewer[
            best_viewer := max(
                faces_by_viewer,
                key=lambda viewer: len(faces_by_viewer[viewer] - covered),
            )
        ]
        - covered
    ):
        covered |= new_faces
        expected.append(
            (1, len(expected) + 1, best_viewer, len(new_faces), len(covered))
        )
    visibility_df = session.createDataFrame(
        rows, "scene_id BIGINT, viewer_id BIGINT, box_id BIGINT, seen INT"
    )
    assert sorted(cover.greedy_set_cover(visibility_df).collect()) == expected


def test_row_numbers_are_consecutive_across_partitions(strained_spark):
    scores_df = strained_spark.range(1000).selectExpr(
        "IF(id % 5 = 0, id % 3, 1) AS team", "id * 37 % 1000 AS score"
    )
    numbered_pdf = numbering.with_row_number(
        scores_df, ["team"], ["-score"], "n"
    ).toPandas()
    assert (
        numbered_pdf.n == numbered_pdf.groupby("team").score.rank(ascending=False)
    ).all()


def test_connected_components_of_long_path_and_star_graphs(strained_spark):
    path = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((2500, leaf) for leaf in range(2000, 2500)),
        (-5, -4),
    ]
    random.Random(1).shuffle(edges)
    components_df = graphs.connected_components(
        strained_spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    expected = (
        dict.fromkeys(path, 0)
        | dict.fromkeys(range(2000, 2501), 2000)
        | {-5: -5, -4: -5}
    )
    assert dict(components_df.collect()) == expected


@pytest.mark.parametrize("length", [1, 2, 17, 40])
def test_blocker_chains_of_any_length_resolve_to_root(spark, length):
    edges_df = spark.range(1, length + 1).selectExpr(
        "1 AS view",
        "id AS box_id",
        "0 AS face_no",
        "id - 1 AS blocker_box_id",
        "0 AS blocker_face_no",
    )
    roots_df = blockers.resolve_blocker_chains(edges_df, ["view"]).select(
        "box_id", "front_box_id", "hops"
    )
    assert sorted(map(tuple, roots_df.collect())) == [
        (box_id, 0, box_id) for box_id in range(1, length + 1)
    ]


def test_sector_join_reuses_shuffle_exchange(spark, small_dir, capsys):
    occlusion_df = JOBS["los_occlusion"](spark, small_dir)
    occlusion_df.collect()
    occlusion_df.explain()
    assert re.search(r"ReusedExchange \[packed", capsys.readouterr().out)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
