"""Test cover tree invariants and pruning, and compare top-k search with brute force."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sightline.llm import queries, queries_sql, vector_search
from sightline.llm.cover_tree import CoverTree, TopKSearch
from sightline.llm.vector_search import BLOCK_VALUES, quantize_embeddings, search_top_k
from tests.comparing import assert_same_rows
from tests.llm.corpora import has_same_rows, run_sql


def create_vectors_df(spark, rows: list[tuple]):
    conflicting_columns = {
        name: lit("extra")
        for name in ("query_no", "place", "score", "rank", "tree", "floor")
    }
    return spark.createDataFrame(
        rows, "vec_id BIGINT, vector ARRAY<BIGINT>"
    ).withColumns(conflicting_columns)


def brute_force_knn(
    rows: list[tuple], query_indices: list[int], k: int, exclude_own: bool = True
) -> list[tuple]:
    results = []
    for query_index in query_indices:
        candidates = (
            row for i, row in enumerate(rows) if i != query_index or not exclude_own
        )
        dot_products = [
            (sum(a * b for a, b in zip(rows[query_index][1], vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(
            (-max(1 - 2**63, min(product, 2**63 - 1)), vec_id)
            for product, vec_id in dot_products
        )[:k]
        results += [
            (rows[query_index][0], rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def make_clustered_vectors(
    num_clusters: int, cluster_size: int, dim: int = 8
) -> np.ndarray:
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(num_clusters, dim))
    centres = 1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    return rng.permutation(
        np.repeat(centres, cluster_size, axis=0)
        + rng.normal(0, 4, (num_clusters * cluster_size, dim))
    ).astype(int)


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    vectors = make_clustered_vectors(12, 60)
    tree = CoverTree.from_bytes(
        CoverTree.build(vectors, np.arange(len(vectors)), 5).to_bytes()
    )
    centres = tree.centres()
    assert (tree.vectors == vectors[tree.labels]).all() and sorted(tree.labels) == list(
        range(len(vectors))
    )
    for node, (start, size) in enumerate(zip(tree.first, tree.size)):
        max_distance = np.linalg.norm(
            tree.vectors[start : start + size] - centres[node], axis=1
        ).max()
        assert max_distance == pytest.approx(tree.radius[node])
        if len(children := tree.children_of([node])):
            assert (
                tree.first[children[0]] == start and tree.size[children].sum() == size
            )
            min_separation = min(
                math.dist(a, b) for a, b in combinations(centres[children], 2)
            )
            assert min_separation >= tree.radius[children].max() - 1e-9
        else:
            assert size <= 5


small_vectors = st.lists(
    st.tuples(*[st.integers(-3, 3)] * 3), min_size=4, max_size=60
).map(np.array)


@settings(deadline=None, database=None)
@given(small_vectors, small_vectors, st.integers(1, 4), st.integers(1, 5))
def test_dual_tree_search_matches_brute_force_including_ties(
    query_vectors, data, k, leaf_size
):
    search = TopKSearch(
        CoverTree.build(query_vectors, np.arange(len(query_vectors)), 1), k
    )
    for half in (slice(1, None, 2), slice(0, None, 2)):
        search.visit(CoverTree.build(data[half], np.arange(len(data))[half], leaf_size))
    expected = np.argsort(
        -query_vectors[search.queries.labels] @ data.T, axis=1, kind="stable"
    )[:, :k]
    assert (search.labels == expected).all()


def test_search_prunes_most_pairs_of_clustered_vectors():
    data = make_clustered_vectors(50, 200)
    search = TopKSearch(CoverTree.build(data[:200], np.arange(200), 1), 10)
    search.visit(CoverTree.build(data, np.arange(len(data)), 32))
    assert (
        search.scores == -np.sort(-data[search.queries.labels] @ data.T)[:, :10]
    ).all()
    assert search.products < 0.15 * 200 * len(data)


@pytest.mark.parametrize(
    ("session", "exclude_own"),
    [("spark", True), ("cramped_spark", True), ("spark", False)],
)
def test_search_handles_edge_cases_and_many_duplicates(request, session, exclude_own):
    spark = request.getfixturevalue(session)
    rows = [
        (-5, []),
        (-4, [0, 0, 0]),
        (-3, [7]),
        (-2, [2**62, -(2**62), 2**40]),
        (-1, [2**30 + 1] * 5),
    ]
    rows += [
        (1000, [5, 5]),
        (1000, [5, 5]),
        (1000, [900, 900, 900]),
        (2**63 - 1, [-(2**63), 1]),
    ]
    rows += [
        (i, [800, -3, 0, 1, 500] if i % 3 == 0 else v)
        for i, v in enumerate(make_clustered_vectors(9, 50, 5).tolist())
    ]
    query_indices = [*range(9), *range(9, len(rows), 4)]
    invalid_rows = [(None, [1, 2]), (2000, None), (2001, [9999, None])]
    data_df, queries_df = (
        create_vectors_df(spark, valid_rows + invalid_rows)
        for valid_rows in (rows, [rows[i] for i in query_indices])
    )
    assert has_same_rows(
        search_top_k(data_df, queries_df, 4, exclude_own).collect(),
        brute_force_knn(rows, query_indices, 4, exclude_own),
    )


def test_search_prunes_irrelevant_data_and_query_block_pairs(spark, monkeypatch):
    session = spark.newSession()
    original_visits = vector_search._visits
    visited_fractions = []
    session.conf.set(BLOCK_VALUES.key, 8 * 25)

    def record_visits(data_trees, query_trees, slices):
        visited_fractions.append(
            original_visits(data_trees, query_trees, slices).count()
            / (data_trees.count() * query_trees.count())
        )
        return original_visits(data_trees, query_trees, slices)

    monkeypatch.setattr(vector_search, "_visits", record_visits)
    rows = list(enumerate(make_clustered_vectors(5, 400).tolist()))
    actual = (
        search_top_k(
            create_vectors_df(session, rows), create_vectors_df(session, rows[:1000]), 2
        )
        .filter("query_id < 40")
        .collect()
    )
    assert (
        has_same_rows(actual, brute_force_knn(rows, range(40), 2))
        and visited_fractions[0] < 0.45
    )


@pytest.mark.parametrize(
    ("data", "expected"),
    [([], []), ([(1, [2])], []), ([(1, [2]), (2, [-3])], [(1, 1, 2, -6)])],
)
def test_returns_all_candidates_when_fewer_than_k(spark, data, expected):
    assert has_same_rows(
        search_top_k(
            create_vectors_df(spark, data), create_vectors_df(spark, [(1, [2])])
        ).collect(),
        expected,
    )


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001, 0.0], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    )
    embeddings_df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert has_same_rows(
        quantize_embeddings(embeddings_df).collect(), [(0, [512, -1, 0]), (1, [])]
    )


def test_nearest_vectors_match_sql_on_sample_embeddings(spark, large_dir):
    expected = run_sql(queries_sql.NEAREST_VECTORS, large_dir)
    assert_same_rows(queries.nearest_vectors(spark, large_dir).toArrow(), expected)
