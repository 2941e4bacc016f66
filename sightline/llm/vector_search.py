"""Exact top-k maximum inner product search, using a dual-tree traversal over blocks of vectors.

1. Query and data vectors are routed through one shared cover tree and range-sorted by their position in it. Each
   block of consecutive rows is therefore spatially compact, and duplicate vectors simply fill more blocks.
2. Each block indexes its data and searches it for its own queries. This gives each query a ``floor``: a lower
   bound on its kth-best score.
3. The queries are indexed in separate blocks. A data tree is paired with a query tree only if the upper bound
   from their roots' centres and radii reaches the lowest floor among those queries.
4. Tasks traverse the remaining tree pairs, pruning node pairs in the same way as the lower bounds tighten.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc_nulls_first,
    floor,
    forall,
    lit,
    pmod,
    transform,
    xxhash64,
)

from sightline.llm.batches import rebatch_by_rows
from sightline.llm.cover_tree import NO_SCORE, TOLERANCE, CoverTree, TopKSearch
from sightline.llm.rows import stored
from sightline.operators.frames import aggregate, top_n_per_group, union
from sightline.operators.skew import join_group_attributes
from sightline.settings import Setting, partitions

# Total number of vector components per block.
BLOCK_VALUES = Setting("spark.sightline.llm.blockValues", 1 << 20)

_LEAF_VECTORS = 128
_SHARED_LEAF_VECTORS = 4
_TREE = "tree BINARY, centre ARRAY<DOUBLE>, norm DOUBLE, radius DOUBLE"
_QUERY = "place BIGINT, query_no BIGINT, vector ARRAY<BIGINT>, floor BIGINT"


def quantize_embeddings(
    embeddings: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x to floor(scale * x) for exact integer scores.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = col(column).cast("ARRAY<DOUBLE>")
    is_finite = forall(
        components, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _tree_to_row(tree: CoverTree) -> dict:
    centre = tree.vectors[0].astype(float)
    return {
        "tree": tree.to_bytes(),
        "centre": centre,
        "norm": np.linalg.norm(centre),
        "radius": tree.radius[0],
    }


def _assign_tree_positions(
    df: DataFrame, num_rows: int, dim: int, sample_rows: int
) -> DataFrame:
    """Add each row's position (``place``) in a tree built from a sample. Sampling affects locality, never results."""
    hashed = df.withColumn(
        "draw", pmod(xxhash64("vec_id", "query_no", "vector"), num_rows)
    )
    sample = (
        hashed.filter(col("draw") < 2 * sample_rows + 100)
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    shared_tree = CoverTree.build(
        _to_padded_matrix(sample["vector"], dim),
        np.arange(len(sample)),
        _SHARED_LEAF_VECTORS,
    )

    @arrow_udf("BIGINT")
    def find_tree_position(vectors: pa.Array) -> pa.Array:
        return pa.array(shared_tree.descend(_to_padded_matrix(vectors, dim)))

    return stored(df.withColumn("place", find_tree_position("vector")))


def _build_data_blocks(
    positioned_df: DataFrame, dim: int, block_rows: int, count: int
) -> DataFrame:
    """Return one row per block: its data tree, if any, and its ``queries`` with lower bounds from a local search."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_type = pa.struct(
            {
                "tree": pa.binary(),
                "centre": pa.list_(pa.float64()),
                "norm": "double",
                "radius": "double",
            }
        )
        for block in rebatch_by_rows(batches, block_rows):
            data = block.filter(block["query_no"].is_null())
            query_rows = block.filter(block["query_no"].is_valid())
            tree = None
            lower_bounds = np.full(len(query_rows), NO_SCORE)
            if len(data):
                tree = CoverTree.build(
                    _to_padded_matrix(data["vector"], dim),
                    data["vec_id"].to_numpy(),
                    _LEAF_VECTORS,
                )
            if len(data) and len(query_rows):
                search = TopKSearch(
                    CoverTree.build(
                        _to_padded_matrix(query_rows["vector"], dim),
                        np.arange(len(query_rows)),
                        1,
                    ),
                    count,
                )
                search.visit(tree)
                lower_bounds[search.queries.labels] = search.floors
            queries = query_rows.select(["place", "query_no", "vector"]).append_column(
                "floor", pa.array(lower_bounds)
            )
            query_list = pa.ListArray.from_arrays(
                [0, len(query_rows)], queries.to_struct_array()
            )
            yield pa.record_batch(
                {
                    "data": pa.array([tree and _tree_to_row(tree)], tree_type),
                    "queries": query_list,
                }
            )

    sort_keys = ["place", xxhash64("vec_id", "query_no")]
    sorted_df = positioned_df.repartitionByRange(
        partitions(positioned_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return stored(
        sorted_df.mapInArrow(
            index_blocks, f"data STRUCT<{_TREE}>, queries ARRAY<STRUCT<{_QUERY}>>"
        )
    )


def _build_query_blocks(
    queries: DataFrame, slices: int, dim: int, block_rows: int
) -> DataFrame:
    """Build a tree per query ``block``, labelled with query numbers and lower bounds. ``worst`` is the lowest bound."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_rows(batches, block_rows):
            labels = np.column_stack(
                [block["query_no"].to_numpy(), block["floor"].to_numpy()]
            )
            tree = CoverTree.build(_to_padded_matrix(block["vector"], dim), labels, 1)
            yield pa.RecordBatch.from_pylist(
                [_tree_to_row(tree) | {"worst": labels[:, 1].min()}]
            )

    sorted_df = queries.repartitionByRange(
        slices, "place", "query_no"
    ).sortWithinPartitions("place", "query_no")
    trees = sorted_df.mapInArrow(index_blocks, f"{_TREE}, worst BIGINT")
    return stored(
        trees.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS block",
        )
    )


def _visits(data_trees: DataFrame, query_trees: DataFrame, slices: int) -> DataFrame:
    """Pair each data ``tree`` with every query ``block`` it may hold hits for, with an upper ``bound`` on the scores."""
    query_roots = query_trees.selectExpr(
        "slice", "block", "worst", "struct(centre, norm, radius) AS asking"
    )
    pairs = join_group_attributes(
        data_trees.selectExpr("*", f"explode(sequence(0, {slices - 1})) AS slice"),
        query_roots,
        ["slice"],
    )
    dot_product = "aggregate(zip_with(centre, asking.centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    margin = f"{1 + TOLERANCE!r}D * (norm + radius) * (asking.norm + asking.radius) - norm * asking.norm"
    return pairs.selectExpr(
        "*", f"greatest({dot_product} + {margin}, {NO_SCORE}D) AS bound"
    ).filter("bound >= worst")


def _search_top_hits(
    query_trees: DataFrame, candidate_pairs: DataFrame, slices: int, count: int
) -> DataFrame:
    """Return each query's top hits per salt bucket (``lane``), streaming data trees against one query tree at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["tree"])
        )
        for _, block_group in groupby(rows, lambda row: row[0]):
            trees = (CoverTree.from_bytes(tree.as_py()) for _, tree in block_group)
            query_tree = next(trees)
            search = TopKSearch(query_tree, count, query_tree.labels[:, 1])
            for data_tree in trees:
                search.visit(data_tree)
            is_hit = (search.scores > NO_SCORE) & (
                search.scores >= search.floors[:, None]
            )
            query_numbers = query_tree.labels[is_hit.nonzero()[0], 0]
            yield pa.record_batch(
                {
                    "query_no": query_numbers,
                    "vec_id": search.labels[is_hit],
                    "score": search.scores[is_hit],
                }
            )

    num_salts = -(-partitions(candidate_pairs) // slices)
    query_side = query_trees.selectExpr(
        "slice", "block", "tree", f"explode(sequence(0, {num_salts - 1})) AS lane"
    )
    data_side = candidate_pairs.selectExpr(
        "slice",
        "block",
        "tree",
        f"int(pmod(xxhash64(tree), {num_salts})) AS lane",
        "bound",
    )
    partitioned = union([query_side, data_side]).repartitionById(
        slices * num_salts, col("slice") * num_salts + col("lane")
    )
    sorted_df = partitioned.sortWithinPartitions(
        "block", desc_nulls_first("bound")
    ).select("block", "tree")
    return sorted_df.mapInArrow(
        search_partition, "query_no BIGINT, vec_id BIGINT, score BIGINT"
    )


def _merge_and_rank_hits(
    hits: DataFrame, queries: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Merge and rank each query's hits across salt buckets. A self-match has the query's ID and its squared norm as score."""
    top_hits = top_n_per_group(
        hits, ["query_no"], "score DESC, vec_id", k + exclude_self, "place"
    )
    hit_lists = aggregate(
        top_hits,
        ["query_no"],
        "sort_array(collect_list(struct(place, vec_id, score))) AS hits",
    )
    self_score = f"coalesce(aggregate(vector, 0L, (total, x) -> try_add(total, try_multiply(x, x))), {-NO_SCORE - 1}L)"
    joined = hit_lists.join(
        queries.selectExpr(
            "query_no", "vec_id AS query_id", f"{self_score} AS own_score"
        ),
        "query_no",
    )
    self_rank = "array_position(transform(hits, hit -> hit.vec_id = query_id AND hit.score = own_score), true)"
    filtered_hits = f"slice(filter(hits, hit -> hit.place <> {self_rank if exclude_self else 0}), 1, {k})"
    return joined.selectExpr(
        "query_id", f"posexplode({filtered_hits}) AS (before, hit)"
    ).selectExpr("query_id", "before + 1 AS rank", "hit.vec_id", "hit.score")


def search_top_k(
    data: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` rows of ``data`` with the largest inner product for each query.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantize_embeddings``. The result is exact
    and has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller ID. With
    ``exclude_self``, a query does not match its own row. The shared tree is built from at most ``sample_rows`` rows,
    but every row is indexed.

    Rows with a null ID, vector or component are dropped. Duplicate rows are treated as separate queries and
    candidates. Shorter vectors, including empty ones, are zero-padded. Scores that overflow are clamped to the
    64-bit range. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, sample_rows) < 1:
        raise ValueError("k and sample_rows must be at least 1.")
    data, queries = (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
        ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        for df in (data, queries)
    )
    queries = stored(
        queries.selectExpr("*", "monotonically_increasing_id() AS query_no")
    )
    combined = stored(union([data, queries]))
    num_rows, num_queries, dim = combined.selectExpr(
        "count(*)", "count(query_no)", "greatest(max(size(vector)), 1)"
    ).first()
    if not num_queries:
        return data.sparkSession.createDataFrame(
            [], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
        )
    block_rows = max(BLOCK_VALUES.of(combined) // dim, 1)
    num_hits = k + exclude_self
    blocks = _build_data_blocks(
        _assign_tree_positions(combined, num_rows, dim, sample_rows),
        dim,
        block_rows,
        num_hits,
    )
    slices = -(-num_queries // block_rows)
    query_trees = _build_query_blocks(
        blocks.selectExpr("inline(queries)"), slices, dim, block_rows
    )
    candidate_pairs = _visits(
        blocks.filter("data IS NOT NULL").select("data.*"), query_trees, slices
    )
    return _merge_and_rank_hits(
        _search_top_hits(query_trees, candidate_pairs, slices, num_hits),
        queries,
        k,
        exclude_self,
    )
