"""Prefix trie over conversations, with one node per distinct prefix of turns.

The trie shows where conversations branch and how many words are saved by storing or attending to each shared prefix
once. Conversations are encoded as paths of turn digests, range-sorted, and split into chunks of bounded size. Each
chunk finalizes the nodes it fully contains and contracts the rest into a few open branches, which are sorted and
merged recursively until one chunk remains. This avoids skew: a first turn shared by most conversations never sends
them all to a single task.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sightline.llm.batches import rebatch_by_rows
from sightline.llm.prefix_forest import DIGEST_BYTES, Branch, Forest
from sightline.llm.rows import stored
from sightline.llm.text import words
from sightline.operators.frames import (
    aggregate,
    over_clause,
    repartition_by_keys,
    union,
)
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.settings import Setting, partitions

# Number of sorted paths merged into one forest.
MAX_PATHS_PER_FOREST = Setting("spark.sightline.llm.forestPaths", 10_000)

_TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("node_id", "parent_id", "conv_id", "depth", "parent_conv_id", *_TOTALS)
_BRANCH_COLUMNS = ("path", "words", "conv_id", *_TOTALS)
# Each row is either a finalized node (null path) or an open branch (non-null path).
_FOREST_SCHEMA = pa.schema(
    dict.fromkeys(NODE_COLUMNS, pa.int64())
    | {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        "path": pa.binary(),
        "words": pa.list_(pa.int32()),
    }
)


def _digest(expr: str) -> str:
    return f"substring(unhex(sha2({expr}, 256)), 1, {DIGEST_BYTES})"


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )


def order_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based ``depth``, using the ``build_trie`` ordering."""
    depth_expr = (
        f"bigint(row_number() {over_clause(['conv_id'], 'turn, role, text')}) AS depth"
    )
    return _normalize_turns(turns).selectExpr("conv_id", depth_expr, "role", "text")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node_id``.

    Each node has a ``node_id``, ``parent_id`` and ``depth``. ``n_convs`` counts the conversations that share its
    prefix; ``conv_id`` is their minimum id, and ``parent_conv_id`` is the parent's ``conv_id``. ``n_leaves`` counts
    the leaves in its subtree, including the node itself. ``saved_tokens`` sums, over that subtree, the word count of
    each node's last turn multiplied by ``n_convs - 1``.
    """

    turns: DataFrame
    nodes: DataFrame
    ends: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text``: all conversations, prefixes deduplicated."""
        return self.nodes.join(order_turns(self.turns), ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-joined ids that end at each node.

        Ids are sorted and serialized in parallel. SHA-256 cannot be partially aggregated, so each node's chunks
        are then streamed through a single task, one at a time.
        """
        sort_keys = ["node_id", "conv_id"]
        ends = self.ends.repartitionByRange(
            partitions(self.ends), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        id_chunks = ends.mapInArrow(
            _collect_conv_ids, "node_id BINARY, conv_id BIGINT, ids STRING"
        )
        sorted_chunks = repartition_by_keys(id_chunks, "node_id").sortWithinPartitions(
            *sort_keys
        )
        digests = sorted_chunks.mapInArrow(
            _hash_path_chunks, "node_id BINARY, digest STRING"
        )
        return self.nodes.join(digests, "node_id", "left").selectExpr(
            *NODE_COLUMNS, "coalesce(digest, sha2('', 256)) AS ends_sha256"
        )


def _collect_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["node_id"].to_pylist(), batch["conv_id"].to_pylist())
        by_node = {
            node_id: [conv_id for _, conv_id in group]
            for node_id, group in groupby(rows, itemgetter(0))
        }
        id_csvs = [",".join(map(str, ids)) for ids in by_node.values()]
        yield pa.record_batch(
            {
                "node_id": list(by_node),
                "conv_id": [ids[0] for ids in by_node.values()],
                "ids": id_csvs,
            }
        )


def _hash_path_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_digests(node_ids: list[bytes]) -> pa.RecordBatch:
        digests = pa.array(
            [hashers.pop(node_id).hexdigest() for node_id in node_ids], pa.string()
        )
        return pa.record_batch(
            {"node_id": pa.array(node_ids, pa.binary()), "digest": digests}
        )

    hashers = {}
    for batch in batches:
        for node_id, ids in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist()):
            if node_id in hashers:
                hashers[node_id].update(f",{ids}".encode())
            else:
                hashers[node_id] = sha256(ids.encode())
        yield flush_digests(list(hashers)[:-1])
    yield flush_digests(list(hashers))


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` and ``words``. Text is shuffled only to break ties on the turn number."""
    steps = _normalize_turns(turns).selectExpr("*", "struct(conv_id, turn) AS place")
    ties = LookupTable(
        aggregate(steps, ["place"], "count(*) AS sharing").where("sharing > 1")
    )
    steps = (
        ties.onto(steps, ["place"], "left")
        if ties.rows
        else steps.selectExpr("*", "1 AS sharing")
    )
    digest = _digest("concat(octet_length(role), ':', role, text)")
    step = f"struct(turn, IF(sharing > 1, struct(role, text), NULL), {digest} AS digest, size({words('text')}) AS size)"
    extra_id_dfs = (
        []
        if conv_ids is None
        else [conv_ids.selectExpr("bigint(conv_id) AS conv_id").na.drop()]
    )
    steps_by_conv = aggregate(
        union([steps.selectExpr("conv_id", f"{step} AS step"), *extra_id_dfs]),
        ["conv_id"],
        "sort_array(collect_list(step)) AS steps",
    )
    path_expr = "unhex(array_join(transform(steps, step -> hex(step.digest)), ''))"
    return steps_by_conv.selectExpr(
        "conv_id", f"{path_expr} AS path", "steps.size AS words"
    )


def _build_forests(branches: DataFrame, chunk_size: int, is_whole: bool) -> DataFrame:
    """Sort the branches, split them into chunks, and return each chunk's finalized nodes and open branches."""

    def merge_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_rows(batches, chunk_size):
            forest = Forest([Branch(**row) for row in chunk.to_pylist()], is_whole)
            for branch in forest.open_branches:
                branch.waiting.clear()
            yield pa.RecordBatch.from_pylist(
                [*forest.nodes, *map(asdict, forest.open_branches)], _FOREST_SCHEMA
            )

    partitioned = branches.repartitionByRange(
        1 if is_whole else partitions(branches), "path", "conv_id"
    )
    return stored(
        partitioned.sortWithinPartitions("path", "conv_id").mapInArrow(
            merge_paths, from_arrow_schema(_FOREST_SCHEMA)
        )
    )


def _build_nodes(branches: DataFrame, n_branches: int, chunk_size: int) -> DataFrame:
    """Recursively build all nodes on the paths of ``branches``, which has ``n_branches`` rows."""
    forests = _build_forests(
        branches.select(*_BRANCH_COLUMNS), chunk_size, is_whole=n_branches <= chunk_size
    )
    finalized = forests.where("path IS NULL").select(*NODE_COLUMNS)
    open_branches = forests.where("path IS NOT NULL")
    if n_branches <= chunk_size:
        return finalized
    # The branch count only fails to shrink when the trie depth is close to the chunk size. Increasing the chunk
    # size in that case guarantees termination.
    n_open = open_branches.count()
    shared_nodes = stored(
        _build_nodes(
            open_branches, n_open, chunk_size * (1 if 2 * n_open <= n_branches else 4)
        )
    )
    parents = shared_nodes.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    resolved_children = join_group_attributes(
        finalized.where("parent_conv_id IS NULL").drop("parent_conv_id"),
        parents,
        ["parent_id"],
    )
    return union(
        [finalized.where("parent_conv_id IS NOT NULL"), resolved_children, shared_nodes]
    )


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with the root at depth 0.

    Turns are compared by a 128-bit SHA-256 digest of their role and full text. Text length is unbounded; each
    conversation is held in one row at 20 bytes per turn. ``conv_ids`` may list additional conversations, which
    end at the root if they have no turns.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty. Rows with a null ``conv_id`` and extra columns are ignored. With no
    conversations the trie has no nodes, not even a root.
    """
    paths = stored(_build_paths(turns, conv_ids))
    branches = paths.selectExpr(
        "*", "1L AS n_convs", "0L AS n_children", "0L AS n_leaves", "0L AS saved_tokens"
    )
    nodes = _build_nodes(branches, paths.count(), MAX_PATHS_PER_FOREST.of(paths))
    return PrefixTrie(
        turns, nodes, paths.selectExpr(f"{_digest('path')} AS node_id", "conv_id")
    )
