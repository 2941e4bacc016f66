"""Test the prefix trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sightline.llm import queries
from sightline.llm.prefix_forest import DIGEST_BYTES, Branch, Forest
from sightline.llm.prefix_trie import build_trie
from tests.llm.corpora import has_same_rows, split_words

RESULT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def create_turns_df(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return turns_df.withColumns(
        {
            name: lit("extra")
            for name in ("path", "words", "depth", "place", "step", "node_id")
        }
    )


def group_by_conversation(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }


def brute_force_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(split_words(path[-1][1]))
            for path in subtree
            if path
        )
        num_leaves = sum(not children[path] for path in subtree)
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        ends_sha256 = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
            ).encode()
        ).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_conv_id,
                len(conv_ids),
                len(children[prefix]),
                num_leaves,
                saved_tokens,
                ends_sha256,
            )
        )
    return nodes


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    texts = ["Hello there", "Go on", "", None, "é 😀\tok"]
    rows = [
        (conv_id, turn, "user", rng.choice(texts))
        for conv_id in range(150)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (conv_id, turn, "bot", "the very same")
        for conv_id in range(900, 1100)
        for turn in (0, 1)
    ]
    rows += [
        (conv_id, turn, "user", f"step {turn}")
        for conv_id in range(200, 260)
        for turn in range(conv_id - 199)
    ]
    rows += [
        (conv_id, 0, "user", "long " * 200_000 + suffix)
        for conv_id, suffix in ((300, "a"), (301, "a"), (302, "b"))
    ]
    rows += [
        (-1, 5, "a", "bc"),
        (-2, 5, "ab", "c"),
        (-3, 1, None, None),
        (2**63 - 1, None, "", ""),
        (None, 0, "", ""),
    ]
    tied_turns = [
        (400, 1, "user", "b"),
        (400, 1, "user", "a"),
        (400, None, "z", "first"),
        (400, 1, "user", "a"),
    ]
    return (
        rows
        + tied_turns
        + [
            (401, -7, "z", "first"),
            (401, 2, "user", "a"),
            (401, 3, "user", "a"),
            (401, 9, "user", "b"),
        ]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=5), min_size=1, max_size=40), st.integers(1, 12))
def test_contracted_forests_merge_into_full_trie(texts, paths_per_forest):
    branches = [
        Branch(
            b"".join(bytes([letter]) * DIGEST_BYTES for letter in text.encode()),
            [1] * len(text),
            conv_id,
            1,
        )
        for text, conv_id in sorted(zip(texts, range(len(texts))))
    ]
    forests = [
        Forest(branches[start : start + paths_per_forest], False)
        for start in range(0, len(branches), paths_per_forest)
    ]
    contracted = sorted(
        (branch for forest in forests for branch in forest.open_branches),
        key=lambda b: b.path,
    )
    nodes = [
        node for forest in (*forests, Forest(contracted, True)) for node in forest.nodes
    ]
    min_conv_ids = {node["node_id"]: node["conv_id"] for node in nodes}
    actual = [
        [
            (node | {"parent_conv_id": min_conv_ids.get(node["parent_id"])})[c]
            for c in RESULT_COLUMNS[:-1]
        ]
        for node in nodes
    ]
    expected = brute_force_trie_nodes(
        {
            conv_id: tuple(("", letter) for letter in text)
            for conv_id, text in enumerate(texts)
        }
    )
    assert has_same_rows(actual, [node[:-1] for node in expected])


def test_forest_with_hot_prefix_contracts_to_few_branches():
    hot_prefix = bytes(DIGEST_BYTES)
    forest = Forest(
        [
            Branch(hot_prefix + conv_id.to_bytes(DIGEST_BYTES), [3, 1], conv_id, 1)
            for conv_id in range(5000)
        ],
        False,
    )
    assert len(forest.nodes) == 4998 and sorted(
        branch.n_convs for branch in forest.open_branches
    ) == [1, 1, 4998]


def test_edge_case_conversations_match_brute_force(either_spark):
    rows = make_edge_case_turns()
    conv_ids_df = either_spark.createDataFrame(
        [(5,), (7000,), (-9,), (None,)], "conv_id BIGINT"
    )
    trie = build_trie(create_turns_df(either_spark, rows), conv_ids_df)
    expected = brute_force_trie_nodes(group_by_conversation(rows) | {7000: (), -9: ()})
    assert has_same_rows(
        trie.with_end_digests().select(*RESULT_COLUMNS).collect(), expected
    )


def test_conversations_can_be_reconstructed_from_nodes(cramped_spark):
    rows = make_edge_case_turns()
    trie = build_trie(create_turns_df(cramped_spark, rows))
    nodes = {bytes(node.node_id): node for node in trie.with_texts().collect()}

    def reconstruct_turns(node_id: bytes) -> tuple:
        node = nodes[bytes(node_id)]
        return (
            (*reconstruct_turns(node.parent_id), (node.role, node.text))
            if node.depth
            else ()
        )

    assert {
        end.conv_id: reconstruct_turns(end.node_id) for end in trie.ends.collect()
    } == group_by_conversation(rows)


@pytest.mark.parametrize("rows", [[], [(None, 0, "user", "nobody's")]])
def test_trie_is_empty_without_conversations(spark, rows):
    assert build_trie(create_turns_df(spark, rows)).with_end_digests().collect() == []


def test_sample_conversations_match_brute_force(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/conversations.parquet").collect()
    actual = (
        queries.shared_prefixes(spark, medium_dir)
        .select(*RESULT_COLUMNS[:-1])
        .collect()
    )
    assert has_same_rows(
        actual,
        [node[:-1] for node in brute_force_trie_nodes(group_by_conversation(rows))],
    )
