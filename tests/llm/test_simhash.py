"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from sightline.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return input rows with exact duplicates and a chain of small edits, plus the expected output rows."""
    rng = random.Random(3)
    words = generate_text(rng, 600).split()
    texts = [generate_text(rng, 40)] * 30 + [generate_text(rng, 4) for _ in range(20)]
    for _ in range(60):
        words[rng.randrange(600)] = generate_text(rng, 1).upper()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    fingerprints, group_ids = [simhash(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3:
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    members = [
        [
            row[0]
            for row, other_group_id in zip(rows, group_ids)
            if other_group_id == group_id
        ]
        for group_id in group_ids
    ]
    min_doc_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in members
    ]
    assert any(
        group_ids[a] == group_ids[b]
        and hamming_distance(fingerprints[a], fingerprints[b]) > 3
        for a, b in combinations(range(110), 2)
    )
    return rows, list(
        zip(
            [row[0] for row in rows],
            map("{:016x}".format, fingerprints),
            min_doc_ids,
            map(len, members),
        )
    )


def test_fingerprints_and_groups_match_brute_force(either_spark, corpus):
    rows, expected = corpus
    assert has_same_rows(
        find_near_duplicate_groups(documents(either_spark, rows)).collect(), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, expected = corpus
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id, _ in expected
        if doc_id == min_doc_id
    }
    assert has_same_rows(
        [
            (row.doc_id, f"{simhash(row.text):016x}")
            for row in deduplicated_df.collect()
        ],
        list(representatives),
    )


@pytest.mark.parametrize(
    ("session", "max_distance"),
    [("spark", 1), ("spark", 3), ("spark", 4), ("cramped_spark", 3)],
)
def test_finds_each_close_pair_once_in_dense_cluster(request, session, max_distance):
    rng = random.Random(max_distance)
    centre, fingerprints = rng.getrandbits(64), set()
    for bit_positions in [range(64)] * 60 + [range(40, 64)] * 60:
        fingerprints.add(
            (
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 3)))
            )
            - 2**63
        )
    fingerprints_df = request.getfixturevalue(session).createDataFrame(
        [(bits,) for bits in fingerprints], "bits BIGINT"
    )
    actual = sorted(
        map(tuple, find_close_pairs(fingerprints_df, max_distance).collect())
    )
    assert actual == [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= max_distance
    ]
