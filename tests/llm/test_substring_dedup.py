"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm import queries, substring_dedup
from sightline.llm.substring_dedup import BUCKET_BYTES, remove_repeated_substrings
from sightline.llm.suffix_sort import split_into_anchor_runs, find_unique_windows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)


def brute_force_dedup(
    texts: list[str | None], width: int
) -> list[tuple[int, list, bytes]]:
    """Return the size in bytes, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def make_rows_with_duplicates(width: int) -> list[tuple]:
    rng = random.Random(width)
    sizes = 3 * width, width, width - 1, width, width
    passage, exact_width, too_short, first, second = (
        generate_text(rng, 400)[:size] for size in sizes
    )
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))}{passage}{generate_text(rng, rng.randint(0, 60))}"
        for _ in range(40)
    ]
    texts += [
        f"<{exact_width}>",
        exact_width,
        f"[{too_short}]",
        f"({too_short})",
        f"{first}{second}",
        f"1{first}2",
        f"3{second}4",
    ]
    split_across_docs = generate_text(rng, 400)[:width]
    repeated_in_doc = generate_text(rng, 50)
    texts += [
        split_across_docs,
        f"A{split_across_docs[: width // 2]}",
        f"{split_across_docs[width // 2 :]}B",
        f"{repeated_in_doc}|{repeated_in_doc}",
    ]
    texts += [
        "z" * width,
        "y" * (width + 1),
        "é" * width + "è",
        "ê" + "é" * width,
        generate_text(rng, 900, "a b"),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("session", "width"),
    [("spark", 200), ("cramped_spark", 200), ("cramped_spark", 21)],
)
def test_removes_exactly_the_repeated_windows(request, session, width):
    rows = make_rows_with_duplicates(width)
    actual = remove_repeated_substrings(
        documents(request.getfixturevalue(session), rows), width
    ).collect()
    expected = [
        (row[0], *result)
        for row, result in zip(rows, brute_force_dedup([row[1] for row in rows], width))
    ]
    assert has_same_rows(
        [
            (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
            for r in actual
        ],
        expected,
    )


def test_repeated_passages_match_brute_force_on_sample_corpus(spark, small_dir):
    doc_ids, texts = zip(
        *queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            doc_ids, brute_force_dedup(texts, 200)
        )
    ]
    assert any(row[2] for row in expected)
    assert has_same_rows(
        queries.repeated_passages(spark, small_dir).collect(), expected
    )


def create_strings_df(spark, texts: list[str]):
    return documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS id_hash",
        "0L AS text_hash",
        "0L AS start",
        "binary(text) AS bytes",
        "1L AS copies",
    )


def make_near_duplicates(count: int) -> list[str]:
    rng = random.Random(0)
    words = generate_text(rng, 120).split()
    edits = (
        {rng.randrange(120): generate_text(rng, 1) for _ in range(2)}
        for _ in range(count)
    )
    return [
        " ".join(
            replacements.get(position, word) for position, word in enumerate(words)
        )
        for replacements in edits
    ]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(BUCKET_BYTES.key, 5000)
    passage = generate_text(rng, 100)
    texts = [
        f"{generate_text(rng, 50)}{passage}{generate_text(rng, 50)}" for _ in range(300)
    ]
    bucket_sizes = Counter()
    output_counts = Counter()
    anchor_by_window = {}
    for run in substring_dedup._build_balanced_buckets(
        create_strings_df(session, texts), 200, 32
    ).collect():
        bucket_sizes[run.anchor] += len(run.bytes)
        for window in (
            run.bytes[start : start + 200].decode()
            for start in range(len(run.bytes) - 199)
        ):
            output_counts[window] += run.copies
            assert anchor_by_window.setdefault(window, run.anchor) == run.anchor
    assert max(bucket_sizes.values()) <= 5000
    input_counts = Counter(
        text[start : start + 200] for text in texts for start in range(len(text) - 199)
    )
    assert output_counts.keys() == input_counts.keys() and all(
        min(count, 2) <= output_counts[w] <= count for w, count in input_counts.items()
    )


def test_run_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    session = spark.newSession()
    original_distinct = substring_dedup._distinct
    run_counts = []
    runs_per_document = []
    session.conf.set(BUCKET_BYTES.key, 100_000)
    monkeypatch.setattr(
        substring_dedup,
        "_distinct",
        lambda runs: run_counts.append(runs.count()) or original_distinct(runs),
    )
    for count in (1000, 16_000):
        run_counts.clear()
        substring_dedup._build_balanced_buckets(
            create_strings_df(session, make_near_duplicates(count)), 200, 32
        )
        assert len(run_counts) > 1
        runs_per_document.append(sum(run_counts) / count)
    assert runs_per_document[1] < 1.2 * runs_per_document[0]


def test_splitting_near_duplicate_buckets_preserves_all_windows(spark):
    session = spark.newSession()
    texts = make_near_duplicates(1500)
    session.conf.set(BUCKET_BYTES.key, 20_000)
    actual = (
        remove_repeated_substrings(documents(session, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ] == brute_force_dedup(texts, 200)


repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abababab", b"aaaaaaaaaaaa"]), min_size=30
).map(b"".join)


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(8, 30))
def test_find_unique_windows_matches_brute_force(data, width):
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    unique_starts = find_unique_windows(
        np.frombuffer(data, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows)),
        width,
    )
    assert unique_starts.tolist() == [
        start for start, window in enumerate(windows) if windows.count(window) == 1
    ]


def test_anchor_runs_are_independent_of_batching():
    rng = random.Random(1)
    text = f"{generate_text(rng, 9000)}{'ab' * 9000}".encode()
    preceding_text = generate_text(rng, 333).encode()
    standalone_runs = split_into_anchor_runs(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), 200, 32
    )
    batched_runs = split_into_anchor_runs(
        np.frombuffer(preceding_text + text, np.uint8),
        np.cumsum([0, len(preceding_text), len(text)]),
        200,
        32,
    )
    assert standalone_runs.windows.sum() == len(text) - 199
    assert all(
        (expected == actual[batched_runs.string == 1]).all()
        for expected, actual in zip(standalone_runs[1:], batched_runs[1:])
    )
