"""Test closed syncmer selection, alignment and similarity against reference implementations."""

import random

import pytest
import xxhash

from sightline.llm.syncmers import (
    aligned_positions,
    anchors,
    format_fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def signed_hash(parts: list[bytes]) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, seed=value)
    return value - 2**64 * (value >> 63)


def find_closed_syncmer_positions(tokens: list[str], k: int, s: int) -> list[int]:
    """Return the end position of the first occurrence of each distinct closed syncmer."""
    padded = [b""] * (k - 1) + [token.encode() for token in tokens] + [b""] * (k - 1)
    smer_hashes = [
        signed_hash(padded[start : start + s]) for start in range(len(padded) - s + 1)
    ]
    first_positions = {}
    for start in range(len(padded) - k + 1 if tokens else 0):
        if min(smer_hashes[start : start + k - s + 1]) in (
            smer_hashes[start],
            smer_hashes[start + k - s],
        ):
            first_positions.setdefault(tuple(padded[start : start + k]), start)
    return list(first_positions.values())


@pytest.mark.parametrize(("k", "s"), [(12, 2), (7, 3), (2, 1)])
def test_anchors_match_closed_syncmers(spark, k, s):
    docs_df = documents(spark, [row for row in make_edge_case_rows() if row[0] != -1])
    fingerprinted_df = with_fingerprints(docs_df, k=k, s=s)
    assert fingerprinted_df.columns == docs_df.columns
    for row in fingerprinted_df.collect():
        assert sorted(
            anchor % 2**31 for anchor in row.anchors
        ) == find_closed_syncmer_positions(split_words(row.text), k, s)


def compare_pairs(spark, *pairs: tuple):
    pairs_df = spark.createDataFrame(list(pairs), "one STRING, other STRING")
    anchors_df = pairs_df.select(anchors("one").alias("a"), anchors("other").alias("b"))
    return anchors_df.select(
        fingerprint_similarity("a", "b"),
        aligned_positions("a", "b"),
        format_fingerprint("a") == format_fingerprint("b"),
    ).collect()


def test_aligns_shifted_passage(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 200)
    ((similarity, positions, _),) = compare_pairs(
        spark,
        (
            f"{generate_text(rng, 30)} {passage}",
            f"{generate_text(rng, 100)} {passage} end",
        ),
    )
    assert 0.4 < similarity < 0.7
    assert {right - left for left, right in positions} == {70}
    assert positions[0].left <= 30 + 21 and positions[-1].left >= 229 - 10


def test_similarity_ranges_from_zero_for_unrelated_to_one_for_identical(spark):
    rng = random.Random(1)
    text = generate_text(rng, 300)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400))
    pairs = (
        (text, text),
        (None, " "),
        (text, generate_text(rng, 300)),
        (text, ""),
        (text, f"{text}x"),
        (cjk_text, cjk_text[7:]),
    )
    identical, both_empty, unrelated, one_empty, last_word_changed, shifted = (
        compare_pairs(spark, *pairs)
    )
    assert identical[::2] == both_empty[::2] == (1, True)
    assert unrelated[::2] == one_empty[::2] == (0, False)
    assert 0.8 < last_word_changed[0] < 1 and 0.8 < shifted[0] < 1


def compute_reference_similarity(left_text: str, right_text: str) -> float:
    def build_syncmer_index(text: str) -> dict[tuple, int]:
        padded = [""] * 11 + split_words(text) + [""] * 11
        return {
            tuple(padded[end : end + 12]): end
            for end in find_closed_syncmer_positions(split_words(text), 12, 2)
        }

    left = build_syncmer_index(left_text)
    right = build_syncmer_index(right_text)
    shifts = [
        None,
        *(end - right[kmer] for kmer, end in left.items() if kmer in right),
        None,
    ]
    match_count = sum(
        shift in (0, prev_shift, next_shift)
        for prev_shift, shift, next_shift in zip(shifts, shifts[1:], shifts[2:])
    )
    return match_count / (len(left) + len(right) - match_count)


def test_similarity_matches_reference_for_short_and_long_texts(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, size, "a b") for size in (1, 5, 40, 300, 300, 100_000, 20)
    ]
    pairs = list(zip(texts, texts[1:]))
    pairs += [
        (text, text[: len(text) - len(text) // 4] + next_text[: len(text) // 4])
        for text, next_text in pairs
    ]
    pairs += [
        (text, f"{text[len(text) // 2 :]} {text[: len(text) // 2]}") for text in texts
    ]
    assert [row[0] for row in compare_pairs(spark, *pairs)] == pytest.approx(
        [compute_reference_similarity(*p) for p in pairs], abs=1e-3
    )
