"""Test importance resampling against a brute-force reference that builds and hashes every feature."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm import queries, queries_sql, word_automaton
from sightline.llm.resampling import resample
from sightline.llm.word_automaton import extract_hashed_features, combine_bigram_crcs
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
    run_sql,
)


def compute_feature_crcs(text: bytes) -> list[int]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return [crc32(feature) for feature in (*words, *map(b" ".join, pairwise(words)))]


def brute_force_scores(
    rows: list[tuple], target_texts: list[str | None], buckets: int = 10_000
) -> list[tuple]:
    def hash_to_buckets(text: str | None) -> list[int]:
        return [crc % buckets for crc in compute_feature_crcs((text or "").encode())]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_to_buckets(text))
        for texts in ([r[1] for r in rows], target_texts)
    )
    totals = (source_counts.total() + buckets, target_counts.total() + buckets)
    scored = []
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    for doc_id, text, *_ in rows:
        doc_buckets = hash_to_buckets(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
    eligible = sorted(
        (row for row in scored if row[1] >= 39),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return scored


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.binary(max_size=40), st.binary(max_size=700)), min_size=1))
def test_combined_word_crcs_match_bigram_crc(pairs):
    first_crcs, second_crcs, lengths = np.array(
        [(crc32(a), crc32(b), len(b)) for a, b in pairs]
    ).T
    assert combine_bigram_crcs(first_crcs, second_crcs, lengths).tolist() == [
        crc32(a + b" " + b) for a, b in pairs
    ]


# Words with shared prefixes or suffixes, bytes that resemble markers and aliases, and synthetic invalid UTF-8.
byte_fragments = st.sampled_from(
    [
        b"a",
        b"ab",
        b"B",
        b" ",
        b"  ",
        b"|",
        b"#0",
        b"\0",
        b"_",
        b"\xff",
        b"\x85",
        b"z" * 256,
    ]
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(byte_fragments).map(b"".join), min_size=1),
    st.sampled_from([1, 7, 1000]),
)
def test_feature_extraction_respects_word_and_text_boundaries(texts, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_automaton, "_STRETCH_BYTES", chunk_bytes)
        crcs, sizes = extract_hashed_features(texts)
    assert [
        sorted(text_crcs) for text_crcs in np.split(crcs, np.cumsum(sizes)[:-1])
    ] == [sorted(compute_feature_crcs(text)) for text in texts]


def test_feature_extraction_handles_multi_megabyte_word():
    text = b"short " + b"Long" * 1_000_000 + b" tail"
    assert sorted(extract_hashed_features([text])[0]) == sorted(
        compute_feature_crcs(text)
    )


@pytest.mark.parametrize(
    ("session", "buckets"), [("spark", 10_000), ("cramped_spark", 70_000), ("spark", 7)]
)
def test_scores_and_ranks_match_brute_force_on_edge_cases(request, session, buckets):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    rows = (
        [(i, generate_text(rng, rng.randint(17, 30))) for i in range(200)]
        + make_edge_case_rows()
        + [(200, generate_text(rng, 300_000))]
    )
    rows += [(201, "Ba ko, mi! " * 10)] * 9
    target_texts = [
        None,
        "",
        "ba ko mi " * 30,
        *(generate_text(rng, 50, "ba ko mi") for _ in range(20)),
    ]
    sample = resample(
        documents(spark, rows),
        documents(spark, list(enumerate(target_texts))),
        buckets=buckets,
    )
    assert has_same_rows(
        sample.scores().collect(), brute_force_scores(rows, target_texts, buckets)
    )


def test_scores_every_row_when_target_is_empty(spark):
    sample = resample(documents(spark, make_edge_case_rows()), documents(spark, []))
    assert has_same_rows(
        sample.scores().collect(), brute_force_scores(make_edge_case_rows(), [])
    )


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(1)
    target_syllables = "sch eit ung"
    docs_df = documents(
        spark,
        [
            (
                i,
                (
                    generate_text(rng, 40, target_syllables)
                    if i % 4 == 0
                    else generate_text(rng, 40)
                ),
            )
            for i in range(800)
        ],
    )
    sampled_df = resample(
        docs_df,
        documents(spark, [(0, generate_text(rng, 20_000, target_syllables))]),
        percent=10,
    ).documents()
    rows = sampled_df.collect()
    assert sampled_df.columns == docs_df.columns and {row.score for row in rows} == {
        "extra"
    }
    assert sorted(row.rank for row in rows) == list(range(1, 81))
    assert sum(row.doc_id % 4 == 0 for row in rows) > 48


def test_importance_sample_matches_sql_on_sample_corpus(spark, small_dir):
    expected = run_sql(queries_sql.IMPORTANCE_SAMPLE, small_dir)
    assert_same_rows(queries.importance_sample(spark, small_dir).toArrow(), expected)
