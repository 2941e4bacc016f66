"""Test encoding, length profiles and sequence packing against whole-text tokenization."""

import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sightline.llm import queries
from sightline.llm.packing import pack
from sightline.llm.token_counts import (
    compute_length_profile,
    compute_length_quantiles,
    compute_truncated_totals,
    with_token_counts,
)
from sightline.llm.tokens import DEFAULT_VOCABULARY, build_encoder
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

EDGE_CASE_STRINGS = [
    *"aZéÿµß²½'.,!< \t\n\x1c\x85\xa0\xadİΣ\u0301\u030cJ你😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
CHARACTERS = (
    st.sampled_from(EDGE_CASE_STRINGS)
    | st.characters(max_codepoint=255)
    | st.characters(codec="utf-8")
)


def vocabulary(name: str = DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def unpacked(ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", ids)]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return build_encoder(vocabulary().read_text(encoding="utf-8"))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(CHARACTERS).map("".join), max_size=4))
def test_word_by_word_encoding_equals_whole_text_encoding(encode, ids_of, texts):
    assert list(
        map(unpacked, encode(pa.array(texts, pa.binary())).to_pylist())
    ) == list(map(ids_of, texts))


def test_malformed_bytes_are_encoded_as_replacement_character(encode, ids_of):
    # The input is deliberately invalid UTF-8.
    assert unpacked(encode(pa.array([b"Caf\xe9 \xc3 ok."]))[0].as_py()) == ids_of(
        "Caf\ufffd \ufffd ok."
    )


@pytest.mark.parametrize("room", [0, 100, 1 << 20])
def test_word_cache_size_does_not_affect_token_ids(encode, ids_of, monkeypatch, room):
    monkeypatch.setattr("sightline.llm.tokens._REMEMBERED_BYTES", room)
    # Synthetic inputs; one is deliberately invalid UTF-8.
    texts = [
        b"",
        b"one two, three",
        b" \n",
        b"Three two one!",
        b"Caf\xe9 two",
        "zwölf 你 one".encode() * 40,
    ]
    for text in texts * 2:
        assert unpacked(encode(pa.array([text]))[0].as_py()) == ids_of(
            text.decode(errors="replace")
        )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = vocabulary("byte_bpe_50k.json")
    text = "Two  spaces\n\nand a line"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert (
        unpacked(
            build_encoder(path.read_text(encoding="utf-8"))(pa.array([text.encode()]))[
                0
            ].as_py()
        )
        == expected
    )


def test_length_profile_totals_quantiles_and_truncation(spark, ids_of):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (i, generate_text(rng, rng.randint(1, 30))) for i in range(184)
    ]
    lengths = sorted(len(ids_of(row[1])) for row in rows)
    profile_df = compute_length_profile(with_token_counts(documents(spark, rows)))
    profile_rows = profile_df.collect()
    assert {row.n_tokens: row.n_docs for row in profile_rows} == Counter(lengths)
    for row in profile_rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_docs, row.total_tokens) == (200, sum(lengths))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
    quantiles = dict(compute_length_quantiles(profile_df, [0, 0.5, 0.99, 1]).collect())
    assert quantiles == {
        0: lengths[0],
        0.5: lengths[99],
        0.99: lengths[197],
        1: lengths[-1],
    }
    limits = [0, 1, 17, 2048, 10**12]
    assert sorted(
        map(tuple, compute_truncated_totals(profile_df, limits).collect())
    ) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]


def test_pack_splits_documents_into_power_of_two_sequences(either_spark, ids_of):
    rows = make_edge_case_rows() + [(n, "a " * n) for n in (62, 63, 64, 127, 128)]
    sequences = (
        pack(documents(either_spark, rows), max_length=64, batch_tokens=128)
        .orderBy("sequence_id")
        .collect()
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids, start = [*ids_of(text), 1], 0
        while start < len(ids):
            length = min(64, 2 ** ((len(ids) - start).bit_length() - 1))
            expected[doc_id, start, length, len(ids), *ids[start : start + length]] += 1
            start += length
    assert (
        Counter(
            (seq.doc_id, seq.start, seq.length, seq.doc_tokens, *unpacked(seq.ids))
            for seq in sequences
        )
        == expected
    )
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert [seq.length for seq in sequences] == sorted(
        (2**seq.bucket for seq in sequences), reverse=True
    )
    for bucket in range(7):
        batch_numbers = [seq.batch_no for seq in sequences if seq.bucket == bucket]
        assert batch_numbers == [
            position * 2**bucket // 128 for position in range(len(batch_numbers))
        ]


def test_packing_preserves_all_tokens_of_sample_corpus(spark, small_dir, ids_of):
    ids = {
        row.doc_id: [*ids_of(row.text), 1]
        for row in queries.read_documents(spark, small_dir).collect()
    }
    sequences = queries.packed_sequences(spark, small_dir).collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, ids.values()))
    for seq in sequences:
        expected_ids = ids[seq.doc_id][seq.start : seq.start + seq.length]
        assert seq.ids_crc32 == zlib.crc32(
            struct.pack(f"<{seq.length}I", *expected_ids)
        )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), max_length=1000)
