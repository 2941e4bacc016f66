"""Encode texts as little-endian uint32 token IDs using a ``tokenizers`` vocabulary."""

import json
import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from sightline.llm.batches import (
    to_binary_array,
    decode_texts,
    get_data_and_offsets,
    lookup_vocab_indices,
)

# Maps an array of texts to an array of their token IDs.
Encoder = Callable[[pa.Array], pa.Array]

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Encoding a batch uses about eight times this much memory.
MAX_TEXT_BATCH_BYTES = 4 << 20

_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_BATCH = 500
_LATIN_1_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A tokenizer with this normalizer and pre-tokenizer lowercases, drops whitespace and encodes each word independently.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to the word vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes non-null UTF-8 texts without truncating them or adding special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_word_level_encoding(json.loads(tokenizer_json)):
        return _WordEncoder(tokenizer).encode_texts
    return lambda texts: _encode_full_texts(tokenizer, texts)


def _supports_word_level_encoding(config: dict) -> bool:
    return (
        all(config[name] == expected for name, expected in _WORD_LEVEL_CONFIG.items())
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            not token["normalized"]
            and token["content"][0] in punctuation
            and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )


def _ids(tokenizer: Tokenizer, text: str | tuple[str, ...]) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, tuple), add_special_tokens=False
    )
    return np.array(encoding.ids, "<u4")


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_ids(tokenizer, text).tobytes() for text in decode_texts(texts)], pa.binary()
    )


class _CachingEncoder:
    """Encoder wrapper that encodes only cache misses and clears the cache when it exceeds its size limit."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._strings.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = strings.dictionary_encode()
        cache_indices = lookup_vocab_indices(self._strings, dict_encoded.dictionary)
        is_miss = cache_indices == len(self._strings)
        uncached = dict_encoded.dictionary.filter(is_miss)
        cache_indices[is_miss] += np.arange(len(uncached))
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached)])
        self._strings = pa.concat_arrays([self._strings, uncached])
        return self._ids.take(cache_indices).take(dict_encoded.indices)


class _WordEncoder:
    """Encoder that tokenizes each distinct word once, which is about ten times faster than encoding full texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merges = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        added_token_prefixes = {
            token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
        }
        escaped_punctuation = "".join(
            f"\\{char}" for char in punctuation if char not in added_token_prefixes
        )
        self._plain_word = (
            f"^(?P<letters>[{_LATIN_1_LETTERS}]*)(?P<marks>[{escaped_punctuation}]*)$"
        )
        self._word_ids, self._part_ids = _CachingEncoder(
            self._encode_words
        ), _CachingEncoder(self._merge)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        ids, offsets = get_data_and_offsets(self._word_ids(words.values))
        return to_binary_array(ids, np.diff(offsets[words.offsets.to_numpy()]))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Most are letters followed by punctuation, and those parts go directly to the BPE model."""
        matches = pc.extract_regex(words, self._plain_word)
        part_ids = (
            self._part_ids(pc.utf8_lower(part.fill_null("")))
            for part in matches.flatten()
        )
        fallback_ids = _encode_full_texts(
            self._tokenizer, words.filter(matches.is_null()).view(pa.binary())
        )
        return pc.replace_with_mask(
            pc.binary_join_element_wise(*part_ids, b""), matches.is_null(), fallback_ids
        )

    def _merge(self, parts: pa.Array) -> pa.Array:
        is_non_empty = pc.binary_length(parts).to_numpy() > 0
        chunks = batched(
            parts.filter(is_non_empty).to_numpy(zero_copy_only=False), _WORDS_PER_BATCH
        )
        ids = np.concatenate(
            [np.empty(0, "<u4"), *(_ids(self._merges, chunk) for chunk in chunks)]
        )
        token_counts = np.zeros(len(parts), int)
        token_counts[is_non_empty] = np.diff(
            np.flatnonzero(self._ends_word[ids]), prepend=-1
        )
        return to_binary_array(ids, ID_BYTES * token_counts)
