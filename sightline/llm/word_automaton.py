"""Hashed unigram and bigram features, extracted with an Aho-Corasick automaton (Aho and Corasick, 1975).

Each distinct word is hashed once and added to the dictionary between two delimiters, with its CRC and length as the
payload. A scan then emits one payload per word. CRCs are linear, so the CRC of a space-joined bigram can be derived
from the two payloads without building the string. Each dictionary covers a single bounded-size chunk of text,
so it stays small regardless of the corpus vocabulary size.
"""

import re
from collections.abc import Iterator, Sequence
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np

# Translation table that lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMAL_FORM = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Normalized text has no punctuation, so this sentinel, whose payload has length 0, can safely separate texts.
_TEXT_END = b"|"
_STRETCH_BYTES = 1 << 18
# Words longer than this are replaced with a short alias to limit the depth of the automaton.
_ALIAS_ABOVE = 255
_LONG_WORD = re.compile(rb"(?<= )[^ ]{%d,}" % (_ALIAS_ABOVE + 1))
_CRC_BITS = 32


def _encode_payload(word: bytes) -> int:
    return len(word) << _CRC_BITS | crc32(word)


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split a text that starts and ends with a space into chunks that also start and end with a space."""
    start = 0
    while start < len(text) - 1:
        end = text.index(b" ", min(start + _STRETCH_BYTES, len(text) - 1))
        yield text[start : end + 1]
        start = end


def _scan_words(stretch: bytes) -> np.ndarray:
    """Return the payload of each word in a chunk of text, in order."""
    dictionary = {word: _encode_payload(word) for word in set(stretch.split())} | {
        _TEXT_END: 0
    }
    if aliases := {
        word: b"#%d" % i
        for i, word in enumerate(dictionary)
        if len(word) > _ALIAS_ABOVE
    }:
        stretch = _LONG_WORD.sub(lambda word: aliases[word[0]], stretch)
        dictionary = {
            aliases.get(word, word): payload for word, payload in dictionary.items()
        }
    automaton = ahocorasick.Automaton()
    for word, payload in dictionary.items():
        automaton.add_word(f" {word.decode('latin-1')} ", payload)
    automaton.make_automaton()
    return np.fromiter(
        map(itemgetter(1), automaton.iter(stretch.decode("latin-1"))), np.int64
    )


def _apply_crc_maps(
    tables: np.ndarray, crcs: np.ndarray, table_index: np.ndarray | int = 0
) -> np.ndarray:
    """Apply a linear map to each CRC. Each map is a 4 x 256 lookup table, indexed by byte position and byte value."""
    flat_tables = tables.reshape(-1)
    offset = table_index * 1024
    return np.bitwise_xor.reduce(
        [
            flat_tables[offset + 256 * byte + (crcs >> 8 * byte & 255)]
            for byte in range(4)
        ]
    )


def _identity_crc_map() -> np.ndarray:
    return np.arange(256) << 8 * np.arange(4)[:, None]


def _build_crc_shift_maps(lengths: np.ndarray) -> np.ndarray:
    """For each length, build the map from a prefix's CRC to its contribution after appending that many bytes."""
    shift_map = np.array(
        [
            [crc32(b"\0", crc) ^ crc32(b"\0") for crc in row]
            for row in _identity_crc_map().tolist()
        ]
    )
    tables = np.tile(_identity_crc_map(), (len(lengths), 1, 1))
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        has_bit = lengths >> bit & 1 == 1
        tables[has_bit] = _apply_crc_maps(shift_map, tables[has_bit])
        shift_map = _apply_crc_maps(shift_map, shift_map)
    return tables


def combine_bigram_crcs(
    first_crcs: np.ndarray, second_crcs: np.ndarray, second_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each space-joined bigram from the two words' CRCs and the second word's length."""
    lengths = np.union1d(second_lengths, [1])
    shift_maps = _build_crc_shift_maps(lengths)
    prefix_crcs = _apply_crc_maps(
        shift_maps, first_crcs, np.searchsorted(lengths, 1)
    ) ^ crc32(b" ")
    return (
        _apply_crc_maps(
            shift_maps, prefix_crcs, np.searchsorted(lengths, second_lengths)
        )
        ^ second_crcs
    )


def extract_hashed_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the CRC-32 of every unigram and bigram, concatenated in text order, and the feature count per text.

    Words are runs of ASCII letters, digits and non-ASCII bytes, with A-Z lowercased.
    """
    normalized = b"".join(
        b" %s %s " % (text.translate(_NORMAL_FORM), _TEXT_END) for text in texts
    )
    lengths, crcs = np.divmod(
        np.concatenate([[0], *map(_scan_words, _split_into_chunks(normalized))]),
        1 << _CRC_BITS,
    )
    features = np.column_stack(
        [combine_bigram_crcs(crcs[:-1], crcs[1:], lengths[1:]), crcs[1:]]
    )
    is_word = lengths > 0
    word_counts = np.diff(np.flatnonzero(~is_word)) - 1
    return features[
        np.column_stack([is_word[:-1] & is_word[1:], is_word[1:]])
    ], np.maximum(2 * word_counts - 1, 0)
