"""Feature selection of the words and stems that discriminate one class of labelled texts.

A stem is a prefix shared by the forms of a word, written as ``stem*``. In a highly inflected language,
no single form may be frequent enough to learn from, and a stem also matches forms not seen in training.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log

from sightline.llm.batches import split_batches_by_bytes, rebatch_by_rows, decode_texts
from sightline.llm.rows import stored
from sightline.operators.frames import aggregate
from sightline.operators.skew import join_group_attributes

# Words consist of letters, digits and underscores. For ASCII separators, a translation table is much faster than a regex.
_ASCII_SEPARATOR_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f\w]")
# Two occurrences of a word are duplicates if this many words on each side also match.
_CONTEXT_WORDS = 8
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_TEXTS_AT_ONCE = 1024
_TEXT_BYTES_AT_ONCE = 1 << 20


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, replace non-word characters with spaces and encode it as UTF-8."""
    lowercased = text.lower()
    return (
        (
            lowercased
            if lowercased.isascii()
            else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", lowercased)
        )
        .encode()
        .translate(_ASCII_SEPARATOR_TABLE)
    )


def _generate_stems(word: str) -> list[str]:
    return [
        f"{word[:length]}*"
        for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
    ]


class TermCounts(NamedTuple):
    """Sparse term counts for a batch. Each entry of ``texts`` holds one text's indices into ``terms`` and their counts."""

    terms: np.ndarray
    texts: list[tuple[np.ndarray, np.ndarray]]


class DiscriminativeTerms:
    """Selected words and stems, with their weights in ``emphasis``. A word matches at most one term."""

    def __init__(self, emphasis: Mapping[str, float]):
        self.emphasis = dict(emphasis)
        self._beginnings = tuple(
            term[:-1] for term in self.emphasis if term.endswith("*")
        )

    def counts(self, texts: pa.Array) -> Iterator[TermCounts]:
        """Return the term frequencies of each text. Words that match a selected stem are counted as that stem.

        Texts are processed in batches, so Python handles each distinct word only once per batch.
        """
        batches = rebatch_by_rows([pa.record_batch({"text": texts})], _TEXTS_AT_ONCE)
        return (
            self._count(batch["text"])
            for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_AT_ONCE)
        )

    def _count(self, texts: pa.Array) -> TermCounts:
        tokens = pc.ascii_split_whitespace(
            pa.array(list(map(_normalize_text, decode_texts(texts))), pa.large_string())
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        terms = words.dictionary.to_numpy(zero_copy_only=False, writable=True)
        term_ids, stem_ids = np.arange(len(terms)), {}
        for word_id in [
            word_id
            for word_id, word in enumerate(terms)
            if word.startswith(self._beginnings)
        ]:
            (terms[word_id],) = self.emphasis.keys() & _generate_stems(terms[word_id])
            term_ids[word_id] = stem_ids.setdefault(terms[word_id], word_id)
        text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        pair_keys, counts = np.unique(
            text_ids * len(terms) + term_ids[words.indices.to_numpy()],
            return_counts=True,
        )
        text_ids, text_term_ids = np.divmod(pair_keys, len(terms))
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return TermCounts(
            terms,
            [
                (text_term_ids[start:stop], counts[start:stop])
                for start, stop in pairwise(offsets)
            ],
        )


def _hash_word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each distinct word of each example with a hash of the context around its last occurrence."""
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_AT_ONCE):
        batch_words, context_hashes = [], []
        for words in (
            _normalize_text(text).split() for text in decode_texts(batch["text"])
        ):
            last_positions = dict(zip(words, range(len(words))))
            prefix_sums = np.cumsum([0, *map(crc32, words)])
            positions = np.fromiter(last_positions.values(), int)
            start_sums, stop_sums = (
                prefix_sums.take(positions + offset, mode="clip")
                for offset in (-_CONTEXT_WORDS, _CONTEXT_WORDS + 1)
            )
            batch_words += last_positions
            context_hashes.append((stop_sums - start_sums).astype(np.int32))
        yield pa.record_batch(
            {
                "word": pa.array(batch_words, pa.string()),
                "context": np.concatenate(context_hashes),
                "toxic": np.repeat(
                    batch["toxic"].to_numpy(zero_copy_only=False),
                    list(map(len, context_hashes)),
                ),
            }
        )


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``in_toxic`` and ``in_clean`` counts, one row per ``term`` that it matches.

    Occurrences are deduplicated by context. Otherwise every word of a heavily duplicated toxic text would look significant.
    """
    contexts = examples.mapInArrow(
        _hash_word_contexts, "word STRING, context INT, toxic BOOLEAN"
    ).distinct()
    word_counts = stored(
        aggregate(
            contexts,
            ["word"],
            "count_if(toxic) AS in_toxic",
            "count_if(NOT toxic) AS in_clean",
        )
    )
    stem_lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    stem_exprs = ", ".join(
        f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in stem_lengths
    )
    return word_counts.selectExpr(
        "*", f"explode(array(word, {stem_exprs})) AS term"
    ).filter("term IS NOT NULL")


def _drop_overlapping_terms(ranked_terms: Sequence[str]) -> list[str]:
    """Drop stems that extend or are a prefix of a higher-ranked selected stem, and words matched by the remaining stems."""
    selected, selected_prefixes = set(), set()
    for stem in (term for term in ranked_terms if term.endswith("*")):
        if stem not in selected_prefixes and selected.isdisjoint(
            prefixes := _generate_stems(stem[:-1])
        ):
            selected.add(stem)
            selected_prefixes.update(prefixes)
    return [
        term
        for term in ranked_terms
        if (
            term in selected
            if term.endswith("*")
            else selected.isdisjoint(_generate_stems(term))
        )
    ]


def select_terms(
    examples: DataFrame,
    num_toxic: int,
    num_clean: int,
    min_significance: float,
    min_rate_ratio: float,
) -> DiscriminativeTerms:
    """Select the terms significantly associated with toxicity, given ``num_toxic`` toxic and ``num_clean`` clean examples.

    Terms are ranked by log-likelihood ratio (Dunning, 1993), with ties broken in favour of the longest stem.
    A term's weight (``emphasis``) is one plus the log of the smoothed ratio of its toxic rate to its clean rate.
    """

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            count * log(greatest(count, lit(1)) / max(total, 1))
            for count in (hits, total - hits)
        )

    def significance(in_clean: Column) -> Column:
        # An example may contain several forms of a stem, so cap the counts at the number of examples.
        in_toxic = least("in_toxic", lit(num_toxic))
        in_clean = least(in_clean, lit(num_clean))
        per_class_log_likelihood = log_likelihood(in_toxic, num_toxic) + log_likelihood(
            in_clean, num_clean
        )
        return 2 * (
            per_class_log_likelihood
            - log_likelihood(in_toxic + in_clean, num_toxic + num_clean)
        )

    occurrences = _count_term_occurrences(examples)
    # Exclude a stem's most toxic form from its count; otherwise every prefix of an insult would qualify.
    toxic_count_expr = "sum(in_toxic) - max(IF(term = word, 0, in_toxic)) AS in_toxic"
    # Clean occurrences can only count against a term, so aggregate them only for terms that would pass with none.
    candidates = aggregate(
        occurrences.filter("in_toxic > 0"), ["term"], toxic_count_expr
    ).filter(significance(lit(0)) >= min_significance)
    term_counts = aggregate(
        join_group_attributes(occurrences.drop("in_toxic"), candidates, ["term"]),
        candidates.columns,
        "sum(in_clean) AS in_clean",
    )
    exceeds_rate_ratio = (
        col("in_toxic") * num_clean > min_rate_ratio * col("in_clean") * num_toxic
    )
    smoothed_ratio = (
        (col("in_toxic") + 0.5)
        * (num_clean + 1)
        / ((col("in_clean") + 0.5) * (num_toxic + 1))
    )
    scored_terms = term_counts.filter(exceeds_rate_ratio).withColumn(
        "significance", significance(col("in_clean"))
    )
    significant_terms = scored_terms.filter(col("significance") >= min_significance)
    rows = significant_terms.withColumn(
        "emphasis", 1 + log(greatest(smoothed_ratio, lit(1)))
    ).collect()
    weights = {
        r.term: r.emphasis
        for r in sorted(rows, key=lambda r: (-r.significance, -len(r.term), r.term))
    }
    return DiscriminativeTerms(
        {term: weights[term] for term in _drop_overlapping_terms(list(weights))}
    )
