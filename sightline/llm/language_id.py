"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, 2014).

The kernel of two texts is the number of distinct character n-grams, of all lengths up to a limit, that both
have, divided by the geometric mean of their own numbers. The Nystrom method (Williams and Seeger, 2001)
restricts the regression to a few landmark texts, and there is one regression for each language against the rest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit

from sightline.llm.batches import decode_texts, to_utf8_bytes
from sightline.llm.rows import sample_balanced, join_groups, stored
from sightline.operators.frames import (
    CUMULATIVE_ROWS_FRAME,
    aggregate,
    over_clause,
    repartition_by_keys,
)
from sightline.scratch import checkpoint

UNDETERMINED = "und"
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 18
_TEXTS_AT_ONCE = 64
_GRAMS_AT_ONCE = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """How a model is fitted. The limits bound what is collected and sent to every task."""

    longest_gram: int = 4
    ridge: float = 0.01
    # Labelled documents are drawn at random, about equally from all languages, up to this many.
    max_examples: int = 12_000
    # The first so many of them are the landmarks, each with all its n-grams. No further one is taken once their
    # distinct n-grams, summed over them, reach the second number.
    landmarks: int = 256
    max_postings: int = 2_000_000


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]


def hash_ngrams(text: str, longest_gram: int) -> np.ndarray:
    """The sorted 32-bit hashes of the distinct n-grams of a text, taken in lower case and between two spaces."""
    text = f" {text.lower()} "
    found = np.empty(0, np.uint32)
    for first in range(0, len(text), _CHARACTERS_AT_ONCE):
        part = text[first : first + _CHARACTERS_AT_ONCE + longest_gram - 1]
        codes = np.frombuffer(part.encode("utf-32-le"), "<u4") + np.uint32(1)
        grams = [codes]
        for length in range(1, longest_gram):
            grams.append(grams[-1][:-1] * _MULTIPLIER + codes[length:])
        found = _distinct(np.concatenate([found, *grams]))
    return found


@dataclass(frozen=True)
class _NgramMatrix:
    """A matrix with a row for each of some sorted n-gram hashes. One of zeros and ones is kept as ``bits`` bits."""

    grams: np.ndarray
    values: np.ndarray
    longest_gram: int
    bits: int = 0

    def blocks(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Some rows, a few at a time, with their places among those asked for."""
        for first in range(0, max(len(rows), 1), _GRAMS_AT_ONCE):
            places = slice(first, first + _GRAMS_AT_ONCE)
            block = self.values[rows[places]]
            yield places, (
                np.unpackbits(block, axis=1, count=self.bits).astype(np.float32)
                if self.bits
                else block
            )

    def _presence(
        self, texts: tuple[str, ...]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that any of the texts has, which of those each text has, and how many n-grams it has in all."""
        is_used = np.zeros(len(self.grams), bool)
        found = []
        sizes = []
        for own in (hash_ngrams(text, self.longest_gram) for text in texts):
            rows = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
            found.append(rows[self.grams[rows] == own])
            sizes.append(len(own))
            is_used[found[-1]] = True
        numbers = np.cumsum(is_used)
        presence = np.zeros((len(texts), numbers[-1]), bool)
        for text_no, rows in enumerate(found):
            presence[text_no, numbers[rows] - 1] = True
        return np.flatnonzero(is_used), presence, np.array(sizes)

    def products(self, texts: Iterable[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Each text, and its presence vector of length one multiplied by the matrix."""
        for batch in batched(texts, _TEXTS_AT_ONCE):
            rows, presence, sizes = self._presence(batch)
            sums = sum(
                presence[:, places].astype(block.dtype) @ block
                for places, block in self.blocks(rows)
            )
            yield from zip(batch, sums / np.sqrt(sizes)[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """The languages, and the landmarks multiplied out with their coefficients: a weight per n-gram and language."""

    languages: list[str]
    weights: _NgramMatrix | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the language ``lang_pred`` of the whole ``text``, and its regression's ``score`` from 0 to 1.

        A text that is null or has no letter is ``und`` with score 0, and so is every text if nothing was
        learned. Ties go to the first language by code point. Columns of these two names are replaced.
        Every row comes back, repeated or not and however long its text, so an empty table stays empty.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

        def decide(text: str, fits: np.ndarray) -> tuple[str, float]:
            if not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            # Rounded, so that the result does not depend on which texts share a matrix product.
            fits = fits.round(9)
            return self.languages[fits.argmax()], min(max(fits.max(), 0.0), 1.0)

        @arrow_udf("lang_pred STRING, score DOUBLE")
        def identify_language(texts: pa.Array) -> pa.Array:
            decisions = [
                decide(text, fits)
                for text, fits in self.weights.products(decode_texts(texts))
            ]
            return pa.array(
                decisions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            )

        # Marked like this, the kernel is not computed a second time for a filter on its result.
        judged = docs.withColumn(
            "lang_pred", identify_language.asNondeterministic()(to_utf8_bytes("text"))
        )
        return judged.withColumns(
            {field: col("lang_pred")[field] for field in ("lang_pred", "score")}
        )


def _sample_balanced_examples(labelled: DataFrame, limit: int) -> DataFrame:
    """A sample that takes about equally from all languages, as far as they last. Only its texts are shuffled."""
    named = labelled.filter("doc_id IS NOT NULL AND lang IS NOT NULL").select(
        "doc_id", "lang", "text"
    )
    sizes = aggregate(named, ["lang"], "count(*) AS size")
    usable = named.filter(r"text RLIKE r'\p{L}'")
    sized = join_groups(usable.drop("text"), sizes, ["lang"], "size")
    chosen = checkpoint(sample_balanced(sized, "size", limit).distinct())
    texts = usable.withColumn("text", to_utf8_bytes("text")).join(
        broadcast(chosen), ["doc_id", "lang"]
    )
    return stored(
        aggregate(
            repartition_by_keys(texts, "turn", "lang"),
            ["turn", "lang"],
            "min(text) AS text",
        )
    )


def _build_landmark_matrix(
    examples: DataFrame, training: TrainingConfig
) -> _NgramMatrix:
    """A column for each landmark that says which n-grams it has."""

    @arrow_udf("ARRAY<BIGINT>")
    def grams_of(texts: pa.Array) -> pa.Array:
        spectra = [
            hash_ngrams(text, training.longest_gram).astype(np.int64)
            for text in decode_texts(texts)
        ]
        return pa.array(spectra, pa.list_(pa.int64()))

    first = (
        examples.select("turn", "lang")
        .orderBy("turn", "lang")
        .limit(training.landmarks)
    )
    texts = examples.join(broadcast(first), ["turn", "lang"])
    spectra = stored(texts.select("turn", "lang", grams_of("text").alias("grams")))
    order = f"size > {training.max_postings}, turn, lang"
    before = spectra.selectExpr("turn", "lang", "size(grams) AS size").selectExpr(
        "*",
        f"sum(size) {over_clause([], order, CUMULATIVE_ROWS_FRAME)} - size AS postings",
    )
    chosen = spectra.join(
        broadcast(before.filter(col("postings") < training.max_postings)),
        ["turn", "lang"],
    )
    lists = chosen.toArrow().sort_by("postings")["grams"].combine_chunks()
    grams, rows = np.unique(
        lists.flatten().to_numpy().astype(np.uint32), return_inverse=True
    )
    byte, bit = np.divmod(lists.value_parent_indices().to_numpy(), 8)
    presence = np.zeros((len(grams), byte.max() + 1), np.uint8)
    np.add.at(presence, (rows, byte), (128 >> bit).astype(np.uint8))
    return _NgramMatrix(grams, presence, training.longest_gram, len(lists))


def fit_nystrom_ridge(
    to_landmarks: np.ndarray,
    between_landmarks: np.ndarray,
    targets: np.ndarray,
    ridge: float,
):
    """The landmarks' coefficients for each column of ``targets``, from two blocks of the kernel matrix."""
    spreads, directions = np.linalg.eigh(between_landmarks)
    independent = spreads > 1e-8 * spreads.max()
    whitening = directions[:, independent] / np.sqrt(spreads[independent])
    features = to_landmarks @ whitening
    normal = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal, features.T @ targets)


def fit_language_model(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of a sample of documents, which ``doc_id`` only serves to draw.

    Rows with a null in any of the three, or without a letter, are ignored. Rows that share an id and a
    language are one example.
    """
    examples = _sample_balanced_examples(labelled, training.max_examples)
    if examples.isEmpty():
        return LanguageModel([], None)
    landmarks = _build_landmark_matrix(examples, training)

    @arrow_udf("ARRAY<DOUBLE>")
    def overlaps_of(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row for _, row in landmarks.products(decode_texts(texts))],
            pa.list_(pa.float64()),
        )

    table = examples.select(
        "lang", "turn", overlaps_of("text").alias("overlaps")
    ).toArrow()
    table = table.sort_by([("lang", "ascending"), ("turn", "ascending")])
    languages = table["lang"].combine_chunks().dictionary_encode()
    targets = np.eye(len(languages.dictionary))[languages.indices.to_numpy()]
    every_gram = np.arange(len(landmarks.grams))
    shared_grams = sum(
        (block.T @ block).astype(float) for _, block in landmarks.blocks(every_gram)
    )
    scales = 1 / np.sqrt(shared_grams.diagonal())
    to_landmarks = (
        table["overlaps"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        * scales
    )
    between_landmarks = shared_grams * np.outer(scales, scales)
    coefficients = (
        fit_nystrom_ridge(to_landmarks, between_landmarks, targets, training.ridge)
        * scales[:, None]
    )
    weights = np.vstack(
        [block @ coefficients for _, block in landmarks.blocks(every_gram)]
    )
    return LanguageModel(
        languages.dictionary.to_pylist(),
        _NgramMatrix(landmarks.grams, weights, training.longest_gram),
    )
