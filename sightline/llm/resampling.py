"""Select the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed unigrams and bigrams. A document's weight is the mean log ratio of the
two models over its features, and adding Gumbel noise before taking the top k yields a weighted sample.
Text is scanned once and never shuffled: counting and scoring both read the materialized bucket ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightline.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    get_data_and_offsets,
    to_utf8_bytes,
)
from sightline.llm.rows import keyed, fetch_rows_by_key, with_running_totals, stored
from sightline.llm.word_automaton import extract_hashed_features
from sightline.operators.frames import aggregate, union

# Log values are fixed-point integers (thousandths), so their sums do not depend on summation order.
_SCORE_SCALE = 1000
_MAX_BATCH_BYTES = 1 << 20
_MAX_BUCKETS = 1 << 22
_ROW_KEY_SCHEMA = "row_key STRUCT<doc_id: BIGINT, digest: BIGINT>"


@dataclass(frozen=True)
class DocumentSample:
    """A sample of ``docs``. Only scores are held; ``documents`` joins the text back in."""

    docs: DataFrame
    ranked: DataFrame
    # Per-bucket log ratio of target frequency to corpus frequency, in thousandths.
    gains: np.ndarray

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each input row.

        ``rank`` is 1-based, and null for rows that were not sampled.
        """
        return self.ranked.selectExpr(
            "row_key.doc_id AS doc_id", "n_features", "weight", "score", "rank"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns plus ``rank``, overwriting any column of that name."""
        sampled = fetch_rows_by_key(
            self.docs, self.ranked.filter("rank IS NOT NULL").select("row_key", "rank")
        )
        return sampled.select(
            col("row").withField("rank", col("rank")).alias("row")
        ).select("row.*")


class _HashedFeatures:
    """Materialized hash bucket ids for the features of each document."""

    def __init__(self, docs: DataFrame, buckets: int):
        self._buckets = buckets
        self._kind = dtype = np.min_scalar_type(buckets - 1)

        def hash_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
                crcs, n_features = extract_hashed_features(batch["text"].to_pylist())
                packed = to_binary_array(
                    (crcs % buckets).astype(dtype), n_features * dtype.itemsize
                )
                yield pa.record_batch({"row_key": batch["row_key"], "buckets": packed})

        texts = keyed(docs).select("row_key", to_utf8_bytes("row.text").alias("text"))
        self._table = stored(
            texts.mapInArrow(hash_features, f"{_ROW_KEY_SCHEMA}, buckets BINARY")
        )

    def counts(self) -> np.ndarray:
        """Return the feature count per bucket. Each task pre-aggregates, emitting at most one row per bucket."""
        buckets, dtype = self._buckets, self._kind

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(buckets, np.int64)
            for batch in split_batches_by_bytes(batches, "buckets", _MAX_BATCH_BYTES):
                totals += np.bincount(
                    get_data_and_offsets(batch["buckets"])[0].view(dtype),
                    minlength=buckets,
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
            )

        partial_counts = self._table.select("buckets").mapInArrow(
            count_features, "bucket BIGINT, features BIGINT"
        )
        nonzero_counts = aggregate(
            partial_counts, ["bucket"], "sum(features) AS features"
        ).toArrow()
        counts = np.zeros(buckets, np.int64)
        counts[nonzero_counts["bucket"].to_numpy()] = nonzero_counts[
            "features"
        ].to_numpy()
        return counts

    def weights(self, log_ratios: np.ndarray) -> DataFrame:
        """Return each ``row_key`` with ``n_features`` and ``weight``, the floored mean log ratio of its features."""
        dtype = self._kind

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "buckets", _MAX_BATCH_BYTES):
                data, byte_offsets = get_data_and_offsets(batch["buckets"])
                offsets = byte_offsets // dtype.itemsize
                sums = np.diff(
                    np.append(0, np.cumsum(log_ratios[data.view(dtype)]))[offsets]
                )
                n_features = np.diff(offsets)
                means = sums // np.maximum(n_features, 1)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"],
                        "n_features": n_features,
                        "weight": means,
                    }
                )

        return self._table.mapInArrow(
            compute_weights, f"{_ROW_KEY_SCHEMA}, n_features BIGINT, weight BIGINT"
        )


def _compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return the scaled log ratio of target to corpus frequency for each bucket, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
    return np.array(
        [math.floor(_SCORE_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def _gumbel_noise(seed: int) -> str:
    id_hash = f"bigint(conv(left(sha2(concat('{int(seed)}:', coalesce(string(row_key.doc_id), '')), 256), 8), 16, 10))"
    return f"floor(-{_SCORE_SCALE} * ln(-ln(({id_hash} + 0.5D) / {2**32}D)))"


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DocumentSample:
    """Sample ``percent`` of the documents with at least ``min_words`` words, favouring those similar to ``target``.

    Features are the unigrams and bigrams of the full, untruncated text, bucketed by CRC-32 modulo ``buckets``.
    ``score`` is ``weight`` plus noise that depends only on ``seed`` and ``doc_id``, so results are deterministic.
    The highest scores are selected, with ties broken by ascending id.

    A null or empty text has no features and weight 0. Duplicate rows count as separate documents. A null id is
    hashed as an empty string and sorts last in ties. An empty target is treated as uniform over the buckets, an
    empty corpus returns no rows, and other columns are passed through regardless of their names.
    """
    if not (0 < buckets <= _MAX_BUCKETS and 0 <= percent <= 100):
        raise ValueError(
            f"buckets must be from 1 to {_MAX_BUCKETS}, and percent from 0 to 100."
        )
    features = _HashedFeatures(docs, buckets)
    log_ratios = _compute_log_ratios(
        features.counts(),
        _HashedFeatures(target.selectExpr("0L AS doc_id", "text"), buckets).counts(),
    )
    scored = stored(
        features.weights(log_ratios).selectExpr(
            "*",
            f"weight + {_gumbel_noise(seed)} AS score",
            f"(n_features + 1) DIV 2 >= {int(min_words)} AS eligible",
            "monotonically_increasing_id() AS row_no",
        )
    )
    eligible = scored.filter("eligible")
    sample_size = percent * eligible.count() // 100
    numbered = with_running_totals(
        eligible,
        [],
        ["-score", "row_key.doc_id IS NULL", "row_key", "row_no"],
        place="1",
    )
    ranked = numbered.selectExpr(
        "*", f"IF(place <= {sample_size}, place, NULL) AS rank"
    )
    return DocumentSample(
        docs, union([ranked, scored.filter("NOT eligible")]), log_ratios
    )
