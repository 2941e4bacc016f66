"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Every word of a text is included in its vector. However, only a few words make a text toxic, so standard weights would
measure topic similarity instead. Words and stems that discriminate between the labels are therefore boosted
(Lan et al., 2009). Document frequencies are computed over the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from sightline.llm.batches import lookup_vocab_indices, share, to_utf8_bytes
from sightline.llm.block_max import BlockMaxIndex, SparseVector
from sightline.llm.rows import sample_balanced, with_running_totals, stored
from sightline.llm.telling_terms import DiscriminativeTerms, TermCounts, select_terms
from sightline.operators.frames import aggregate, repartition_by_keys, top_n_per_group
from sightline.scratch import checkpoint_with_aggregates

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.bool_()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "evidence": pa.list_(_NEIGHBOUR_TYPE),
    }
)
_SEARCH_BATCH_SIZE = 48
# Very long words count against the index budget as one posting per this many characters.
_CHARS_PER_POSTING = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The two ``max_`` limits cap the labelled rows, and therefore the broadcast size."""

    neighbours: int = 15
    # Maximum number of labelled documents randomly sampled to select discriminative terms.
    max_examples: int = 50_000
    # Documents are indexed in full, in sample order, until the sum of their distinct term counts reaches this limit.
    max_postings: int = 1_000_000
    # Minimum log-likelihood ratio and toxic-to-clean frequency ratio for a term to be discriminative.
    min_significance: float = 20.0
    min_rate_ratio: float = 4.0


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _to_term_ids(terms: np.ndarray | list[str], vocabulary: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index. Out-of-vocabulary terms all map to ``len(vocabulary)``."""
    dict_encoded = pa.array(terms, vocabulary.type).dictionary_encode()
    return lookup_vocab_indices(vocabulary, dict_encoded.dictionary)[
        dict_encoded.indices.to_numpy()
    ]


def _tf_idf(
    term_ids: np.ndarray, counts: np.ndarray, term_weights: np.ndarray
) -> SparseVector:
    """Return an L2-normalized TF-IDF vector. Uses raw counts, as a word can be harmless once but abusive if frequent."""
    weights = counts * term_weights[term_ids]
    return SparseVector(term_ids, weights / np.sqrt(weights @ weights))


@dataclass(frozen=True)
class ExampleIndex:
    """Search index over labelled examples. A term's weight is its IDF, multiplied by its boost if it has one."""

    vocabulary: pa.Array
    term_weights: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    is_toxic: np.ndarray

    def votes(
        self, term_counts: TermCounts, k: int, exclude_ids: Iterator[int | None]
    ) -> Iterator[tuple]:
        """Yield each text's toxic vote share, along with the ID, similarity and label of its nearest neighbours.

        Each vote is weighted by cosine similarity to the fourth power. An extra clean vote of weight 1 is always
        added, so that weak similarity alone cannot classify a text as toxic.
        """
        term_ids = _to_term_ids(term_counts.terms, self.vocabulary)
        vectors = (
            _tf_idf(term_ids[indices], counts, self.term_weights)
            for indices, counts in term_counts.texts
        )
        batch_results = (
            self.index.nearest(batch, k + 1)
            for batch in batched(vectors, _SEARCH_BATCH_SIZE)
        )
        for (rows, similarity), exclude_id in zip(
            chain.from_iterable(batch_results), exclude_ids
        ):
            top_k = np.flatnonzero(self.ids[rows] != exclude_id)[:k]
            rows, similarity = rows[top_k], similarity[top_k]
            weights = similarity**4
            is_toxic = self.is_toxic[rows]
            evidence = zip(
                self.ids[rows].tolist(), similarity.tolist(), is_toxic.tolist()
            )
            yield weights[is_toxic].sum() / (weights.sum() + 1), list(evidence)


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative terms, a broadcast ``ExampleIndex``, and the coefficients that map vote share to log-odds."""

    telling: DiscriminativeTerms
    examples: Broadcast
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def polls(
        self, texts: pa.Array, exclude_ids: Iterator[int | None]
    ) -> Iterator[tuple[list[str], tuple]]:
        """Yield each text's discriminative terms and its result from ``ExampleIndex.votes``."""
        for term_counts in self.telling.counts(texts):
            is_discriminative = np.array(
                [term in self.telling.emphasis for term in term_counts.terms], bool
            )
            matched_terms = (
                sorted(term_counts.terms[indices[is_discriminative[indices]]])
                for indices, _ in term_counts.texts
            )
            yield from zip(
                matched_terms,
                self.examples.value.votes(term_counts, self.neighbours, exclude_ids),
            )

    def verdict(self, text_col: str) -> Column:
        """Return a prediction struct for a text column: ``score``, discriminative ``terms`` and ``evidence``."""

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            predictions = (
                (_sigmoid(self.slope * vote + self.intercept), terms, evidence)
                for terms, (vote, evidence) in self.polls(texts, repeat(None))
            )
            chunks = [
                pa.array(chunk, _PREDICTION_TYPE)
                for chunk in batched(predictions, _SEARCH_BATCH_SIZE)
            ]
            return pa.chunked_array(chunks, _PREDICTION_TYPE).combine_chunks()

        # Mark the UDF nondeterministic so that filtering on its result does not run the search twice.
        return predict_toxicity.asNondeterministic()(to_utf8_bytes(text_col))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (toxicity probability), the matched discriminative ``terms`` and ``evidence`` to ``docs``.

        The evidence lists the nearest examples with their similarity and label, nearest first. The score depends
        only on the text, which is never truncated. A text that shares no word with any example, such as an empty
        or null one, has no neighbours and gets the lowest score. Similarity ties are broken deterministically.
        All rows are preserved, including duplicates and rows with a null ID. Existing columns with these three
        names are overwritten.
        """
        scored = docs.withColumn("score", self.verdict("text"))
        return scored.withColumns(
            {field.name: col("score")[field.name] for field in _PREDICTION_TYPE}
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return docs.where(self.verdict("text")["score"] < threshold)


def _select_examples_within_budget(
    sample: DataFrame, term_model: DiscriminativeTerms, max_postings: int
) -> DataFrame:
    """Deduplicate the sample and return the first texts that fit the index budget, with their ``term_counts``."""

    def iter_term_counts(texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray]]:
        return (
            (terms[indices].tolist(), counts)
            for terms, per_text in term_model.counts(texts)
            for indices, counts in per_text
        )

    @arrow_udf("BIGINT")
    def estimate_postings(texts: pa.Array) -> pa.Array:
        sizes = [
            max(len(terms), len("".join(terms)) // _CHARS_PER_POSTING)
            for terms, _ in iter_term_counts(texts)
        ]
        return pa.array(sizes, pa.int64())

    @arrow_udf("MAP<STRING, BIGINT>")
    def count_terms(texts: pa.Array) -> pa.Array:
        entries = [
            sorted(zip(terms, counts.tolist()))
            for terms, counts in iter_term_counts(texts)
        ]
        return pa.array(entries, pa.map_(pa.string(), pa.int64()))

    hashed = sample.withColumn("text_hash", xxhash64("text"))
    sizes = hashed.withColumn("size", estimate_postings("text")).drop("text")
    deduped_by_id = top_n_per_group(sizes, ["doc_id"], "text_hash", 1, "nth_text")
    deduped = top_n_per_group(
        deduped_by_id, ["text_hash", "toxic"], "turn", 1, "nth_copy"
    )
    eligible = stored(deduped.where(col("size").between(1, max_postings)))
    in_budget = with_running_totals(
        eligible, [], ["turn", "doc_id"], postings="size"
    ).where(col("postings") <= max_postings)
    selected = hashed.join(
        broadcast(in_budget.select("doc_id", "text_hash")), ["doc_id", "text_hash"]
    )
    return stored(
        repartition_by_keys(selected, "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("term_counts", count_terms("text"))
    )


def _compute_idf(
    texts: DataFrame, term_model: DiscriminativeTerms, vocabulary: pa.Array
) -> np.ndarray:
    """Compute each vocabulary term's IDF over all texts. Out-of-vocabulary terms get a document frequency of 1."""
    broadcast_vocab = share(texts.sparkSession, vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in batches:
            for terms, per_text in term_model.counts(batch["text"]):
                batch_counts = np.bincount(
                    np.concatenate([indices for indices, _ in per_text]),
                    minlength=len(terms),
                )
                np.add.at(
                    doc_counts, _to_term_ids(terms, broadcast_vocab.value), batch_counts
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "term BIGINT, holders BIGINT"
    )
    totals = aggregate(
        partial_counts.where(col("term") < len(vocabulary)),
        ["term"],
        "sum(holders) AS holders",
    ).toArrow()
    doc_freqs = np.ones(len(vocabulary) + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))


def _build_example_index(
    examples: DataFrame, texts: DataFrame, term_model: DiscriminativeTerms
) -> ExampleIndex:
    """Build the index, clustering examples by their highest-weighted term to keep the block-max bounds tight."""
    table = (
        examples.select("doc_id", "toxic", "turn", "term_counts")
        .toArrow()
        .sort_by("turn")
    )
    term_counts = table["term_counts"].combine_chunks()
    dict_encoded = term_counts.keys.dictionary_encode()
    counts = term_counts.items.to_numpy()
    vocabulary = dict_encoded.dictionary
    term_ids = dict_encoded.indices.to_numpy()
    weights = _compute_idf(texts, term_model, vocabulary)
    for term_id, boost in zip(
        _to_term_ids(list(term_model.emphasis), vocabulary),
        term_model.emphasis.values(),
    ):
        if term_id < len(vocabulary):
            weights[term_id] *= boost
    vectors = [
        _tf_idf(term_ids[start:end], counts[start:end], weights)
        for start, end in pairwise(term_counts.offsets.to_pylist())
    ]
    sort_keys = [
        (vector.terms[vector.weights.argmax()], -vector.weights.max())
        for vector in vectors
    ]
    order = np.array(sorted(range(len(vectors)), key=sort_keys.__getitem__), int)
    index = BlockMaxIndex([vectors[row] for row in order], len(weights))
    return ExampleIndex(
        vocabulary,
        weights,
        index,
        table["doc_id"].to_numpy()[order],
        table["toxic"].to_numpy()[order],
    )


def fit_platt_scaling(
    votes: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map vote share to toxicity log-odds (Platt, 1999), using Newton's method."""
    num_toxic = counts[is_toxic].sum()
    num_clean = counts[~is_toxic].sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients, l2_penalty = np.zeros(2), 1e-3
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * coefficients
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate the model by fitting Platt scaling to the examples' leave-one-out votes."""

    @arrow_udf("DOUBLE")
    def leave_one_out_vote(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            [vote for _, (vote, _) in model.polls(texts, iter(ids.to_pylist()))],
            pa.float64(),
        )

    votes = examples.withColumn(
        "vote", F.round(leave_one_out_vote("doc_id", "text"), 3)
    )
    vote_counts = sorted(votes.groupBy("vote", "toxic").count().collect())
    if not any(row.toxic for row in vote_counts):
        return model
    slope, intercept = fit_platt_scaling(*map(np.array, zip(*vote_counts)))
    return replace(model, slope=slope, intercept=intercept)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic``). Only examples are shuffled.

    Labels with a null ID, a null value or no matching document are ignored. An ID with conflicting labels is
    treated as toxic. Examples are deduplicated by ID, then by text and label. If there are no toxic examples,
    as with empty inputs, every score is 0.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    doc_labels = aggregate(
        labels.where("toxic IS NOT NULL"),
        ["doc_id"],
        "bool_or(boolean(toxic)) AS toxic",
    )
    matched_labels, num_labels = checkpoint_with_aggregates(
        doc_labels.join(texts, "doc_id", "left_semi"), "count(*)"
    )
    sample, num_toxic, num_clean = checkpoint_with_aggregates(
        sample_balanced(matched_labels, f"{num_labels}L", config.max_examples),
        "count_if(toxic)",
        "count_if(NOT toxic)",
    )
    labelled = stored(texts.join(broadcast(sample), "doc_id"))
    term_model = select_terms(
        labelled, num_toxic, num_clean, config.min_significance, config.min_rate_ratio
    )
    examples = _select_examples_within_budget(labelled, term_model, config.max_postings)
    broadcast_index = share(
        docs.sparkSession, _build_example_index(examples, texts, term_model)
    )
    return _calibrate_model(
        ToxicityModel(term_model, broadcast_index, config.neighbours), examples
    )
