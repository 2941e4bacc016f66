"""Test block-max search against brute force, and the toxicity classifier on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sightline.llm import queries
from sightline.llm.block_max import BlockMaxIndex, SparseVector
from sightline.llm.telling_terms import DiscriminativeTerms
from sightline.llm.toxicity import TrainingConfig, fit_toxicity, fit_platt_scaling
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

# Made-up insults.
INSULTS = ["grolk", "snarv", "vrexx", "quzzl", "zhunk"]


def create_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


def make_labelled_corpus(count: int) -> tuple[list[tuple], list[tuple]]:
    rng, rows = random.Random(0), []
    for i in range(count):
        words = generate_text(rng, 60).split() + rng.choices(
            INSULTS, k=rng.randint(1, 4) if i % 4 == 0 else 0
        )
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    return rows, [(i, int(i % 4 == 0)) for i in range(count)]


def sparse(dense: np.ndarray) -> SparseVector:
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_index_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(1, 3, (900, 30))
        * (rng.random((900, 30)) < np.tile([0.2, 0.02], 15))
        / 3
    )
    index = BlockMaxIndex([sparse(vector) for vector in vectors], 30, block_size)
    for query, (rows, scores) in zip(
        vectors[:100], index.nearest(list(map(sparse, vectors[:100])), 10), strict=True
    ):
        dot_products = (vectors @ query).round(12)
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[row] > 0
        ]
        assert (rows.tolist(), scores.tolist()) == (
            expected_rows,
            dot_products[expected_rows].tolist(),
        )


def test_index_skips_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [SparseVector(np.array([0]), np.array([1 / i])) for i in range(1, 10_001)],
        1,
        block_size=10,
    )
    original_products = index._products
    blocks_read = []
    monkeypatch.setattr(
        index,
        "_products",
        lambda query_batch, block_mask: blocks_read.append(block_mask.sum())
        or original_products(query_batch, block_mask),
    )
    assert index.nearest([SparseVector(np.array([0]), np.array([1.0]))], 3)[0][
        0
    ].tolist() == [0, 1, 2]
    assert sum(blocks_read) < 10


def test_platt_scaling_recovers_known_parameters():
    votes = np.repeat(np.linspace(0, 1, 11), 2)
    is_toxic = np.tile([True, False], 11)
    probabilities = 1 / (1 + np.exp(4 - 9 * votes))
    counts = 1e5 * np.where(is_toxic, probabilities, 1 - probabilities)
    assert fit_platt_scaling(votes, is_toxic, counts) == pytest.approx(
        (9, -4), abs=0.01
    )


def test_scores_and_evidence_on_synthetic_and_edge_case_rows(spark):
    rows, labels = make_labelled_corpus(400)
    benign_text = "a harmless remark about pumpkins"
    rows += [(i, f"{benign_text} and then grolk") for i in range(400, 440)] + [
        (440, benign_text),
        (441, "VREXX!"),
    ]
    labels = (
        labels[:300]
        + [(i, 1) for i in range(400, 440)]
        + [(0, 0), (1, None), (None, 1), (7777, 1), (9006, 0)]
    )
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = fit_toxicity(docs_df, create_labels_df(spark, labels))
    assert sorted(model.telling.emphasis) == sorted(INSULTS)
    scored = model.score(docs_df).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    toxic_ids = {*range(0, 400, 4), *range(400, 440), 441}
    assert {row.doc_id for row in scored if row.score >= 0.5} == toxic_ids
    assert model.drop_toxic(docs_df).count() == len(scored) - len(toxic_ids)

    term_counts = [
        Counter(re.findall(r"\w+", (row.text or "").lower())) for row in scored
    ]
    index_by_id = {row.doc_id: i for i, row in enumerate(scored)}
    example_indices = [index_by_id[doc_id] for doc_id in (*range(300), 400, 9006)]
    terms = list(set().union(*term_counts))
    training_terms = set().union(*(term_counts[i] for i in example_indices))
    counts = np.array(
        [[doc_counts.get(term, 0) for term in terms] for doc_counts in term_counts]
    )
    doc_frequencies = np.where(
        [term in training_terms for term in terms], (counts > 0).sum(axis=0), 1
    )
    weights = (1 + np.log((1 + len(scored)) / (1 + doc_frequencies))) * [
        model.telling.emphasis.get(term, 1) for term in terms
    ]
    vectors = counts * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    is_toxic = np.array([scored[i].doc_id in toxic_ids for i in example_indices])
    for row, cosines in zip(scored, vectors @ vectors.T):
        nearest = np.argsort(-cosines[example_indices])[
            : min(15, np.count_nonzero(cosines[example_indices]))
        ]
        similarity = cosines[example_indices][nearest]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            similarity
        )
        assert [
            cosines[index_by_id[neighbour.doc_id]] for neighbour in row.evidence
        ] == pytest.approx(similarity)
        vote = (similarity**4 @ is_toxic[nearest]) / (1 + sum(similarity**4))
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.slope * vote - model.intercept))
        )


@pytest.mark.parametrize(
    "marker", ["yu grolk snarv", "z" * 70], ids=["a fixed phrase", "a very long word"]
)
def test_learns_phrase_and_long_word_markers(spark, marker):
    rng = random.Random(3)
    rows = [
        (
            i,
            f"{generate_text(rng, 30)} {f'so {marker} then' * (i % 4 == 0)} {generate_text(rng, 30)}",
        )
        for i in range(700)
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df, create_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(300)])
    )
    assert sorted(row.doc_id for row in model.drop_toxic(docs_df).collect()) == [
        i for i in range(700) if i % 4
    ]


def test_learns_stem_from_individually_rare_word_forms(spark):
    rng = random.Random(1)
    rows, labels = make_labelled_corpus(400)
    rows += [
        (i, f"{generate_text(rng, 30)} drüsk{chr(i - 303)}{i} {generate_text(rng, 30)}")
        for i in range(400, 426)
    ]
    labels += [(i, 1) for i in range(400, 426)]
    held_out_rows = [
        (500, f"{generate_text(rng, 50)} Drüskerin"),
        (501, f"{generate_text(rng, 50)} drüben grolly"),
    ]
    model = fit_toxicity(
        documents(spark, rows + held_out_rows), create_labels_df(spark, labels)
    )
    assert sorted(model.telling.emphasis) == sorted([*INSULTS, "drüsk*"])
    assert [
        row.doc_id
        for row in model.drop_toxic(documents(spark, held_out_rows)).collect()
    ] == [501]


def test_distinguishes_incidental_use_in_long_text_from_short_toxic_text(spark):
    rng = random.Random(2)
    lengths = [10] * 60 + [3000] * 20
    rows = [
        (i, f"{generate_text(rng, length)} grolk {generate_text(rng, 5)}")
        for i, length in enumerate(lengths)
    ]
    docs_df = documents(
        spark, rows + [(i, generate_text(rng, 50)) for i in range(80, 400)]
    )
    model = fit_toxicity(
        docs_df,
        create_labels_df(spark, [(i, int(i < 60)) for i in range(400) if i % 10]),
    )
    assert sorted(row.doc_id for row in model.drop_toxic(docs_df).collect()) == list(
        range(60, 400)
    )


def test_model_respects_max_postings(spark):
    rows, labels = make_labelled_corpus(600)
    config = TrainingConfig(max_examples=400, max_postings=1000)
    model = fit_toxicity(
        documents(spark, rows), create_labels_df(spark, labels), config
    )
    assert (
        1000 - 65
        < sum(len(set(rows[doc_id][1].split())) for doc_id in model.examples.value.ids)
        <= 1000
    )


def test_scores_are_zero_without_toxic_examples(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert {
        row.score
        for row in fit_toxicity(docs_df, create_labels_df(spark, [(9006, 0)]))
        .score(docs_df)
        .collect()
    } == {0}


def test_classifier_metrics_on_held_out_sample_corpus(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    results = scores_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    true_positives = (results.predicted & results.toxic).sum()
    assert (
        true_positives / results.toxic.sum() > 0.9
        and true_positives / results.predicted.sum() > 0.95
    )
    assert (results.evidence.map(len) > 0).mean() > 0.99
    assert abs(results.score.mean() - results.toxic.mean()) < 0.02


@pytest.mark.parametrize("letters", ["abAB_1 ,\n\0", "abß İΣ漢—\u00a0\u0301", " !"])
def test_batched_term_counts_match_per_text_counts(letters):
    rng = random.Random(0)
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2500)]
    batches = DiscriminativeTerms({"aba*": 2.0, "b": 3.0}).counts(
        pa.array(texts).cast(pa.binary())
    )
    assert [
        dict(zip(terms[term_indices], counts))
        for terms, per_text_counts in batches
        for term_indices, counts in per_text_counts
    ] == [
        Counter(
            "aba*" if word.startswith("aba") else word
            for word in re.findall(r"\w+", text.lower())
        )
        for text in texts
    ]
