"""Test the string kernel against n-gram sets, the regression against its closed form, and held-out accuracy."""

import random

import numpy as np
import pytest

from sightline.llm import language_id, queries
from sightline.llm.language_id import TrainingConfig, fit_language_model, hash_ngrams
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ba ko mi tu ra", "bb": "sch eit ung ko ra", "cc": "жи ша ло ба ми"}


def grams_of(text: str) -> set[str]:
    text = f" {text.lower()} "
    return {
        text[start : start + length]
        for length in range(1, 5)
        for start in range(len(text) - length + 1)
    }


def compute_kernel_matrix(row_texts: list[str], column_texts: list[str]) -> np.ndarray:
    column_ngrams = list(map(grams_of, column_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in column_ngrams]
            for a in map(grams_of, row_texts)
        ]
    )


def test_hashes_each_distinct_ngram_once_across_chunks(monkeypatch):
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 50)
    for text in [
        "",
        "A",
        "\0\0a",
        *(row[1] for row in make_edge_case_rows() if row[1]),
    ]:
        assert len(hash_ngrams(text, 4)) == len(grams_of(text))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rng = random.Random(0)
    languages = sorted(SYLLABLES) * 12
    texts = [
        generate_text(rng, rng.randint(3, 20), SYLLABLES[language])
        for language in languages
    ]
    docs = documents(
        spark,
        [
            (doc_id, text, None, language)
            for doc_id, (text, language) in enumerate(zip(texts, languages))
        ],
    )
    model = fit_language_model(docs.filter("doc_id < 24"), TrainingConfig(ridge=0.1))
    predictions = model.predict(docs).orderBy("doc_id").collect()
    coefficients = np.linalg.solve(
        compute_kernel_matrix(texts[:24], texts[:24]) + 0.1 * np.eye(24),
        np.tile(np.eye(3), (8, 1)),
    )
    expected_scores = compute_kernel_matrix(texts, texts[:24]) @ coefficients
    assert [row.lang_pred for row in predictions] == languages
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-5
    )


def test_matches_nystrom_reference_with_few_landmarks_and_many_ngrams(spark):
    rng = random.Random(2)
    # Two synthetic languages sampled from overlapping ranges of Chinese characters.
    texts = [
        "".join(chr(0x4E00 + 900 * (i % 2) + rng.randrange(1500)) for _ in range(2500))
        for i in range(40)
    ]
    docs = documents(
        spark,
        [(doc_id, text, None, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)],
    )
    model = fit_language_model(
        docs.filter("doc_id < 30"), TrainingConfig(landmarks=12, ridge=0.1)
    )
    landmarks_df = (
        language_id._sample_balanced_examples(docs.filter("doc_id < 30"), 100)
        .orderBy("turn", "lang")
        .limit(12)
    )
    landmarks = [row.text.decode() for row in landmarks_df.collect()]
    cross_kernel = compute_kernel_matrix(texts, landmarks)
    normal_matrix = cross_kernel[:30].T @ cross_kernel[
        :30
    ] + 0.1 * compute_kernel_matrix(landmarks, landmarks)
    expected_scores = cross_kernel @ np.linalg.solve(
        normal_matrix, cross_kernel[:30].T @ np.tile(np.eye(2), (15, 1))
    )
    assert len(model.weights.grams) > 2**16
    scores = [row.score for row in model.predict(docs).orderBy("doc_id").collect()]
    assert scores == pytest.approx(expected_scores.max(axis=1).clip(0, 1), abs=1e-3)


def test_max_postings_drops_whole_landmarks(spark):
    rng = random.Random(3)
    docs = documents(
        spark, [(doc_id, generate_text(rng, 30), None, "aa") for doc_id in range(20)]
    )
    model = fit_language_model(docs, TrainingConfig(max_postings=1))
    assert any(
        np.array_equal(model.weights.grams, hash_ngrams(row.text, 4))
        for row in docs.collect()
    )


def test_learns_rare_language_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    languages = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 2
    rows = [
        (doc_id, generate_text(rng, 30, SYLLABLES[language]), None, language)
        for doc_id, language in enumerate(languages)
    ]
    invalid_rows = [
        (None, "text", None, "xx"),
        (500, None, None, "xx"),
        (501, "123", None, "xx"),
        (502, "text", None, None),
    ]
    model = fit_language_model(
        documents(spark, rows + rows[:5] + invalid_rows),
        TrainingConfig(max_examples=60, landmarks=12),
    )
    assert model.languages == ["aa", "bb", "cc"] and model.weights.values.shape[1] == 3
    docs = documents(
        spark,
        [
            *rows,
            *make_edge_case_rows(),
            (600, "1 " * 200_000 + generate_text(rng, 30, SYLLABLES["cc"])),
        ],
    )
    predictions = model.predict(docs).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in predictions
    )
    assert all(
        row.lang_pred == (row.lang or "cc")
        for row in predictions
        if row.doc_id in range(601)
    )


def test_predicts_undetermined_without_labels(spark):
    docs = documents(spark, [(1, "some text")])
    assert fit_language_model(docs).predict(docs).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    labeled_df = predictions_df.join(
        queries.read_documents(spark, medium_dir), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
