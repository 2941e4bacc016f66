"""Test boilerplate removal and quality filtering against reference SQL, with synthetic hosts for each rule."""

import random

import duckdb
import pytest

from sightline.llm import queries, queries_sql
from sightline.llm.line_dedup import drop_boilerplate
from sightline.llm.quality import PRIOR_STRENGTHS, fit_beta_prior, evaluate_quality
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def run_reference_sql(sql: str, docs):
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.select("doc_id", "source", "text").toArrow()
        )
        return connection.sql(sql).to_arrow_table()


def make_host_rows() -> list[tuple]:
    """Build a 400-page host with lines repeated on 5 and on 4 pages, a small host, and pages with a null host."""
    rng = random.Random(0)
    pages = [
        (f"Menu\n{generate_text(rng, 9)}\n\nMenu\n", "large") for _ in range(4)
    ] + [("Menu", "large")]
    pages += [(f"Rare\n{generate_text(rng, 9)}\nRare", "large") for _ in range(4)]
    pages += [(f"{generate_text(rng, 9)}\n \n", "large") for _ in range(391)]
    pages += [("Menu\nown", "small"), ("Menu\nother", "small")]
    pages += [(f"Footer\n{i}", None) for i in range(3)]
    return [
        (doc_id, *page) for doc_id, page in enumerate(pages)
    ] + make_edge_case_rows()


def test_boilerplate_is_detected_per_host(either_spark):
    docs = documents(either_spark, make_host_rows())
    cleaned_df = drop_boilerplate(docs)
    assert cleaned_df.columns == docs.columns
    actual = cleaned_df.select("doc_id", "source", "text", "n_lines_removed").toArrow()
    assert_same_rows(actual, run_reference_sql(queries_sql.WITHOUT_BOILERPLATE, docs))
    changed_texts = {
        row["doc_id"]: row["text"]
        for row in actual.to_pylist()
        if row["n_lines_removed"]
    }
    assert changed_texts.keys() == {0, 1, 2, 3, 4, 402, 403, 404}
    assert (changed_texts[4], changed_texts[402]) == ("", "0")


def test_drops_good_pages_of_low_quality_host_unless_sample_is_too_small(either_spark):
    rng = random.Random(0)
    page_counts = {f"fine{i}": (36 + i % 3, 4) for i in range(12)} | {
        "spam": (8, 32),
        "tiny": (1, 2),
    }
    pages = [
        (generate_text(rng, num_words), host)
        for host, (good, bad) in page_counts.items()
        for num_words in [60] * good + [10] * bad
    ]
    docs = documents(
        either_spark, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )
    actual = evaluate_quality(docs).toArrow()
    assert_same_rows(actual, run_reference_sql(queries_sql.QUALITY_VERDICTS, docs))
    assert {
        row["host"]
        for row in actual.to_pylist()
        if not row["base_failed"] and not row["kept"]
    } == {"spam"}


def test_quality_metrics_on_edge_case_texts(spark):
    rows = [
        (1, "a b c x a b c\n\n#é\n\n#é\n#é\r"),
        (2, "a a a a"),
        (3, "a a a"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    actual = evaluate_quality(docs).toArrow()
    assert_same_rows(actual, run_reference_sql(queries_sql.QUALITY_VERDICTS, docs))
    metrics = {row["doc_id"]: list(row.values())[1:6] for row in actual.to_pylist()}
    assert [metrics[doc_id] for doc_id in (1, 2, 3, 9000)] == [
        [10, 13, 3, 1, 6],
        [4, 4, 0, 0, 4],
        [3, 3, 0, 0, 0],
        [0] * 5,
    ]


def test_beta_prior_recovers_host_rate_distribution():
    rng = random.Random(0)
    rates = [
        rng.binomialvariate(40, rng.betavariate(3, 12)) / 40 for _ in range(20_000)
    ]
    mean = sum(rates) / len(rates)
    variance = sum((rate - mean) ** 2 for rate in rates) / (len(rates) - 1)
    assert fit_beta_prior(mean, variance, 1 / 40) == pytest.approx((3, 12), rel=0.1)
    assert (
        sum(fit_beta_prior(0.5, 0.5, 1.0))
        == sum(fit_beta_prior(None, None, None))
        == PRIOR_STRENGTHS[1]
    )
    assert sum(
        fit_beta_prior(mean, variance, 1 / 40, strengths=(0, 5))
    ) == pytest.approx(5)


@pytest.mark.parametrize("name", ["without_boilerplate", "quality_verdicts"])
def test_sample_corpus_matches_reference_sql(spark, medium_dir, name):
    expected = run_reference_sql(
        getattr(queries_sql, name.upper()), queries.read_documents(spark, medium_dir)
    )
    assert_same_rows(getattr(queries, name)(spark, medium_dir).toArrow(), expected)
