"""End-to-end tests for the queries and the pipeline on empty tables, edge-case rows and synthetic scenarios."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from sightline.llm import queries
from sightline.llm.__main__ import main
from sightline.llm.mixing import cycling_weights, mix_sources
from sightline.llm.rows import stored
from sightline.llm.token_counts import with_token_counts
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_toxicity import make_labelled_corpus, create_labels_df


def write_corpus(spark, data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    docs = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "map(1, 2) AS `odd.name`"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_labels_df(spark, labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def from_nothing(side_by_side, spark, small_dir, tmp_path_factory):
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("empty"), [], [])
    for table in ("benchmark", "embeddings", "conversations"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return side_by_side(
        "from_nothing", lambda job: job(spark.newSession(), data_dir).collect()
    )


@pytest.mark.parametrize("job", [*queries.ALL, corpus_pipeline.run])
def test_empty_input_returns_no_rows(from_nothing, job):
    assert from_nothing[(job,)].result() == []


def test_cli_writes_result(spark, small_dir, out_dir, capsys):
    main(["quality_verdicts", "--data-dir", small_dir, "--out-dir", out_dir], spark)
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert result_df.count() == queries.read_documents(spark, small_dir).count()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows, labels = make_labelled_corpus(300)
    scores = queries.toxicity_scores(
        spark, write_corpus(spark, tmp_path, rows, labels)
    ).collect()
    neighbour_ids = {neighbour.doc_id for row in scores for neighbour in row.evidence}
    assert neighbour_ids and not neighbour_ids & {
        row.doc_id for row in scores if row.held_out
    }


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    base_rows, labels = make_labelled_corpus(400)
    original_text = generate_text(random.Random(5), 3000)
    rows = [
        (
            doc_id,
            f"Site menu\n{text}" if doc_id % 2 else text,
            "ab"[doc_id % 5 == 0],
            "en",
        )
        for doc_id, text in base_rows
    ]
    rows += [
        (400, original_text, "a"),
        (401, f"{original_text} more", "a"),
        (402, f"Site menu\n{original_text.upper()}", "b"),
    ]
    data_dir = write_corpus(spark, tmp_path, rows + make_edge_case_rows(), labels)
    docs, stage_outputs = queries.read_documents(spark, data_dir), {}
    input_dtypes = docs.dtypes
    input_ids = Counter(row.doc_id for row in docs.collect())
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, data_dir))
        stage_outputs[name] = docs.collect()
    ids_by_stage = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in stage_outputs.items()
    }

    assert input_ids - ids_by_stage["toxicity"] == Counter(range(0, 400, 4))
    assert ids_by_stage["line_dedup"] == ids_by_stage["toxicity"]
    assert all(
        "Site menu" not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs["line_dedup"]
        if row.text
    )
    assert ids_by_stage["line_dedup"] - ids_by_stage["simhash_near_dedup"] == Counter(
        [401, 402, 9001, 9002, 9006, None]
    )
    assert (
        ids_by_stage["mixing"].keys() < ids_by_stage["simhash_near_dedup"].keys()
        and ids_by_stage["mixing"][9006] == 3
    )
    assert (
        Counter(chunk.doc_id for chunk in stage_outputs["packing"] if chunk.start == 0)
        == ids_by_stage["mixing"]
    )


def test_packing_preserves_mix_order_within_each_length_bucket(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    docs = documents(
        session,
        [
            (doc_id, generate_text(rng, rng.randint(1, 60)), "abc"[doc_id % 3])
            for doc_id in range(400)
        ],
        False,
    )
    expected_mix = mix_sources(
        corpus_pipeline._nest_passthrough_columns(docs),
        cycling_weights(queries.SOURCE_WEIGHTS),
    )
    samples = with_token_counts(expected_mix.documents()).orderBy("mix_start").collect()
    mixed_df = stored(corpus_pipeline.mix(session, docs, ""))
    chunks = (
        corpus_pipeline.pack_sequences(session, mixed_df, "")
        .orderBy("sequence_id")
        .collect()
    )
    for bucket in range(8):
        expected = [
            sample.doc_id for sample in samples if (sample.n_tokens + 1) >> bucket & 1
        ]
        assert [chunk.doc_id for chunk in chunks if chunk.bucket == bucket] == expected
