"""Test source mixing: per-source targets, fair-queuing order, and the running totals that both rely on."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from sightline.llm import queries
from sightline.llm.mixing import cycling_weights, mix_sources, named_weights
from sightline.llm.rows import with_running_totals
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
    split_words,
)


def compute_reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget, uncapped_weight = sizes.total() - sum(capped.values()), sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in weights
        } | capped
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["mid"] * 100 + ["Small"] * 10 + [None] * 60
    return [
        (doc_id, generate_text(rng, rng.randint(1, 30)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_source_word_counts_are_within_tolerance_of_targets(either_spark):
    rows = make_skewed_rows() + make_edge_case_rows() + [(9999, "", "wordless")]
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    usage = (
        mix_sources(documents(either_spark, rows), cycling_weights((1, 2, 3)))
        .usage()
        .collect()
    )
    assert has_same_rows(
        [(row.doc_id, row.size) for row in usage],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert (
        sampled_words["Small"] == 3 * sizes["Small"]
        and max(truncated_docs.values()) == 1
    )
    assert all(
        -1 < sampled_words[source] - targets[source] < len(sizes) for source in sizes
    )
    assert sizes.total() - len(sizes) < sampled_words.total() <= sizes.total()


def test_samples_and_texts_match_reference_queue(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f" {generate_text(rng, 100)}\n", "ac"[doc_id % 2])
        for doc_id in range(100)
    ] + [(100, generate_text(rng, 20_000), "b")]
    targets = {"a": 5000, "b": 10_000, "c": 15_000}
    texts = {doc_id: text for doc_id, text, _ in rows}
    mix = mix_sources(documents(spark, rows), cycling_weights((1, 2, 3)))
    shuffled_df = mix.sizes.selectExpr(
        "*", "explode(array(1, 2, 3)) AS epoch"
    ).selectExpr(
        "epoch",
        "xxhash64(0L, epoch, row_key)",
        "queue.source",
        "row_key.doc_id",
        "size",
    )
    words_by_source = Counter()
    queue = []
    words_by_doc = Counter()
    for _, _, source, doc_id, size in sorted(shuffled_df.collect()):
        if num_words := min(size, targets[source] - words_by_source[source]):
            words_by_source[source] += num_words
            words_by_doc[doc_id] += num_words
            queue.append(
                (words_by_source[source] / targets[source], source, doc_id, num_words)
            )
    samples = mix.documents().orderBy("mix_start").collect()
    assert words_by_source == targets
    assert [(sample.doc_id, len(split_words(sample.text))) for sample in samples] == [
        entry[2:] for entry in sorted(queue)
    ]
    assert all(texts[sample.doc_id].startswith(sample.text) for sample in samples)
    assert (
        Counter(dict(mix.usage().select("doc_id", "taken").collect())) == words_by_doc
    )


def test_sample_corpus_meets_source_targets(spark, medium_dir):
    source_totals = (
        queries.source_mix(spark, medium_dir)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.002)
        for _, target, sampled_words in source_totals
    )


def test_mix_is_ordered_by_virtual_time_regardless_of_partitioning(spark):
    docs = documents(spark, make_skewed_rows() + make_edge_case_rows())
    weights = named_weights({"hot": 1, "mid": 2})
    mixed_df, repartitioned_mix_df = (
        mix_sources(df, weights, budget_share=0.2).documents()
        for df in (docs, docs.repartition(7))
    )
    assert mixed_df.columns == [*docs.columns, "mix_start"]
    samples = sorted(mixed_df.collect(), key=lambda sample: sample.mix_start)
    assert has_same_rows(samples, repartitioned_mix_df.collect())
    words_by_source, virtual_times = Counter(), []
    for sample in samples:
        assert sample.mix_start == words_by_source.total()
        words_by_source[sample.source] += len(split_words(sample.text))
        virtual_times.append(
            words_by_source[sample.source] / {"hot": 1, "mid": 2}[sample.source]
        )
    assert virtual_times == sorted(virtual_times)
    assert words_by_source["mid"] / words_by_source["hot"] == pytest.approx(2, rel=0.02)
    epoch1_ids, epoch2_ids = (
        [
            sample.doc_id
            for sample in samples
            if (sample.source, sample.epoch) == ("mid", epoch)
        ]
        for epoch in (1, 2)
    )
    assert epoch1_ids != epoch2_ids and sorted(epoch1_ids) == sorted(
        epoch2_ids
    ) == list(range(300, 400))


def test_single_source_is_sampled_exactly_once(spark):
    rows = [(doc_id, text, "only") for doc_id, text, *_ in make_edge_case_rows()]
    usage_df = mix_sources(documents(spark, rows), cycling_weights([5])).usage()
    assert all(row.taken == row.size for row in usage_df.collect())


def test_running_totals_carry_across_slices_of_skewed_group(spark):
    df = spark.range(1000).selectExpr(
        "id", "IF(id % 9 = 0, id % 2, 7) AS team", "id % 13 AS points"
    )
    totals = (
        with_running_totals(df, ["team"], ["-id"], so_far="points")
        .orderBy("id")
        .collect()
    )
    for team in (0, 1, 7):
        team_rows = [row for row in reversed(totals) if row.team == team]
        assert [row.so_far for row in team_rows] == list(
            accumulate(row.points for row in team_rows)
        )
