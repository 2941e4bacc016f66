"""Exact token statistics for a corpus, computed from its histogram of document lengths."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit

from sightline.llm.batches import split_batches_by_bytes, to_utf8_bytes
from sightline.llm.rows import with_running_totals
from sightline.llm.tokens import (
    ID_BYTES,
    MAX_TEXT_BATCH_BYTES,
    build_encoder,
    broadcast_tokenizer,
)
from sightline.operators.frames import aggregate
from sightline.scratch import checkpoint_with_aggregates


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full, untruncated ``text``, or 0 for null.

    An existing column of that name is replaced.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @arrow_udf("BIGINT")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_encoder(tokenizer_broadcast.value)
        for batch in split_batches_by_bytes(
            (pa.record_batch({"text": texts}) for texts in batches),
            "text",
            MAX_TEXT_BATCH_BYTES,
        ):
            yield pc.divide(pc.binary_length(encode(batch["text"])), ID_BYTES)

    return docs.withColumn("n_tokens", count_tokens(to_utf8_bytes("text")))


def compute_length_profile(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with the effect of truncating the corpus to that context limit.

    ``n_docs`` is the number of documents of this length. ``docs_at_least`` and ``tokens_at_least`` are suffix sums
    over this and all greater lengths. ``quantile`` is the fraction of documents that fit within the limit, and
    ``truncated_tokens`` is how many of the ``total_tokens`` remain after truncating the others.

    Duplicate rows are counted, and empty input returns no rows. A corpus of T tokens has fewer than
    sqrt(2T) + 1 distinct lengths, so the profile is small enough to persist and query repeatedly.
    """
    histogram, total_docs, total_tokens = checkpoint_with_aggregates(
        aggregate(token_counts, ["n_tokens"], "count(*) AS n_docs"),
        "coalesce(sum(n_docs), 0)",
        "coalesce(sum(n_docs * n_tokens), 0)",
    )
    suffix_sums = with_running_totals(
        histogram,
        [],
        ["-n_tokens"],
        docs_at_least="n_docs",
        tokens_at_least="n_docs * n_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        f"try_divide({total_docs}L - docs_at_least + n_docs, {total_docs}L) AS quantile",
        f"{total_tokens}L - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        f"{total_docs}L AS total_docs",
        f"{total_tokens}L AS total_tokens",
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, for each ``share`` from 0 to 1, the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exploded = profile.withColumn(
        "share", explode(lit([float(probability) for probability in probabilities]))
    )
    return aggregate(
        exploded.filter("quantile >= share"), ["share"], "min(n_tokens) AS n_tokens"
    )


def compute_truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return, per ``context_limit``, the documents truncated (``docs_cut``) and tokens remaining (``truncated_tokens``)."""
    exploded = profile.withColumn(
        "context_limit", explode(lit(list(limits)).cast("ARRAY<BIGINT>"))
    )
    over_limit_totals = aggregate(
        exploded,
        ["context_limit", "total_tokens"],
        "max(IF(n_tokens > context_limit, docs_at_least, 0)) AS docs_cut",
        "max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens",
    )
    return over_limit_totals.selectExpr(
        "context_limit",
        "docs_cut",
        "total_tokens - their_tokens + context_limit * docs_cut AS truncated_tokens",
    )
