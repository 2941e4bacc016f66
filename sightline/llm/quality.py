"""Document quality rules and filtering of hosts with high failure rates, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from sightline.llm.rows import join_groups, stored
from sightline.llm.text import has_word, split_lines, index_range, words
from sightline.operators.frames import aggregate
from sightline.scratch import checkpoint_with_aggregates

# Default (min, max) prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds. Failing a base rule drops the document; failing any rule counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_chars: tuple[int, int] = (3, 10)

    def base_failed(self) -> str:
        """Return a SQL predicate for documents that are too short or consist mostly of repeated phrases."""
        return f"(n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words)"

    def any_failed(self) -> str:
        """Return a SQL predicate for failing a base, symbol ratio, duplicate line or mean word length rule."""
        min_chars, max_chars = self.mean_word_chars
        return (
            f"({self.base_failed()} OR 100 * n_symbols > {self.max_symbol_percent} * n_words"
            f" OR 100 * n_dup_lines > {self.max_dup_line_percent} * n_lines"
            f" OR word_chars NOT BETWEEN {min_chars} * n_words AND {max_chars} * n_words)"
        )


def _compute_quality_metrics(docs: DataFrame) -> DataFrame:
    passthrough_cols = ("doc_id", "host")
    tokenized = docs.selectExpr(
        *passthrough_cols,
        f"{words('text')} AS words",
        f"filter({split_lines('text')}, line -> {has_word('line')}) AS lines",
        "bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols",
    )
    n_trigrams = "greatest(size(words) - 2, 0)"
    word_slices = ", ".join(
        f"slice(words, {start}, {n_trigrams})" for start in (1, 2, 3)
    )
    metrics = tokenized.selectExpr(
        *passthrough_cols,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "bigint(size(lines)) AS n_lines",
        f"sort_array(arrays_zip({word_slices}, {index_range(n_trigrams)})) AS windows",
    )
    # Sorting makes duplicate trigrams adjacent. Struct fields 0 to 2 are the words and field 3 is the position.
    equals_next = " AND ".join(
        f"windows[i].`{field}` = windows[i + 1].`{field}`" for field in (2, 1, 0)
    )
    duplicate_indices = (
        f"filter({index_range('size(windows) - 1')}, i -> {equals_next})"
    )
    word_positions = ", ".join(
        f"windows[{index}].`3` + {offset}"
        for index in ("i", "i + 1")
        for offset in range(3)
    )
    repeated_positions = f"array_distinct(flatten(transform({duplicate_indices}, i -> array({word_positions}))))"
    return metrics.withColumn(
        "n_repeat_words", expr(f"bigint(size({repeated_positions}))")
    ).drop("windows")


def fit_beta_prior(
    mean: float | None,
    variance: float | None,
    mean_inverse_size: float | None,
    strengths: tuple[float, float] = PRIOR_STRENGTHS,
) -> tuple[float, float]:
    """Estimate the alpha and beta of a prior on host failure rates, using the method of moments.

    Some variance is sampling noise, especially on small hosts. The less variance beyond that, the stronger the prior.
    """
    min_strength, max_strength = strengths
    mean, strength = mean or 0.0, max_strength
    if variance and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
    max_rate: float = 0.5,
    prior_strengths: tuple[float, float] = PRIOR_STRENGTHS,
) -> DataFrame:
    """Compute quality metrics, and mark a document as kept if it passes the base rules and its host is trusted.

    A host (``host_col``) is trusted if its ``host_failure_rate`` is at most ``max_rate``. This is the fraction of
    its documents that fail any rule, shrunk towards the mean across hosts by an empirical beta prior so that a few
    bad pages do not exclude a small host. ``prior_strengths`` bounds the prior's pseudo-count of documents, which
    would otherwise be infinite when hosts differ only by sampling noise.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words covered by repeated
    trigrams), ``base_failed``, ``kept``, ``rule_failed``, ``host``, ``host_docs`` and ``host_failure_rate``.
    A null text has no words and fails. Null hosts are grouped as one host. Other columns are ignored, and empty
    input returns no rows. Text is never truncated or shuffled.
    """
    metrics = _compute_quality_metrics(
        docs.select("doc_id", struct(col(host_col).alias("name")).alias("host"), "text")
    )
    flagged = stored(
        metrics.selectExpr(
            "*",
            f"{rules.base_failed()} AS base_failed",
            f"{rules.any_failed()} AS rule_failed",
        )
    )
    host_stats, *moments = checkpoint_with_aggregates(
        aggregate(
            flagged,
            ["host"],
            "count(*) AS host_docs",
            "count_if(rule_failed) AS failures",
        ),
        "avg(failures / host_docs)",
        "var_samp(failures / host_docs)",
        "avg(1 / host_docs)",
    )
    alpha, beta = fit_beta_prior(*moments, prior_strengths)
    smoothed_rate = (col("failures") + alpha) / (col("host_docs") + alpha + beta)
    # Round so that the result for a host exactly at the threshold does not depend on summation order.
    host_rates = host_stats.withColumn("host_failure_rate", F.round(smoothed_rate, 10))
    return join_groups(flagged, host_rates, ["host"], "host_docs").selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        f"NOT base_failed AND host_failure_rate <= {float(max_rate)}D AS kept",
        "rule_failed",
        "host.name AS host",
        "host_docs",
        "host_failure_rate",
    )
