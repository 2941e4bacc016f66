"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, served at a rate proportional to its target. The proportions
therefore hold in every contiguous range of the mix as well as overall. Uses only built-in Spark functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    try_element_at,
    when,
)

from sightline.llm.rows import (
    join_groups,
    keyed,
    fetch_rows_by_key,
    with_running_totals,
    stored,
)
from sightline.llm.text import first_words, words
from sightline.operators.frames import aggregate
from sightline.scratch import checkpoint_with_aggregates

# Adds a ``weight`` column to a DataFrame with one row per source, identified by the ``source`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)).cast("ARRAY<STRING>"),
        lit(list(map(float, weights.values()))),
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(float(default)))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources_df, [], ["source IS NULL", "source"], source_no="1"
        )
        weight = get(
            lit(list(map(float, cycle))),
            ((col("source_no") - 1) % len(cycle)).cast("INT"),
        )
        return ranked_df.withColumn("weight", weight).drop("source_no")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix that records only sizes and positions. Call ``documents`` to fetch the texts."""

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size`` and words ``taken``, with its ``source_size`` and ``target``."""
        usage_df = aggregate(self.schedule, ["row_no"], "sum(words) AS taken")
        return self.sizes.join(usage_df, "row_no", "left").selectExpr(
            "row_key.doc_id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "queue.source AS source",
        )

    def documents(self) -> DataFrame:
        """Return one row per scheduled document, with its ``epoch`` and ``mix_start``, its word offset in the mix.

        The last document of a source may be truncated. Sort by ``mix_start`` to get the training order.
        Existing ``epoch`` and ``mix_start`` columns are replaced.
        """
        scheduled_df = fetch_rows_by_key(self.docs, self.schedule.drop("row_no"))
        text = expr(f"IF(words < size, {first_words('row.text', 'words')}, row.text)")
        truncated_row = col("row").withField("text", text)
        output_row = truncated_row.withField("epoch", col("epoch")).withField(
            "mix_start", col("mix_start")
        )
        return scheduled_df.select(output_row.alias("row")).select("row.*")


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the shortfall of exhausted sources among the others."""
    capacity = col("source_size") * max_epochs
    words_per_weight, prev_active_count = 0.0, None
    while True:
        is_active = (col("weight") > 0) & (capacity > col("weight") * words_per_weight)
        active_count, active_weight, capped_words = sources_df.select(
            count_if(is_active),
            F.sum(when(is_active, col("weight"))),
            F.sum(when(~is_active & (col("weight") > 0), capacity).otherwise(0)),
        ).first()
        if active_count in (0, prev_active_count):
            break
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / active_weight
        )
        prev_active_count = active_count
    return sources_df.withColumn(
        "target", least(capacity, greatest("weight", lit(0.0)) * words_per_weight)
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, using each document at most ``max_epochs`` times.

    Each source is reshuffled every epoch. A document's virtual finish time is its source's cumulative word count
    divided by the source's target. Documents are sorted by that time and cut off at the budget. A document that
    would take its source past the target is truncated there. Regardless of text length, no source falls a full
    word short, and the combined overshoot is less than one word per source.

    Shuffling and tie-breaking depend only on the rows and ``seed``, so results are reproducible. Duplicate rows
    are treated as separate documents, and null sources are grouped as one source. Documents with no words and
    sources without a positive weight are excluded. Empty input produces an empty mix.
    """
    sizes_df = stored(
        keyed(docs).select(
            "row_key",
            monotonically_increasing_id().alias("row_no"),
            struct(col("row")[source].alias("source")).alias("queue"),
            expr(f"bigint(size({words('row.text')}))").alias("size"),
        )
    )
    sources_df, total_words = checkpoint_with_aggregates(
        aggregate(
            sizes_df, ["queue"], "sum(size) AS source_size", "count(*) AS source_docs"
        ),
        "coalesce(sum(source_size), 0)",
    )
    budget = budget_share * total_words
    targets_df = _allocate_budget(
        stored(weights(sources_df.selectExpr("*", "queue.source AS source"))),
        budget,
        max_epochs,
    )
    sizes_df = join_groups(
        sizes_df,
        targets_df.select(*sources_df.columns, "target"),
        ["queue"],
        "source_docs",
    )
    queued_df = sizes_df.filter("size > 0 AND target > 0").selectExpr(
        "row_key",
        "row_no",
        "queue",
        "size",
        "target",
        f"explode(sequence(1, {int(max_epochs)})) AS epoch",
    )
    sort_keys = [
        "epoch",
        f"xxhash64({int(seed)}L, epoch, row_key)",
        "row_key",
        "row_no",
    ]
    cumulative_df = with_running_totals(
        queued_df, ["queue"], sort_keys, source_words="size"
    )
    # The epsilon prevents floating-point error from rounding an integer target down by one word.
    remaining_sql = "floor(target * (1 + 1e-12D)) - (source_words - size)"
    finish_times_df = cumulative_df.selectExpr(
        *("row_key", "row_no", "queue", "size", "epoch"),
        f"IF({remaining_sql} > 0, least(size, {remaining_sql}), size) AS words",
        "(source_words - size + words) / target AS finish",
    )
    merged_df = with_running_totals(
        stored(finish_times_df),
        [],
        ["finish", "queue", "epoch", "row_no"],
        mix_words="words",
    )
    schedule_df = merged_df.filter(col("mix_words") <= budget).selectExpr(
        "row_key", "row_no", "epoch", "size", "words", "mix_words - words AS mix_start"
    )
    return MixPlan(docs, sizes_df, schedule_df)
