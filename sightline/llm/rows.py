"""Helpers for keying, joining and sampling documents and their groups while shuffling as little text as possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct

from sightline.operators.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_ROWS_FRAME,
    aggregate,
    over_clause,
)
from sightline.operators.skew import salted_join
from sightline.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    materialize_to_table,
)
from sightline.settings import BROADCAST_ROWS, HOT_GROUP_ROWS, partitions

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_to_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def keyed(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct, avoiding name collisions with working columns, and add a ``row_key``.

    The key is never null and is shared only by rows that are equal in every column.
    """
    rows = docs.select(struct("*").alias("row"))
    # Cast the key to the exact type it has after materialization. Otherwise a join would trigger an extra shuffle.
    key_expr = "CAST(struct(row.doc_id, xxhash64(string(row))) AS STRUCT<doc_id: BIGINT, digest: BIGINT>) AS row_key"
    return rows.selectExpr(key_expr, "row")


def fetch_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to its full document ``row`` on ``row_key``."""
    return (
        keyed(docs).dropDuplicates(["row_key"]).join(keys_df.hint("merge"), "row_key")
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``keys``, where ``size_col`` holds each group's row count.

    ``groups`` is counted and broadcast if small enough. Otherwise hot keys are salted. These are capped at
    twice the partition count, since any remaining group is smaller than half an average partition.
    """
    groups, n_groups = checkpoint_with_aggregates(groups, "count(*)")
    if n_groups <= BROADCAST_ROWS.of(groups):
        return rows.join(broadcast(groups), list(keys))
    hot_groups = (
        groups.filter(f"{size_col} > {HOT_GROUP_ROWS.of(groups)}")
        .orderBy(desc(size_col))
        .limit(2 * partitions(groups))
    )
    hot_keys = checkpoint(
        hot_groups.selectExpr(*keys, f"{size_col} AS left_rows", "1L AS right_rows")
    )
    return salted_join(rows, groups, keys, hot_keys)


def sample_balanced(rows: DataFrame, size_col: str, limit: int) -> DataFrame:
    """Return a stratified random sample of ``limit`` rows, as balanced across groups as their sizes allow.

    ``turn`` is a row's expected rank when the ``size_col`` rows of its group are ordered by a hash of ``doc_id``.
    Rows with a large ``turn`` cannot be selected and are filtered out first, so only a few per group are sorted.
    """
    ranked = rows.selectExpr(
        "*", f"shiftrightunsigned(xxhash64(doc_id), 1) / {2**63}D * {size_col} AS turn"
    )
    return (
        ranked.filter(col("turn") <= 2 * limit + 100)
        .orderBy("turn", *rows.columns)
        .limit(limit)
    )


def with_running_totals(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add an inclusive cumulative sum of each of ``exprs`` within each group, in ascending ``order_by`` order.

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the totals of the
    preceding ones, so a group of any size can be spread across all tasks. ``group_keys`` must not be null, and
    ``order_by`` must have no ties.
    """
    partitioned = df.repartitionByRange(
        partitions(df), *map(F.expr, (*group_keys, *order_by))
    )
    # Range boundaries come from sampling, so materialize the partition ids before anything depends on them.
    sliced = stored(partitioned.selectExpr("*", "spark_partition_id() AS slice"))
    slice_keys = [*group_keys, "slice"]
    subtotals = aggregate(
        sliced, slice_keys, *(f"sum({expr}) AS {name}" for name, expr in exprs.items())
    )
    offset_window = over_clause(group_keys, "slice", PRECEDING_ROWS_FRAME)
    offsets = subtotals.selectExpr(
        *slice_keys,
        *(f"coalesce(sum({name}) {offset_window}, 0) AS {name}" for name in exprs),
    )
    cumulative_window = over_clause(
        slice_keys, ", ".join(order_by), CUMULATIVE_ROWS_FRAME
    )
    total_exprs = (
        f"{name} + sum({expr}) {cumulative_window} AS {name}"
        for name, expr in exprs.items()
    )
    return sliced.join(offsets, slice_keys).selectExpr(*df.columns, *total_exprs)
