"""Merging of adjacent or overlapping intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.operators.frames import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_ROWS_FRAME,
    aggregate,
    over_clause,
)


def merge_intervals(
    df: DataFrame,
    group_keys: Sequence[str],
    start_col: str,
    end_col: str,
    *aggregates: str,
) -> DataFrame:
    """Merge each group's adjacent or overlapping intervals, computing ``aggregates`` per merged interval."""
    order_by = f"{start_col}, {end_col}"
    with_max_end = df.selectExpr(
        "*",
        f"max({end_col}) {over_clause(group_keys, order_by, PRECEDING_ROWS_FRAME)} AS reached",
    )
    with_island_id = with_max_end.selectExpr(
        "*",
        f"count_if({start_col} > reached) {over_clause(group_keys, order_by, CUMULATIVE_ROWS_FRAME)} AS stretch",
    )
    bound_aggs = (f"min({start_col}) AS {start_col}", f"max({end_col}) AS {end_col}")
    return aggregate(
        with_island_id, [*group_keys, "stretch"], *bound_aggs, *aggregates
    ).drop("stretch")
