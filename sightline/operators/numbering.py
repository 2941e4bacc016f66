"""Consecutive row numbering that scales to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sightline.operators.frames import CUMULATIVE_ROWS_FRAME, aggregate, over_clause
from sightline.scratch import checkpoint
from sightline.settings import HOT_GROUP_ROWS, partitions


def with_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending ``order_by`` order, which must have no ties.

    Group sizes are counted unless ``max_group_size`` is given. ``df`` is evaluated more than once, so
    checkpoint it first if it is expensive to compute.
    """
    if max_group_size is None:
        max_group_size = (
            df.groupBy(*group_keys)
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
    if max_group_size > HOT_GROUP_ROWS.of(df):
        return _row_number_by_range_partition(df, group_keys, order_by, output_col)
    return df.selectExpr(
        "*",
        f"bigint(row_number() {over_clause(group_keys, ', '.join(order_by))}) AS {output_col}",
    )


def _row_number_by_range_partition(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows within each range partition, then offset them by the group's row count in earlier partitions."""
    sort_keys = [expr(key) for key in (*group_keys, *order_by)]
    sorted_df = df.repartitionByRange(partitions(df), *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are sampled, so checkpoint to fix them before anything depends on them.
    indexed = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS place",
        )
    )
    partition_stats = aggregate(
        indexed, [*group_keys, "slice"], "count(*) AS size", "max(place) AS last_place"
    )
    offsets = partition_stats.selectExpr(
        *group_keys,
        "slice",
        f"sum(size) {over_clause(group_keys, 'slice', CUMULATIVE_ROWS_FRAME)} - last_place AS shift",
    )
    return indexed.join(offsets, [*group_keys, "slice"]).selectExpr(
        *df.columns, f"place + shift AS {output_col}"
    )


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Add a sequential ``id`` column that counts up from ``start`` in ``order_by`` order."""
    numbered = with_row_number(
        df.selectExpr("*", "true AS everything"), ["everything"], order_by, "serial"
    )
    return numbered.selectExpr(f"serial + {int(start) - 1} AS id", *df.columns)
