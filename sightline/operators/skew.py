"""Skew-aware joins that salt hot keys to keep tasks balanced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sightline.operators.frames import aggregate, repartition_by_keys, union
from sightline.scratch import checkpoint_with_aggregates
from sightline.settings import BROADCAST_ROWS, HOT_GROUP_ROWS, partitions

ESTIMATED_JOIN_ROWS = "double(left_rows) * greatest(right_rows, 1)"

# The columns that identify a row on the left and right sides of a join, respectively.
JoinIdColumns = tuple[Sequence[str], Sequence[str]]


def find_skewed_groups(groups: DataFrame, load_expr: str) -> DataFrame | None:
    """Return the groups whose load is too high for one task as a local DataFrame, or None if there are none.

    The result is capped at twice the partition count, so it is safe to broadcast. Any group excluded
    by the cap has less than half the load of an average partition and does not need splitting.
    """
    return find_skewed_groups_with_totals(groups, load_expr)[0]


def find_skewed_groups_with_totals(
    groups: DataFrame, load_expr: str, *total_aggs: str
) -> tuple[DataFrame | None, dict]:
    """Return the result of ``find_skewed_groups`` and the values of ``total_aggs`` over all groups.

    The aggregates must be aliased to new column names. Both results come from one query and one shuffle.
    """
    overloaded = groups.filter(f"{load_expr} > {HOT_GROUP_ROWS.of(groups)}")
    top_groups = overloaded.orderBy(expr(load_expr).desc()).limit(
        2 * partitions(groups)
    )
    if total_aggs:
        collected = union(
            [top_groups, groups.selectExpr("true AS is_total", *total_aggs)]
        ).toArrow()
        skewed_groups = collected.filter(collected["is_total"].is_null()).select(
            groups.columns
        )
        (totals,) = (
            collected.filter(collected["is_total"])
            .drop_columns(["is_total", *groups.columns])
            .to_pylist()
        )
    else:
        skewed_groups, totals = top_groups.toArrow(), {}
    return (
        groups.sparkSession.createDataFrame(skewed_groups, groups.schema)
        if skewed_groups.num_rows
        else None
    ), totals


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the join keys that would overload a task, with their ``left_rows`` and ``right_rows`` counts."""
    tagged_keys = union(
        [
            left.selectExpr(*keys, "true AS on_left"),
            right.selectExpr(*keys, "false AS on_left"),
        ]
    )
    key_counts = aggregate(
        tagged_keys,
        keys,
        "count_if(on_left) AS left_rows",
        "count_if(NOT on_left) AS right_rows",
    )
    return find_skewed_groups(key_counts, ESTIMATED_JOIN_ROWS)


def _row_hash_exprs(ids: JoinIdColumns) -> list[str]:
    return [f"xxhash64({', '.join(columns)})" for columns in ids]


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    is_larger_side: str,
    row_hash: str,
) -> DataFrame:
    num_buckets = f"least(ceil({ESTIMATED_JOIN_ROWS} / {HOT_GROUP_ROWS.of(df)}) * 4, {4 * partitions(df)})"
    hashed_salt = f"array(pmod({row_hash}, {num_buckets}))"
    salts = (
        f"CASE WHEN left_rows IS NULL THEN array(0L) WHEN {is_larger_side} THEN {hashed_salt}"
        f" ELSE sequence(0L, {num_buckets} - 1) END"
    )
    key_counts = broadcast(hot_keys.selectExpr(*keys, "left_rows", "right_rows"))
    return df.join(key_counts, list(keys), "left").selectExpr(
        *df.columns, f"explode({salts}) AS salt"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    distinct: bool = False,
    ids: JoinIdColumns | None = None,
) -> DataFrame:
    """Join, splitting the larger side of each hot key into salt buckets and replicating the smaller side to all of them.

    The salt is a hash of the row, so it is deterministic across task retries.
    For an outer join, ``right`` must have at most one row per key. With ``distinct``, ``left`` is
    deduplicated within the join's own shuffle. If ``ids`` is given, only those columns are hashed,
    and any ``salt`` column is kept in the result for use with ``copartition_with_salted_join``.
    """
    join_keys = list(keys)
    if hot_keys is not None:
        left_hash, right_hash = _row_hash_exprs(ids or (left.columns, right.columns))
        left = _add_salt(left, keys, hot_keys, "left_rows >= right_rows", left_hash)
        right = _add_salt(right, keys, hot_keys, "right_rows > left_rows", right_hash)
        join_keys.append("salt")
    # Force a shuffle join. Otherwise Spark may broadcast one side and run all the work in the other side's few tasks.
    left = repartition_by_keys(left, *join_keys)
    joined = (left.distinct() if distinct else left).join(
        right.hint("merge"), join_keys, how
    )
    return joined if ids else joined.drop("salt")


def copartition_with_salted_join(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None, ids: JoinIdColumns
) -> DataFrame:
    """Repartition ``df``, adding ``salt`` if needed, to colocate each row with the ``salted_join`` row that has its keys and ids."""
    if hot_keys is None:
        return repartition_by_keys(df, *keys)
    left_hash, right_hash = _row_hash_exprs(ids)
    salted = _add_salt(
        df,
        keys,
        hot_keys,
        "true",
        f"IF(left_rows >= right_rows, {left_hash}, {right_hash})",
    )
    return repartition_by_keys(salted, *keys, "salt")


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count both sides by key, then join with the hot keys salted."""
    return salted_join(left, right, keys, find_hot_keys(left, right, keys), how)


class LookupTable:
    """A lookup table with a known row count, joined by broadcast if it is small and by salted join otherwise."""

    def __init__(self, table: DataFrame, row_count: int | None = None):
        if row_count is None:
            table, row_count = checkpoint_with_aggregates(table, "count(*)")
        self.table = table
        self.rows = row_count
        self.is_small = row_count <= BROADCAST_ROWS.of(table)

    def onto(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        distinct: bool = False,
        is_even: bool = False,
    ) -> DataFrame:
        """Join the lookup table onto ``df``, deduplicating ``df`` first if ``distinct`` is set.

        Set ``is_even`` if ``df`` is evenly distributed over the keys, to skip the extra pass that detects hot keys.
        """
        if self.is_small:
            return (df.distinct() if distinct else df).join(
                broadcast(self.table), list(keys), how
            )
        return salted_join(
            df,
            self.table,
            keys,
            None if is_even else find_hot_keys(df, self.table, keys),
            how,
            distinct,
        )


def join_group_attributes(
    df: DataFrame, attributes: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group-level attributes onto each group's rows, handling skewed groups."""
    return LookupTable(attributes).onto(df, keys, how)
