"""Joins of targets to blockers within small groups, such as sectors, on a hashed key (``slot``) and an exact predicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.frames import repartition_by_keys


def _slot_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys into a single ``slot`` column, which Spark can radix sort."""
    return f"xxhash64({', '.join(keys)}) AS slot"


def partition_by_slot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the key hash so that both sides of ``join_blockers`` can reuse one shuffle.

    Rows are packed into a struct for the shuffle. Otherwise column pruning would differ between the
    two sides and each would get its own exchange.
    """
    packed = df.selectExpr("struct(*) AS packed", _slot_hash(keys))
    return repartition_by_keys(packed, "slot").selectExpr(
        "slot", "inline(array(packed))"
    )


def with_slot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``slot`` column without repartitioning, so Spark can prune unused rows and columns before the shuffle."""
    return df.selectExpr("*", _slot_hash(keys))


def _ensure_slot_partitioned(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df if "slot" in df.columns else repartition_by_keys(with_slot(df, keys), "slot")
    )


def as_blockers(df: DataFrame, keys: Sequence[str], **column_exprs: str) -> DataFrame:
    """Select the right side of ``join_blockers``: the keys, plus each expression aliased as ``blocker_<name>``."""
    slot_cols = ["slot"] if "slot" in df.columns else []
    return df.selectExpr(
        *keys,
        *slot_cols,
        *(f"{expr} AS blocker_{name}" for name, expr in column_exprs.items()),
    )


def join_blockers(
    targets: DataFrame,
    blockers: DataFrame,
    keys: Sequence[str],
    condition: str,
    how: str,
) -> DataFrame:
    """Join targets to the blockers that have the same keys and satisfy ``condition``.

    A side already partitioned by ``partition_by_slot`` on these keys is not shuffled again. The sort-merge
    join spills to disk instead of failing, and as an anti join it short-circuits at each target's first match.
    """
    left = _ensure_slot_partitioned(targets, keys)
    right = _ensure_slot_partitioned(blockers, keys).withColumnsRenamed(
        {key: f"blocker_{key}" for key in (*keys, "slot")}
    )
    # Guard against hash collisions. Writing the equality as a range keeps it out of the sort key.
    key_conditions = (
        f"{key} >= blocker_{key} AND {key} <= blocker_{key}" for key in keys
    )
    joined = left.join(
        right.hint("merge"),
        F.expr(" AND ".join(["slot = blocker_slot", condition, *key_conditions])),
        how,
    )
    return joined if "slot" in targets.columns else joined.drop("slot")
