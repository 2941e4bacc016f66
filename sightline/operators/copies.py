"""Deduplicate tables of wide rows in which duplicates from redelivery are rare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sightline.operators.frames import aggregate
from sightline.settings import BROADCAST_ROWS


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with definitely unique keys and possible duplicates. Only the keys are shuffled.

    Each duplicate key sets one bit in a Bloom filter of bounded size. False positives increase as the filter
    fills up, but no duplicate is ever missed.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_expr = (
        f"pmod(shiftright({key_hash}, 6), {max(BROADCAST_ROWS.of(df), 1)}) AS word"
    )
    bit_expr = f"int({key_hash} & 63)"
    duplicate_keys = (
        df.groupBy(*keys).count().filter("count > 1").selectExpr(*keys, word_expr)
    )
    bloom_filter = aggregate(
        duplicate_keys, ["word"], f"bit_or(shiftleft(1L, {bit_expr})) AS bits"
    )
    joined = df.selectExpr("*", word_expr).join(broadcast(bloom_filter), "word", "left")
    return tuple(
        joined.filter(f"bit_get(coalesce(bits, 0), {bit_expr}) = {bit_value}").select(
            *df.columns
        )
        for bit_value in (0, 1)
    )


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove duplicate rows, assuming that rows with equal keys are identical. Most rows are not shuffled.

    A table with fewer partitions than there are cores is shuffled in full, which also parallelizes downstream work.
    """
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.distinct()
    unique_rows, possible_duplicates = split_possible_duplicates(df, keys)
    return unique_rows.union(possible_duplicates.distinct())
