"""DataFrame helpers for working with SQL expression strings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sightline.settings import partitions

_PARTITION_COUNT_UPPER_BOUND = 2**24


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` with SQL aggregate expressions such as ``"max(a) AS b"``."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all tasks, ahead of work that is expensive relative to the data size."""
    return df.repartition(partitions(df), *keys)


def filter_without_pushdown(
    df: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    """Apply ``where`` and ``select`` without predicate pushdown, for columns that are expensive to compute.

    Catalyst pushes a filter below a projection by inlining the expression of each column it references,
    which would parse a line once per field. A filter on a generator's output cannot be pushed down.
    """
    return df.selectExpr(
        f"inline(IF({condition}, array(struct({', '.join(columns)})), NULL))"
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark fuses a chain of joins and generators into one method. The JVM does not JIT-compile methods larger
    than 8000 bytes, and interpreting them is ten times slower.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def over_clause(
    partition_by: Sequence[str], order_by: str = "", frame: str = ""
) -> str:
    """Build a window ``OVER`` clause. Without partition keys, one task gets all rows, so the input must be small."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {'ORDER BY ' + order_by if order_by else ''} {frame})"


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the per-group limit before the shuffle."""
    ranked = df.selectExpr(
        "*", f"row_number() {over_clause(group_keys, order_by)} AS {rank_column}"
    )
    return ranked.filter(f"{rank_column} <= {int(n)}")
