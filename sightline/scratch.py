"""Helpers for materializing intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    )
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        scratch_root = tempfile.mkdtemp(prefix="sightline-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/sightline-{uuid.uuid4().hex}"


def get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregates(df: DataFrame, *agg_exprs: str) -> tuple:
    """Checkpoint ``df`` and compute global aggregates, returning ``(df, value, ...)``."""
    checkpointed = checkpoint(df)
    return checkpointed, *checkpointed.selectExpr(*agg_exprs).collect()[0]


def materialize_to_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a scratch table and read it back.

    A checkpoint inherits its plan's size estimate, which compounds across iterative self-joins.
    Writing a table resets the estimate to the actual size. The table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    fs, hadoop_path = get_file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def read_once(df: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``df`` to executor disk for reuse within the context, unless it is already persisted.

    Disk-only storage takes no executor memory, and lost partitions are recomputed from the source.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


@contextmanager
def scratch_table(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write ``df`` to a scratch table, yield it as read by the given session, and delete it on exit."""
    path = new_scratch_path(spark)
    fs, hadoop_path = get_file_system(spark, path)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete(hadoop_path, True)
