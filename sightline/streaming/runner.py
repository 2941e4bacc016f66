"""Run a stream through a micro-batch handler with exactly-once semantics.

Spark checkpoints the input of each batch and replays the same batch after a restart. Handlers are
idempotent: they write their tables under the batch's part number and skip parts that already exist.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightline.scratch import checkpoint, scratch_table
from sightline.settings import partitions
from sightline.sources.store import Output
from sightline.sources.tables import SCHEMAS, read_table, compute_table_checksum

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    data_dir: str,
    table_name: str,
    out: Output,
    against: Sequence[str] = (),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    Rows are split into batches in arbitrary order and staged, so an interrupted replay can resume. Later runs
    stage only newly added rows. Results cannot be retracted, so ``ValueError`` is raised if rows were deleted
    from the table, or if any of the reference tables listed in ``against`` has changed.
    """
    source_df = read_table(out.spark, data_dir, table_name)
    staging_table = out.table("arrivals")
    checksums = {
        name: compute_table_checksum(out.spark, data_dir, name) for name in against
    }
    if staging_table.parts():
        if staging_table.note(0) != checksums:
            raise ValueError(
                f"{out.path} was made from other {' or '.join(against)}. Use a new output folder."
            )
        if not staging_table.all().exceptAll(source_df).isEmpty():
            raise ValueError(
                f"{out.path} holds rows that {table_name} no longer has. Use a new output folder."
            )
        source_df = checkpoint(source_df.exceptAll(staging_table.all()))
    if not staging_table.parts() or not source_df.isEmpty():
        staging_table.append(
            source_df.repartition(num_batches * partitions(source_df)), note=checksums
        )
    num_files = len(staging_table.latest().inputFiles())
    committed_dirs = ",".join(
        part_path.rsplit("/", 1)[1] for part_path in staging_table.parts().values()
    )
    return read_parquet_stream(
        out.spark,
        f"{staging_table.path}/{{{committed_dirs}}}",
        table_name,
        math.ceil(num_files / num_batches),
    )


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    out: Output,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, part)`` for each micro-batch, numbering parts from 1.

    The query stops after processing all available input, unless ``trigger_interval`` is set (e.g. "1 minute").
    """

    def run_batch_handler(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: handlers read it several times, but its state must be updated only once. Reading
        # it back in the job's own session also restores adaptive query execution, which stateful streams disable.
        with scratch_table(batch_df, out.spark) as materialized_df:
            batch_handler(materialized_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch_handler)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{out.path}/progress").start()
