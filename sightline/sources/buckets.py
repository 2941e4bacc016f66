"""Hash-bucketed streaming state, where each micro-batch reads and rewrites only the affected buckets."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sightline.scratch import get_file_system
from sightline.sources.store import Table


class BucketedTable:
    """A table hash-bucketed by ``bucket_key``. Each part's metadata maps every bucket to the part that holds it.

    Reading a bucket opens files from only that part, regardless of how many batches have run. The
    ``buckets`` count applies only when creating a new table.
    """

    def __init__(self, table: Table, bucket_key: str, buckets: int = 1):
        self.table = table
        self._buckets = (
            table.note(min(table.parts()))["buckets"] if table.parts() else buckets
        )
        self._bucket = f"int(pmod(xxhash64({bucket_key}), {self._buckets})) AS bucket"

    def _last_note(self, before: float) -> dict | None:
        earlier_parts = [part for part in self.table.parts() if part < before]
        return self.table.note(earlier_parts[-1]) if earlier_parts else None

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the rows of ``df`` hash to."""
        return [row.bucket for row in df.selectExpr(self._bucket).distinct().collect()]

    def read(
        self, buckets: Iterable[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the given buckets (all by default), optionally as they were prior to part ``before``."""
        metadata = self._last_note(before)
        part_dirs = self.table.parts()
        if metadata is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.table.path}.")
        part_by_bucket = dict(metadata["homes"])
        selected_buckets = (
            part_by_bucket.keys()
            if buckets is None
            else part_by_bucket.keys() & buckets
        )
        paths = [
            f"{part_dirs[part_by_bucket[bucket]]}/bucket={bucket}"
            for bucket in selected_buckets
        ]
        return self.table.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(*paths)

    def rewrite(self, df: DataFrame, buckets: Iterable[int], part: int) -> None:
        """Clear ``buckets`` and overwrite every bucket that ``df`` has rows for. Idempotent."""
        previous_metadata = self._last_note(part)
        cleared_buckets = set(buckets)
        part_by_bucket = {
            bucket: source_part
            for bucket, source_part in (
                previous_metadata["homes"] if previous_metadata else []
            )
            if bucket not in cleared_buckets
        }
        metadata = {"buckets": self._buckets, "schema": df.schema.jsonValue()}

        def write(part_dir: str) -> None:
            df.selectExpr("*", self._bucket).hint(
                "rebalance", "bucket"
            ).write.partitionBy("bucket").parquet(part_dir)
            fs, pattern = get_file_system(self.table.spark, f"{part_dir}/bucket=*")
            written_buckets = [
                int(status.getPath().getName().removeprefix("bucket="))
                for status in fs.globStatus(pattern)
            ]
            metadata["homes"] = sorted(
                (part_by_bucket | dict.fromkeys(written_buckets, part)).items()
            )

        self.table.publish(write, part, metadata)

    def with_stored(
        self, df: DataFrame, buckets: Iterable[int], before: int
    ) -> DataFrame:
        """Union ``df`` with any rows stored in ``buckets`` prior to part ``before``."""
        return (
            self.read(buckets, before).unionByName(df)
            if self._last_note(before)
            else df
        )

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], part: int
    ) -> DataFrame:
        """Apply ``combine`` to the existing and new rows of the affected buckets, then store and return the result."""
        buckets = self.buckets_of(df)
        self.rewrite(combine(self.with_stored(df, buckets, part)), buckets, part)
        return self.read(buckets)
