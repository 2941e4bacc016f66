"""Log-structured streaming state: each micro-batch appends its own rows and reads only the files for its keys."""

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import StructType

from sightline.operators.frames import aggregate
from sightline.scratch import checkpoint_with_aggregates
from sightline.settings import BROADCAST_ROWS, FILE_ROWS
from sightline.sources.store import Table

_MAX_FILES = 2**16
_COMPACTION_FACTOR = 8


def _count_covered_parts(part: int) -> int:
    """Count the parts compacted into ``part``, itself included: 8 for every 8th part, 64 for every 64th, and so on."""
    return (
        _COMPACTION_FACTOR * _count_covered_parts(part // _COMPACTION_FACTOR)
        if part and part % _COMPACTION_FACTOR == 0
        else 1
    )


class SortedLog:
    """An append-only log of parts whose files are sorted by an integer ``key``, with min/max key statistics per file.

    ``reduce_fn`` reduces each key's rows to its current state, such as the latest record. Compaction keeps the number
    of parts to read small, regardless of how many batches have run. Part 0, the initial state, is never rewritten.

    Set ``read_whole`` if the log is always scanned in full. It gains nothing from file pruning, so writes skip range
    partitioning.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        read_whole: bool = False,
    ):
        self.table = table
        self._key = key
        self._fold = reduce_fn
        self._read_whole = read_whole
        self._note = cache(table.note)

    def _files(
        self, before: float, after: float = -1
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the path, min key and max key of each file covering the parts strictly between the two bounds."""
        for part, part_dir in reversed(self.table.parts().items()):
            if after < part < before:
                yield from (
                    (f"{part_dir}/{name}", min_key, max_key)
                    for name, min_key, max_key in self._note(part)["files"]
                )
                before = part - _count_covered_parts(part) + 1

    def _open(self, paths: Iterator[str]) -> DataFrame:
        if not (parts := self.table.parts()):
            raise FileNotFoundError(f"Nothing has been stored at {self.table.path}.")
        return self.table.spark.read.schema(
            StructType.fromJson(self._note(max(parts))["schema"])
        ).parquet(*paths)

    def append(self, df: DataFrame, part: int) -> None:
        """Append ``df`` as the given part. Keys must not be null. Idempotent."""
        if part in self.table.parts():
            return
        if paths_to_compact := [
            path
            for path, _, _ in self._files(
                before=part, after=part - _count_covered_parts(part)
            )
        ]:
            df = self._fold(self._open(paths_to_compact).unionByName(df))
        key = self._key
        metadata = {"schema": df.schema.jsonValue()}
        df, row_count, min_key, max_key = checkpoint_with_aggregates(
            df, "count(*)", f"min({key})", f"max({key})"
        )
        num_files = min(math.ceil(row_count / FILE_ROWS.of(df)), _MAX_FILES)

        def write(part_dir: str) -> None:
            self._in_files(df, num_files).write.parquet(part_dir)
            metadata["files"] = (
                [("", min_key, max_key)] * num_files
                if num_files <= 1
                else self._key_ranges(part_dir)
            )

        self.table.publish(write, part, metadata)

    def _in_files(self, df: DataFrame, num_files: int) -> DataFrame:
        if num_files <= 1:
            return df.coalesce(1).sortWithinPartitions(self._key)
        if self._read_whole:
            return df.coalesce(num_files)
        # The row hash acts as a salt that spreads a skewed key across several files.
        return df.repartitionByRange(
            num_files, self._key, xxhash64(*df.columns)
        ).sortWithinPartitions(self._key)

    def _key_ranges(self, part_dir: str) -> list[tuple[str, int, int]]:
        keys = self.table.spark.read.parquet(part_dir).selectExpr(
            "_metadata.file_name", self._key
        )
        return aggregate(
            keys, ["file_name"], f"min({self._key})", f"max({self._key})"
        ).collect()

    def all(self, before: float = math.inf) -> DataFrame:
        """Return the reduced rows for all keys, optionally as they were prior to part ``before``."""
        return self._fold(self._open(path for path, _, _ in self._files(before)))

    def of_keys(self, df: DataFrame, before: float = math.inf) -> DataFrame:
        """Like ``all``, but only for the keys in ``df``. Prunes files by key range if the keys can be broadcast."""
        keys = df.select(self._key).na.drop().distinct()
        broadcast_limit = BROADCAST_ROWS.of(df)
        collected_keys, files = keys.limit(broadcast_limit + 1).toArrow(), self._files(
            before
        )
        if len(collected_keys) <= broadcast_limit:
            sorted_keys = np.sort(collected_keys[self._key].to_numpy())
            files = (
                file
                for file in files
                if sorted_keys.searchsorted(file[1])
                < sorted_keys.searchsorted(file[2], "right")
            )
            keys = broadcast(
                self.table.spark.createDataFrame(collected_keys, keys.schema)
            )
        stored_df = self._open(path for path, _, _ in files)
        return self._fold(
            stored_df.join(keys, self._key, "left_semi").select(*stored_df.columns)
        )
