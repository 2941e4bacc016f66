"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of numbered parts, each an ordinary Spark output. A part is committed only once
its marker appears under ``_complete``, so readers see either all of a write or none of it. Nothing is
overwritten or deleted: a superseded part is simply no longer read.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.frames import aggregate
from sightline.operators.skew import join_group_attributes
from sightline.scratch import get_file_system, new_scratch_path

# CSV with a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Adjacent report lines share most of their text, so higher compression levels gain little.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


class Table:
    """A single-writer table. Use ``replace`` with ``latest``, or ``append`` with ``all``."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark, self.path = spark, path
        self._format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else {}
        self._schema = None
        self._files, self._markers = get_file_system(spark, f"{path}/_complete")

    def parts(self) -> dict[int, str]:
        """Return the directory of each committed part, keyed by part number in ascending order."""
        markers = (
            self._files.listStatus(self._markers)
            if self._files.exists(self._markers)
            else []
        )
        dir_names = sorted(marker.getPath().getName() for marker in markers)
        return {
            int(dir_name.split("-")[0]): f"{self.path}/{dir_name}"
            for dir_name in dir_names
        }

    def next_part(self) -> int:
        """Return the part number that follows the latest committed part."""
        return max(self.parts(), default=-1) + 1

    def latest_folder(self) -> str:
        """Return the directory of the latest committed part, for readers outside Spark."""
        return self.parts()[self.next_part() - 1]

    def publish(
        self,
        write_fn: Callable[[str], None],
        part: int | None = None,
        note: dict | None = None,
    ) -> None:
        """Call ``write_fn`` on a new directory and commit it as ``part``. No-op if that part is already committed."""
        if part is None:
            part = self.next_part()
        elif part in self.parts():
            return
        dir_name = f"{part:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{dir_name}")
        if note is not None:
            with closing(
                self._files.create(self._note_file(f"{self.path}/{dir_name}"))
            ) as stream:
                stream.write(json.dumps(note).encode())
        self._files.create(self._markers.suffix(f"/{dir_name}")).close()

    def _note_file(self, part_dir: str):
        return get_file_system(self.spark, f"{part_dir}/_note.json")[1]

    def note(self, part: int) -> dict | None:
        """Return a committed part's metadata, such as the parameters that produced it, or None if it has none."""
        metadata_path = self._note_file(self.parts()[part])
        if not self._files.exists(metadata_path):
            return None
        with closing(self._files.open(metadata_path)) as stream:
            return json.loads(stream.readAllBytes())

    def append(
        self,
        df: DataFrame,
        part: int | None = None,
        note: dict | None = None,
        **options: str,
    ) -> None:
        """Append ``df``, passing extra ``options`` to the writer. Idempotent when a part number is given."""
        self._schema = df.schema
        self.publish(
            df.write.format(self._format).options(**self._options, **options).save,
            part,
            note,
        )

    def replace(self, df: DataFrame, note: dict | None = None, **options: str) -> None:
        """Atomically replace the data returned by ``latest`` with ``df``."""
        self.append(df, note=note, **options)

    def read(self, parts: Sequence[int], schema: str | None = None) -> DataFrame:
        """Read the given committed parts."""
        if not parts:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}.")
        reader = self.spark.read.format(self._format).options(**self._options)
        if schema or self._schema:
            reader = reader.schema(schema or self._schema)
        part_dirs = self.parts()
        return reader.load([part_dirs[part] for part in parts])

    def latest(self, schema: str | None = None) -> DataFrame:
        """Read the latest committed part."""
        return self.read(list(self.parts())[-1:], schema)

    def all(self) -> DataFrame:
        """Read all committed parts."""
        return self.read(list(self.parts()))


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for its keys and writes only the new rows.

    A full snapshot is saved every ``parts_per_snapshot`` parts, which bounds the number of parts that
    a reader has to merge for a long-running stream.
    """

    def __init__(self, table: Table, key: Sequence[str], parts_per_snapshot: int = 32):
        self.table, self.key = table, list(key)
        self._snapshots = Table(table.spark, f"{table.path}/snapshots")
        self._parts_per_snapshot = parts_per_snapshot

    def upsert(self, df: DataFrame, part: int | None = None) -> None:
        """Insert or replace the rows for each key in ``df``. Idempotent when a part number is given."""
        part = self.table.next_part() if part is None else part
        self.table.append(df.selectExpr("*", f"{part}L AS part"), part)
        if part and part % self._parts_per_snapshot == 0:
            self._snapshots.append(
                self.current(before=part + 1).selectExpr("*", f"{part}L AS part"), part
            )

    def current(self, before: float = float("inf")) -> DataFrame:
        """Return each key's rows from the latest part containing it, considering only parts prior to ``before``."""
        parts = [part for part in self.table.parts() if part < before]
        snapshot_parts = [part for part in self._snapshots.parts() if part < before]
        df = (
            self._snapshots.read(snapshot_parts[-1:])
            if snapshot_parts
            else self.table.read(parts[:1])
        )
        if delta_parts := [
            part for part in parts[1:] if part > max(snapshot_parts, default=0)
        ]:
            changes = self.table.read(delta_parts)
            latest_parts = aggregate(changes, self.key, "max(part) AS last_part")
            joined_df = join_group_attributes(
                df.unionByName(changes), latest_parts, self.key, "left"
            )
            df = joined_df.filter("part = coalesce(last_part, part)").selectExpr(
                *df.columns
            )
        return df.drop("part")


class Output:
    """The directory that holds a job's tables. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark))
        self._tables: dict[str, Table] = {}

    def _open(self, name: str, file_format: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.path}/{name}", file_format)
        return self._tables[name]

    def table(self, name: str) -> Table:
        """Return the named Parquet table."""
        return self._open(name, "parquet")

    def csv(self, name: str) -> Table:
        """Return the named CSV table."""
        return self._open(name, "csv")

    def keyed(self, name: str, *key: str) -> KeyedTable:
        """Return the named Parquet table with support for upserts by ``key``."""
        return KeyedTable(self.table(name), key)
