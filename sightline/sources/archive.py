"""An archive that packs many CSV reports into a few files, indexed by byte offset.

One file per report would create millions of small files. Instead, reports are stored contiguously in sorted
files with the standard 18 columns, and an adjacent ``_index`` records each report's byte ranges. Reading a
report fetches only those ranges, and a large report is read in parallel by many tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.operators.frames import CUMULATIVE_ROWS_FRAME, aggregate, over_clause
from sightline.scratch import checkpoint
from sightline.sources.files import address_of, write_in_order
from sightline.sources.report_csv import HEADER, REPORT_SCHEMA, format_report_line
from sightline.sources.store import Output

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}L AS place"
_INDEX_SCHEMA = "report_id BIGINT, part INT, file_no INT, offset BIGINT, size BIGINT"
_LINES_PER_RANGE = 50_000
_FILE_NAME_TEMPLATE = "part-%05d.csv"


class ByteRange(NamedTuple):
    """A line-aligned range of one report: ``size`` bytes starting at ``offset`` in the file at ``address``."""

    address: str
    offset: int
    size: int

    def rows(self, schema: pa.Schema) -> pa.Table:
        """Read the range and parse it as CSV. The file system must be supported by PyArrow."""
        fs, path = FileSystem.from_uri(self.address)
        with fs.open_input_file(path) as file:
            csv_bytes = file.read_at(self.size, self.offset)
        return csv.read_csv(
            pa.BufferReader(csv_bytes),
            csv.ReadOptions(
                column_names=schema.names, block_size=self.size, use_threads=False
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(column_types=schema),
        )


class ReportArchive:
    """The ``reports`` table of an output directory, with each report identified by the ``key`` column."""

    def __init__(self, out: Output, key: str):
        self.reports, self._key = out.csv("reports"), key

    def add(self, df: DataFrame, part: int | None = None) -> None:
        """Append reports, which must be sorted by the key. Idempotent when a part number is given."""
        self._store(df, part, replaces=False)

    def replace(self, df: DataFrame) -> None:
        """Replace all existing reports with ``df``, which must be sorted by the key."""
        self._store(df, None, replaces=True)

    def _store(self, df: DataFrame, part: int | None, replaces: bool) -> None:
        part = self.reports.next_part() if part is None else part

        def write(part_dir: str) -> None:
            # Write one file per partition, named by partition id. The checkpoint keeps the files and index consistent.
            line_exprs = f"{self._key} AS report_id", f"{format_report_line()} AS line"
            lines = checkpoint(
                df.selectExpr(
                    *line_exprs,
                    "spark_partition_id() AS file_no",
                    _ROW_INDEX_IN_PARTITION,
                )
            )
            file_lines = lines.selectExpr(
                "*", f"format_string('{_FILE_NAME_TEMPLATE}', file_no) AS file_name"
            )
            write_in_order(
                file_lines,
                part_dir,
                rf"concat(IF(place = 0, '{HEADER}\n', ''), line, '\n')",
            )
            ranges = aggregate(
                lines.selectExpr("*", f"place DIV {_LINES_PER_RANGE} AS stretch"),
                ["file_no", "stretch", "report_id"],
                "min(place) AS first_row",
                "sum(octet_length(line) + 1) AS size",
            )
            offset_expr = f"{len(HEADER) + 1} + sum(size) {over_clause(['file_no'], 'first_row', CUMULATIVE_ROWS_FRAME)} - size AS offset"
            index = ranges.selectExpr(
                "report_id", f"{part} AS part", "file_no", offset_expr, "size"
            )
            index.orderBy("report_id").write.parquet(f"{part_dir}/_index/bytes")

        self.reports.publish(write, part, {"replaces": replaces})

    def _current_parts(self) -> Iterator[tuple[int, str]]:
        for part, part_dir in reversed(self.reports.parts().items()):
            yield part, part_dir
            if self.reports.note(part)["replaces"]:
                return

    def locate(self, report_id: int) -> list[ByteRange]:
        """Return a report's byte ranges in order. Any tool that can seek in a file can read them."""
        spark = self.reports.spark
        part_dirs = dict(self._current_parts())
        index = spark.read.schema(_INDEX_SCHEMA).parquet(
            *(f"{part_dir}/_index/bytes" for part_dir in part_dirs.values())
        )
        ranges = sorted(index.where(f"report_id = {int(report_id)}").collect())
        part_uris = {
            part: address_of(spark, part_dirs[part])
            for part in {row.part for row in ranges}
        }
        return [
            ByteRange(
                f"{part_uris[row.part]}/{_FILE_NAME_TEMPLATE % row.file_no}",
                row.offset,
                row.size,
            )
            for row in ranges
        ]

    def find(self, report_id: int) -> DataFrame:
        """Read the 18 columns of one report, preserving the stored order. An unknown id returns no rows."""
        ranges = self.locate(report_id)
        schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for range_index in (
                i for batch in batches for i in batch["id"].to_pylist()
            ):
                yield from ranges[range_index].rows(schema).to_batches()

        return self.reports.spark.range(
            0, len(ranges), 1, max(len(ranges), 1)
        ).mapInArrow(read_ranges, REPORT_SCHEMA)
