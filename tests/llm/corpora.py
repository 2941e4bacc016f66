"""Helpers for building small test corpora. All words, including the "toxic" ones, are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row row_key row_no host size score terms evidence lang_pred n_tokens bits bytes start words kept weight target "
    "epoch removed n_lines_removed anchors tokens i toxic draw turn bucket slice col rank place buckets"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi tu ra ne so li du pe"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text, source, lang) tuples, padding short ones with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return (
        docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    rng = random.Random(7)
    duplicate_row = (9006, generate_text(rng, 80), "b", "en")
    return [
        (9000, None, "a", "en"),
        (9001, "", None, None),
        (9002, " \t\r\n\n", "a", "en"),
        (9003, "Word", None, "en"),
        (9004, "two WORDS", "", "de"),
        (9005, generate_text(rng, 20_000), "a", "en"),
        duplicate_row,
        duplicate_row,
        (9007, generate_text(rng, 60), "b", "en"),
        (9007, generate_text(rng, 70), "é", None),
        (None, generate_text(rng, 90), "a", "en"),
        (None, None, None, None),
        (
            -1,
            "ÉCOLE İ ΟΔΟΣ e\u0301 a\u00a0b c\u2028d \x00 \x1c 😀😀 你好世界 it's 12.5% <|endoftext|>x "
            * 9,
            "😀",
            "fr",
        ),
        (2**63 - 1, "1234 ### 5678", "\uffff", "en"),
        (9008, "a" * 9000, "b", "en"),
        (9009, "la " * 700, "b", "en"),
    ]


def has_same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return sorted(repr(tuple(row)) for row in actual) == sorted(
        repr(tuple(row)) for row in expected
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()
