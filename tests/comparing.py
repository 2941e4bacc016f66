"""Helpers for running DuckDB queries and comparing results regardless of row order."""

from importlib import import_module
from importlib.util import find_spec

import duckdb
import numpy as np
import pyarrow as pa

from sightline.catalogue import JOBS
from sightline.sources.tables import SCHEMAS, table_path


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual, expected = _sort_table(actual), _sort_table(expected.cast(schema))
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(matches.argmin())
        assert matches.all(), (
            f"{field.name} differs in {(~matches).sum()} rows, such as"
            f" {actual.slice(first_mismatch, 1).to_pylist()}, expected {expected.slice(first_mismatch, 1).to_pylist()}"
        )
