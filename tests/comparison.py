"""Helpers for comparing results with each other and with their SQL definitions."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macrotide.definitions import build_sql
from macrotide.schemas import INPUT_TABLES

TOLERANCE = 1e-9


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            if (path := Path(folder) / f"{name}.parquet").exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(query).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the SQL definition of ``name`` against an input directory."""
    return run_sql(folder, build_sql(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=name,
            )
        elif not left.equals(right):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
