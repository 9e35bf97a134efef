"""Helpers for inspecting results and query plans, and for comparing results against DuckDB."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.building import TABLE_COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` on DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{Path(data_dir, table)}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches DuckDB's schema and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars if there is a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def multiset(*rows: object) -> Counter:
    return Counter(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
