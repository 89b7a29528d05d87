"""Helpers for comparing Spark results with DuckDB and plain Python reference implementations."""

import unicodedata
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_row_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def fold(name: str) -> str:
    """Normalize a name by removing accents, uppercasing and trimming spaces."""
    base_chars = (
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    )
    return "".join(base_chars).upper().strip(" ")


def initial(name: str) -> str:
    """Return a name's shard key: its normalized first character, or ``_`` if it is empty."""
    return unicodedata.normalize("NFD", name[:1] or "_")[:1].upper()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of :func:`run_sql` as tuples."""
    return list(
        zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        rows = (table.select(exact_columns).to_pylist() for table in (actual, expected))
        for actual_row, expected_row in zip(*rows):
            assert actual_row == expected_row
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-12, err_msg=name
        )
