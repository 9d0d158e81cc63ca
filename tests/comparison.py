"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def create_duckdb_connection(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}', union_by_name = true)"
        )
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that ``result`` matches the query's schema and rows, ignoring row order. Return the row count.

    Doubles are compared with atol=1e-6 and rtol=1e-12 because the engines sum them in different orders.
    """
    actual = connection.from_arrow(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = connection.sql(sql)
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )

    double_columns = [
        name
        for name, dtype in zip(actual.columns, actual.types)
        if str(dtype) == "DOUBLE"
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.columns, key=lambda name: name in double_columns)
    ]
    actual, expected = (
        relation.to_arrow_table().sort_by(sort_keys) for relation in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows

    for name in actual.column_names:
        if name in double_columns:
            left, right = (table[name].to_numpy() for table in (actual, expected))
            matches = np.isclose(left, right, rtol=1e-12, atol=1e-6, equal_nan=True)
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ]
            )
        assert matches.all(), _format_column_mismatch(
            name, actual, expected, np.flatnonzero(~matches)
        )
    return actual.num_rows


def _format_column_mismatch(
    column: str, actual: pa.Table, expected: pa.Table, mismatch_indices: np.ndarray
) -> str:
    actual_row, expected_row = (
        table.slice(mismatch_indices[0], 1).to_pylist()[0]
        for table in (actual, expected)
    )
    return f"{column} differs in {len(mismatch_indices)} of {actual.num_rows} rows; expected {expected_row[column]!r} in {actual_row}"
