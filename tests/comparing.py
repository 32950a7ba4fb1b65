"""Helpers for comparing results as multisets of rows and querying a snapshot with DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

NAN = float("nan")


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def collect_normalized_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, normalizing timestamps to naive UTC and NaNs to the ``NAN`` singleton."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_nan(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for an exact, order-insensitive comparison."""
    return Counter(
        collect_normalized_rows(rows)
        if isinstance(rows, DataFrame)
        else (tuple(map(_normalize_nan, row)) for row in rows)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert_close_rows(
        collect_normalized_rows(actual), collect_normalized_rows(expected)
    )


def assert_close_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _normalize_nan(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    return NAN if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return one is other or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
