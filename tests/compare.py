"""Test helpers for collecting query results as dicts and comparing them."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from undertone.queries import sql


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_rows(directory: Path, *columns: str) -> list[dict]:
    """Read a Parquet directory with PyArrow, as an external reader would see it."""
    return pq.read_table(directory, columns=list(columns) or None).to_pylist()


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Map each key to its row, or to its ``value_col`` value if given. Keys must be unique."""
    rows = collect_rows(df)
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows), f"{key_col} repeats"
    return by_key


def run_sql_file(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    return run_sql(data_dir, sql.statement(query_name))


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(data_dir: str | Path, query_name: str) -> list[dict]:
    return run_sql_file(data_dir, query_name).to_pylist()


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, and NaN equals NaN."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: dict) -> str:
    return repr(
        [value for _, value in sorted(row.items()) if not isinstance(value, float)]
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right
