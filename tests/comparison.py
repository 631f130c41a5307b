"""Compare Spark and DuckDB results, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from geoseason.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        matches = all(
            _values_match(left, right)
            for left, right in zip(row, expected_row, strict=True)
        )
        assert matches, f"{tuple(row)} instead of {tuple(expected_row)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-5)
    return actual == expected


def _sort_key(row: Sequence) -> list[str]:
    """Return a string sort key, offsetting floats so that short decimals avoid rounding ties."""
    return [
        f"{value + 1.234e-8:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    ]
