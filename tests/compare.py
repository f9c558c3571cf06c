"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

MAX_CONCURRENT_QUERIES = 5


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal in any order, comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(map(_is_close, left, right)), (
            left,
            right,
        )


def assert_matches_sql(result_df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as DuckDB's result for `sql`."""
    _assert_matches_sql(result_df.columns, result_df.collect(), folder, sql)


class QueryResults:
    """Query results on one folder, precomputed for the selected tests using the calling fixture.

    Queries run concurrently because a single query on small tables leaves most cores idle. A
    query's error is raised in its own test. Each test must identify its query by a `name` parameter.
    """

    def __init__(
        self,
        request: pytest.FixtureRequest,
        spark: SparkSession,
        queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
        folder: str | Path,
    ):
        def run_query(name: str) -> tuple[list[str], list[Row]]:
            result_df = queries[name](spark, str(folder))
            return result_df.columns, result_df.collect()

        tests = (
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        )
        query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            self._runs = {name: pool.submit(run_query, name) for name in query_names}
        self._folder = folder

    def rows(self, name: str) -> list[Row]:
        """Return the collected rows of the named query."""
        return self._runs[name].result()[1]

    def assert_matches_sql(self, name: str, sql: str) -> None:
        """Assert that the named query returns the same columns and rows as `sql` in DuckDB."""
        _assert_matches_sql(*self._runs[name].result(), self._folder, sql)


def _assert_matches_sql(
    columns: list[str], rows: list[Row], folder: str | Path, sql: str
) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert columns == expected.columns
    assert_same_rows([tuple(row) for row in rows], expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
