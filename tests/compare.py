"""Helpers for comparing query results with each other and with reference SQL run in DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

TOLERANCE = 1e-7


def of(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test by query. The ``result`` fixture gets each output from the module's ``started`` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def run_queries_concurrently(
    request: pytest.FixtureRequest, run_query: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit the queries of a module's selected tests to a thread pool. Serial runs would leave most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(run_query, query)
        for query in dict.fromkeys(item.callspec.params["query"] for item in tests)
    }
    pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in sorted order."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return a DataFrame with the same rows and a function that reports how many times it has been scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        mismatches = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(left, right, strict=True))
            if not _close(a, b)
        ]
        assert (
            not mismatches
        ), f"{mismatches[0]} (column, actual, expected) in row {left[:6]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that ``df`` has the same columns and rows as the SQL result, and return the number of rows compared."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
    return len(expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (index, value)
            for index, value in enumerate(row)
            if not isinstance(value, (float, list, type(None)))
        ]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=TOLERANCE) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
