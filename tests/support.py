"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import month_index, month_start
from spikewatch.sources.schemas import TABLE_SCHEMAS
from spikewatch.sources.tables import get_table_path

AS_OF = date(2025, 7, 28)
JULY = month_index(AS_OF)

# Eighteen monthly counts with a mean of exactly 10 and a sample standard deviation of exactly 2.
BASELINE_COUNTS = (15, 5, 13, 7, *[10] * 14)


def make_daily_df(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Daily counts from ``(issue_date, product, issue_type, issue_count)`` tuples."""
    schema = "issue_date DATE, product STRING, issue_type STRING, issue_count BIGINT"
    return spark.createDataFrame(list(rows), schema)


def monthly_rows(
    product: str,
    counts: Iterable[int | None],
    newest: int = JULY,
    issue_type: str = "x",
) -> list[tuple]:
    """Build one row per month, dated the 3rd, going back from ``newest``. None skips a month."""
    return [
        (month_start(newest - months_ago).replace(day=3), product, issue_type, count)
        for months_ago, count in enumerate(counts)
        if count is not None
    ]


def read_table_rows(folder: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries, without Spark."""
    return pq.read_table(get_table_path(folder, table)).to_pylist()


def counts_by_month(folder: str, days: int) -> dict[tuple[str, str], Counter[int]]:
    """Sum the counts for days 1 to ``days`` by series and month index, in plain Python.

    Series with a null product or issue type are skipped.
    """
    counts: dict[tuple[str, str], Counter[int]] = defaultdict(Counter)
    for row in read_table_rows(folder, "daily_issues"):
        key = (row["product"], row["issue_type"])
        issue_date = row["issue_date"]
        if None not in key:
            series_counts = counts[key]
            if issue_date and issue_date.day <= days:
                series_counts[month_index(issue_date)] += row["issue_count"] or 0
    return dict(counts)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | Iterable[dict], *key: str) -> dict:
    """Index rows by a unique key: a single column's value, or a tuple for a composite key."""
    row_list = records(rows) if isinstance(rows, DataFrame) else list(rows)
    index = {
        row[key[0]] if len(key) == 1 else tuple(map(row.get, key)): row
        for row in row_list
    }
    assert len(index) == len(row_list), f"{key} is not unique"
    return index


def run_reference_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``folder`` and return its rows."""
    return _connect_duckdb(folder).sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert equal columns and rows, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual_rows, expected_rows = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert row == expected_row or row == _approx_row(
            expected_row
        ), f"{row} instead of {expected_row}"


def executed_plan(df: DataFrame, capsys: pytest.CaptureFixture[str]) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_table_path(folder, table)}'"
        )
    return connection


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _approx_row(row: dict) -> dict:
    return {
        name: (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )
        for name, value in row.items()
    }
