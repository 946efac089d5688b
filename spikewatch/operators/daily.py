"""Selecting and summarising daily counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.months import month_index, month_start, trailing_months
from spikewatch.operators.periods import filter_period
from spikewatch.operators.scoring import sum_column, window_sums
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources.schemas import DAILY_COLUMNS


def as_daily_counts(
    records: DataFrame,
    date_column: str,
    keys: Sequence[str],
    count: Column | None = None,
) -> DataFrame:
    """Map dated records to the daily counts schema. Without ``count``, each record counts as 1."""
    return records.select(
        F.col(date_column).cast("date").alias("issue_date"),
        *keys,
        (F.lit(1) if count is None else count).alias("issue_count"),
    )


def filter_series(daily: DataFrame, **key_values: object) -> DataFrame:
    """Filter to one series, e.g. ``filter_series(daily, product="A", issue_type="B")``."""
    for key, value in key_values.items():
        daily = daily.filter(F.col(key) == F.lit(value))
    return daily


def filter_mtd_window(daily: DataFrame, month: date, days: int) -> DataFrame:
    """Filter to days 1 to ``days`` of the month containing ``month``."""
    start = month.replace(day=1)
    end = min(start + timedelta(days), month_start(month_index(month) + 1))
    return filter_period(daily, start, end - timedelta(1))


def month_to_date_counts(
    daily: DataFrame,
    month: date,
    days: int,
    keys: Sequence[str] = SERIES_KEYS,
    known_series: DataFrame | None = None,
) -> DataFrame:
    """Return each series' ``mtd_count`` for days 1 to ``days`` of a month, or 0 if it has no rows.

    If ``known_series`` supplies the full list of series, no other month is scanned.
    """
    if known_series is not None:
        in_window = filter_mtd_window(daily, month, days)
        daily = in_window.unionByName(
            known_series.select(*keys), allowMissingColumns=True
        )
    sums = window_sums(daily, keys, trailing_months(month, 1), [days])
    return sums.groupBy(*keys).agg(
        F.expr(f"sum(IF(month_no IS NULL, 0, {sum_column(days)})) AS mtd_count")
    )


def distinct_series(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return each distinct key combination, including nulls, with its row count and date range."""
    return daily.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(issue_date) AS first_date"),
        F.expr("max(issue_date) AS last_date"),
    )


def profile(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one row with the exact row count, date range, key cardinalities and series count."""
    return distinct_series(daily, keys).selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        *(f"count(DISTINCT `{key}`) AS `{key}_count`" for key in keys),
        "count(*) AS series_count",
    )


def preview(daily: DataFrame, num_rows: int = 12) -> DataFrame:
    """Return the first rows by date, series and count, numbered from 1. Nulls sort last."""
    sort_order = [F.asc_nulls_last(column) for column in DAILY_COLUMNS]
    first_rows = daily.select(*DAILY_COLUMNS).orderBy(*sort_order).limit(num_rows)
    row_no = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return first_rows.select(row_no.alias("row_no"), *DAILY_COLUMNS)
