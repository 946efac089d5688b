"""Date-range filters on daily rows, with partition pruning for tables partitioned by month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import (
    MONTH_KEY,
    in_period,
    month_partition,
    month_start,
)


def filter_period(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Return the rows dated from ``first`` to ``last``, inclusive.

    Spark can't derive a partition filter from the date range, so ``month_key`` is also filtered
    when the column is present.
    """
    filtered_df = daily.filter(in_period("issue_date", first, last))
    if MONTH_KEY not in daily.columns:
        return filtered_df
    partition_bounds = (month_partition(f"DATE '{day}'") for day in (first, last))
    return filtered_df.filter(F.col(MONTH_KEY).between(*partition_bounds))


def filter_months(daily: DataFrame, months: range) -> DataFrame:
    """Apply :func:`filter_period` to a range of month numbers."""
    return filter_period(
        daily, month_start(months.start), month_start(months.stop) - timedelta(1)
    )
