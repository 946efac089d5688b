"""Calendar months as consecutive integer indexes, so month offsets are simple arithmetic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition column of a stored daily table; holds the month_partition of issue_date.
MONTH_KEY = "month_key"


def month_index(day: date) -> int:
    """Return the index of ``day``'s month, counted from January of year 0."""
    return day.year * 12 + day.month - 1


def month_start(index: int) -> date:
    """Return the first day of the month with the given index."""
    return date(index // 12, index % 12 + 1, 1)


def trailing_months(end_date: date, num_months: int) -> range:
    """Return the indexes of the ``num_months`` months up to and including ``end_date``'s month."""
    return range(month_index(end_date) - num_months + 1, month_index(end_date) + 1)


def as_date(day: date | Column) -> Column:
    """Convert a date to a literal column; return a column unchanged."""
    return day if isinstance(day, Column) else F.expr(f"DATE '{day}'")


def month_no(date_col: str) -> Column:
    """Compute :func:`month_index` for a date column."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def first_day(month_col: str) -> Column:
    """Compute :func:`month_start` for a column of month indexes."""
    return F.expr(f"make_date({month_col} DIV 12, {month_col} % 12 + 1, 1)")


def in_period(date_col: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter that supports Parquet predicate pushdown."""
    return F.expr(
        f"{date_col} >= DATE '{start_date}' AND {date_col} <= DATE '{end_date}'"
    )


def in_months(date_col: str, months: range) -> Column:
    """Build an :func:`in_period` filter for a range of month indexes."""
    return in_period(
        date_col, month_start(months.start), month_start(months.stop) - timedelta(1)
    )


def month_partition(date_col: str) -> Column:
    """Return a readable partition value such as 202507, or 0 for a null date."""
    return F.expr(f"coalesce(year({date_col}) * 100 + month({date_col}), 0)")


def month_label(year_col: str, month_col: str) -> Column:
    """Format an English chart label such as ``Mar 2024``."""
    return F.expr(f"date_format(make_date({year_col}, {month_col}, 1), 'MMM yyyy')")
