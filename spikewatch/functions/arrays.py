"""Helpers for short arrays of monthly counts, sized by the date range rather than the data volume.

These helpers return SQL strings so they can be embedded in larger expressions and lambdas.
"""

from __future__ import annotations

from collections.abc import Iterable


def timeline(count_col: str, period_col: str, periods: Iterable[int]) -> str:
    """Pivot counts into an array over ``periods``, 0 if missing. Expects at most one per period."""
    count_exprs = (
        f"coalesce(max({count_col}) FILTER (WHERE {period_col} = {period}), 0L)"
        for period in periods
    )
    return f"array({', '.join(count_exprs)})"


def total(counts: str) -> str:
    """Return SQL for the sum of an array of counts."""
    return f"aggregate({counts}, 0L, (total, count) -> total + count)"


def scaled_variance(counts: str) -> str:
    """Return SQL for an array's exact scaled variance; see :mod:`spikewatch.functions.baseline`."""
    sum_of_squares = f"""aggregate({counts}, CAST(0 AS DECIMAL(38, 0)),
                            (squares, count) -> squares + CAST(count AS DECIMAL(19, 0)) * count)"""
    squared_total = f"CAST({total(counts)} AS DECIMAL(19, 0)) * {total(counts)}"
    return f"(size({counts}) * {sum_of_squares} - {squared_total})"


def median(values: str, length: int) -> str:
    """Return SQL for the median of an array of known length."""
    sorted_values = f"sort_array({values})"
    return (
        f"(({sorted_values}[{(length - 1) // 2}] + {sorted_values}[{length // 2}]) / 2)"
    )
