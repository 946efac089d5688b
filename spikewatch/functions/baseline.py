"""Exact baseline statistics for integer counts.

A baseline of ``n`` counts is stored in three columns:

* ``hist_months``: ``n``;
* ``hist_total``: the sum of the counts;
* ``hist_spread``: the scaled variance ``n * sum(x * x) - sum(x) ** 2``, which equals
  ``n * (n - 1)`` times the sample variance.

All three are integers, so they don't depend on partitioning, a constant history has a scaled
variance of exactly 0, and missing months count as 0 without needing zero-filled rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_BITS = 24
_LONG_MAX = 2**63 - 1
_THRESHOLD_SCALE = 1000


def scaled_variance(value: str, count: int | str) -> Column:
    """Aggregate the scaled variance of ``count`` values, treating missing rows as 0.

    Squaring a count above three billion overflows a long, and decimal aggregation buffers are
    several times slower than primitive ones. Each value is therefore split into a high and a low
    limb, whose products are summed as longs. Decimals are needed only when a high limb is nonzero.
    """
    high_term, cross_term, low_term = _square_terms(value)
    is_large = f"{_high(value)} != 0"
    high_limb_sums = (
        f"coalesce(sum({term}) FILTER (WHERE {is_large}), 0)"
        for term in (high_term, cross_term)
    )
    return scaled_variance_from_sums(
        count, f"sum({value})", *high_limb_sums, f"sum({low_term})"
    )


def limb_sums_sql(counts: str) -> list[str]:
    """Return SQL for the four sums :func:`scaled_variance_from_sums` takes, over a counts array."""
    total, high_sum, cross_sum, low_sum = (
        f"aggregate({counts}, 0L, (so_far, count) -> so_far + {term})"
        for term in ("count", *_square_terms("count"))
    )
    fits_low_limb = (
        f"array_min({counts}) >= 0 AND array_max({counts}) < {2**_LIMB_BITS}"
    )
    return [
        total,
        *(f"IF({fits_low_limb}, 0L, {limb_sum})" for limb_sum in (high_sum, cross_sum)),
        low_sum,
    ]


def scaled_variance_from_sums(
    count: int | str, total: str, high_sum: str, cross_sum: str, low_sum: str
) -> Column:
    """Compute the scaled variance of ``count`` values from their total and limb product sums."""
    sum_of_squares = f"{high_sum} * {4**_LIMB_BITS}BD + {cross_sum} * {2 * 2**_LIMB_BITS}BD + {low_sum}"
    return F.expr(
        f"""IF({high_sum} = 0 AND {low_sum} < {_LONG_MAX} DIV greatest({count}, 1),
               CAST({count} * {low_sum} - {total} * {total} AS DECIMAL(38, 0)),
               {count} * ({sum_of_squares}) - CAST({total} AS DECIMAL(19, 0)) * {total})"""
    )


def baseline_mean() -> Column:
    """Return the baseline mean."""
    return F.expr("try_divide(hist_total, hist_months)")


def baseline_std() -> Column:
    """Return the baseline's sample standard deviation, or null with fewer than two months."""
    return F.expr(
        "sqrt(try_divide(double(hist_spread), hist_months * (hist_months - 1)))"
    )


def z_score(current: str, mean: str, std: str) -> Column:
    """Return the z-score of ``current``, or 0 if the history has zero variance."""
    return F.expr(f"coalesce(try_divide({current} - {mean}, {std}), 0D)")


def pct_above_mean(current: str, mean: str) -> Column:
    """Return the percentage by which ``current`` exceeds ``mean``, or 0 unless the mean is positive."""
    return F.expr(f"IF({mean} > 0, ({current} - {mean}) / {mean} * 100, 0D)")


def meets_threshold(threshold: float | str) -> Column:
    """Check whether a row's z-score is at least ``threshold``, a positive number or a column name.

    Reads ``current_count``, the unrounded ``z_score`` and the baseline columns. Values are compared
    as doubles unless they are within rounding error of the threshold. In that case both sides are
    squared and compared as integers, so a z-score equal to a threshold with up to three decimal
    places always passes.
    """
    threshold_sql = (
        threshold if isinstance(threshold, str) else f"{float(threshold)!r}D"
    )
    scaled_threshold = (
        f"try_cast(rint({threshold_sql} * {_THRESHOLD_SCALE}) AS DECIMAL(12, 0))"
    )
    excess = "CAST(hist_months * current_count - hist_total AS DECIMAL(19, 0))"
    exact_comparison = f"""try_multiply({excess} * {excess}, (hist_months - 1) * {_THRESHOLD_SCALE**2}L)
                >= try_multiply(hist_spread, {scaled_threshold} * {scaled_threshold} * hist_months)"""
    is_close = f"""abs(z_score - {threshold_sql}) < 1e-9 * {threshold_sql}
                   AND rint({threshold_sql} * {_THRESHOLD_SCALE}) / {_THRESHOLD_SCALE} = {threshold_sql}"""
    return F.expr(
        f"coalesce(IF({is_close}, {exact_comparison}, NULL), z_score >= {threshold_sql})"
    )


def _square_terms(value: str) -> tuple[str, str, str]:
    """Return SQL for the high, cross and low limb products that make up a value's square."""
    high = _high(value)
    low = f"({value} & {2**_LIMB_BITS - 1})"
    return f"{high} * {high}", f"{high} * {low}", f"{low} * {low}"


def _high(value: str) -> str:
    return f"shiftright({value}, {_LIMB_BITS})"
