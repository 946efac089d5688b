"""Test clipping, level shifts and co-spike groups against brute-force results in exact fractions."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterator
from fractions import Fraction

from spikewatch import MonitorSettings
from spikewatch.functions.months import month_start, trailing_months
from spikewatch.operators.clipping import clipped_baseline_scores
from spikewatch.operators.co_spikes import co_spike_groups
from spikewatch.operators.segmentation import level_shifts
from spikewatch.plans import patterns
from tests.support import (
    AS_OF,
    JULY,
    assert_same_rows,
    index_by_key,
    counts_by_month,
    make_daily_df,
    monthly_rows,
)


def _exceeds_threshold(count: int, history: list[int], num_stddevs: int) -> bool:
    exact_history = list(map(Fraction, history))
    excess = count - statistics.mean(exact_history)
    variance = statistics.variance(exact_history)
    return variance > 0 and excess > 0 and excess**2 >= num_stddevs**2 * variance


def _clipped_baseline_row(
    key: tuple[str, str], window_days: int, current_count: int, baseline: list[int]
) -> dict:
    while outliers := {
        count for count in set(baseline) if _exceeds_threshold(count, baseline, 3)
    }:
        baseline = [count for count in baseline if count not in outliers]
    mean = statistics.fmean(baseline)
    std = float(statistics.stdev(baseline))
    return {
        "product": key[0],
        "issue_type": key[1],
        "window_days": window_days,
        "current_count": current_count,
        "months_kept": len(baseline),
        "hist_mean": mean,
        "hist_std": std,
        "z_score": (current_count - mean) / std if std else 0.0,
        "is_spike": _exceeds_threshold(current_count, baseline, 2),
    }


def _sum_squared_errors(totals: list[int]) -> Fraction:
    return sum(x * x for x in totals) - Fraction(sum(totals) ** 2, len(totals))


def _find_change_points(
    key: tuple[str, str], totals: list[int], first_month: int, depth: int = 1
) -> Iterator[dict]:
    splits = [
        (_sum_squared_errors(totals[:k]) + _sum_squared_errors(totals[k:]), k)
        for k in range(4, len(totals) - 3)
    ]
    cost, k = min(splits, default=(math.inf, 0))
    if cost < _sum_squared_errors(totals) / 2:
        yield {
            "product": key[0],
            "issue_type": key[1],
            "shift_month": month_start(first_month + k),
            "cut_depth": depth,
            "mean_before": statistics.fmean(totals[:k]),
            "mean_after": statistics.fmean(totals[k:]),
        }
        yield from _find_change_points(key, totals[:k], first_month, depth + 1)
        yield from _find_change_points(key, totals[k:], first_month + k, depth + 1)


def test_clipped_baseline_scores(spark, tables):
    expected = [
        _clipped_baseline_row(
            key, days, counts[JULY], [counts[JULY - lag] for lag in range(1, 19)]
        )
        for days in (7, 14, 21, 28)
        for key, counts in counts_by_month(tables, days).items()
    ]
    assert any(row["months_kept"] < 18 for row in expected)
    assert_same_rows(patterns.clipped_baseline_scores(spark, tables), expected)


def test_clipping_iterates_removes_values_at_threshold_and_keeps_low_outliers(spark):
    histories = {
        "cascade": [*(40**power for power in range(1, 9)), *[0] * 10],
        "exactly three": [16, 6, 7, 12, 9, 9, 11, *[10] * 11],
        "low": [-1000, *[10, 11] * 8, 10],
    }
    rows = [
        row
        for name, history in histories.items()
        for row in monthly_rows(name, [12, *history])
    ]
    scores_df = clipped_baseline_scores(
        make_daily_df(spark, rows), AS_OF, MonitorSettings(windows=(7,))
    )
    expected = [
        _clipped_baseline_row((name, "x"), 7, 12, history)
        for name, history in histories.items()
    ]
    assert statistics.stdev(histories["exactly three"]) == 2
    assert [row["months_kept"] for row in expected] == [10, 17, 18]
    assert_same_rows(scores_df, expected)


def test_level_shifts(spark, tables):
    months = trailing_months(AS_OF, 30)
    expected = [
        shift
        for key, counts in counts_by_month(tables, 31).items()
        for shift in _find_change_points(
            key, [counts[month] for month in months], months[0]
        )
    ]
    assert expected
    assert_same_rows(patterns.level_shifts(spark, tables), expected)


def test_level_shifts_recurse_to_full_depth_and_break_ties_exactly(spark):
    months = trailing_months(AS_OF, 30)
    series = {
        "staircase": [0] * 6 + [100**step for step in range(1, 7) for _ in range(4)],
        "tied cuts": [0] * 14 + [5, 5] + [10] * 14,
        "exactly half": [*[3, -3] * 3, *[0] * 9, *[3] * 9, *[0, 6] * 3],
        "too near the end": [0] * 29 + [50],
        "flat": [7] * 30,
    }
    rows = [
        row
        for name, totals in series.items()
        for row in monthly_rows(name, totals[::-1])
    ]
    expected = [
        row
        for name in series
        for row in _find_change_points((name, "x"), series[name], months[0])
    ]
    assert max(row["cut_depth"] for row in expected) == 6
    assert_same_rows(level_shifts(make_daily_df(spark, rows), months), expected)


def test_co_spike_groups_are_transitive_within_product_line(spark):
    chain = {f"chain {9 - n}": {n, n + 1, n + 2} for n in range(10)}
    spike_months = {
        **chain,
        "one in common": {0, 5},
        "pair a": {0, 11},
        "pair b": {0, 11},
    }
    product_lines = {
        **dict.fromkeys(spike_months, "North"),
        "elsewhere": "South",
        "no line": None,
    }
    spike_months |= {"elsewhere": {0, 11}, "no line": {0, 11}}
    rows = []
    for name, months in spike_months.items():
        peaks = {month: 100 ** (rank + 1) for rank, month in enumerate(sorted(months))}
        rows += monthly_rows(name, [peaks.get(11 - lag, lag % 2) for lag in range(30)])
    products_df = spark.createDataFrame(
        product_lines.items(), "product STRING, product_line STRING"
    )
    groups_df = co_spike_groups(
        make_daily_df(spark, rows), products_df, trailing_months(AS_OF, 12)
    )
    actual = index_by_key(groups_df, "product")
    assert {
        name: (row["group_product"], row["group_size"]) for name, row in actual.items()
    } == {
        **dict.fromkeys(chain, ("chain 0", 10)),
        **dict.fromkeys(["pair a", "pair b"], ("pair a", 2)),
    }
