"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest

from spikewatch.functions.months import month_index, trailing_months
from spikewatch.operators import sketches
from spikewatch.plans import estimates, scoring_sql
from tests.support import (
    AS_OF,
    index_by_key,
    records,
    run_reference_sql,
    read_table_rows,
)


def _assert_heavy_series(
    heavy_hitters: list[dict], weights: Counter, share: float
) -> None:
    total = weights.total()
    actual = index_by_key(heavy_hitters, "product", "issue_type")
    assert {
        key for key, weight in weights.items() if weight >= share * total
    } <= actual.keys()
    for key, row in actual.items():
        assert row["all_issues"] == total
        assert weights[key] >= 0.75 * share * total
        assert 0 <= weights[key] - row["estimated_issues"] <= share * total / 4


def test_approx_affected_products(spark, tables):
    affected, issue_types = defaultdict(set), set()
    for row in read_table_rows(tables, "daily_issues"):
        issue_types.add(row["issue_type"])
        if (
            row["product"] is not None
            and row["issue_date"]
            and (row["issue_count"] or 0) > 0
        ):
            affected[row["issue_type"], month_index(row["issue_date"])].add(
                row["product"]
            )
    actual = index_by_key(
        estimates.approx_affected_products(spark, tables), "issue_type", "report_month"
    )
    assert len(actual) == 12 * len(issue_types - {None})
    for (issue_type, report_month), row in actual.items():
        month = month_index(report_month)
        history_products = set().union(
            *(affected[issue_type, month - lag] for lag in range(1, 19))
        )
        assert row["month_products"] == pytest.approx(
            len(affected[issue_type, month]), rel=0.03
        )
        assert row["history_products"] == pytest.approx(len(history_products), rel=0.03)


def test_affected_products_when_cardinality_exceeds_sketch_size(spark):
    daily_df = spark.range(300_000).selectExpr(
        "add_months(DATE '2025-07-01', -int(id % 3)) AS issue_date",
        "string(id DIV 2) AS product",
        "'x' AS issue_type",
        "1 AS issue_count",
    )
    (row,) = records(
        sketches.estimate_affected_products(daily_df, trailing_months(AS_OF, 1))
    )
    assert row["month_products"] == pytest.approx(100_000, rel=0.03)
    assert row["history_products"] == pytest.approx(150_000, rel=0.03)


def test_approx_z_quantiles(spark, tables):
    exact_scores = defaultdict(list)
    scores_sql = scoring_sql.scores(
        scoring_sql.window_counts_sql(scoring_sql.PAST_YEAR_WINDOWS)
    )
    for row in run_reference_sql(
        tables, f"SELECT issue_type, window_days, z_score FROM {scores_sql}"
    ):
        exact_scores[row["issue_type"], row["window_days"]].append(row["z_score"])
    actual = index_by_key(
        estimates.approx_z_quantiles(spark, tables), "issue_type", "window_days"
    )
    assert actual.keys() == exact_scores.keys()
    for key, scores in exact_scores.items():
        assert actual[key]["score_count"] == len(scores)
        for percentile in (50, 95, 99):
            estimate = actual[key][f"z_p{percentile}"]
            assert 100 * sum(z < estimate - 1e-9 for z in scores) <= (
                percentile + 0.5
            ) * len(scores)
            assert 100 * sum(z <= estimate + 1e-9 for z in scores) >= (
                percentile - 0.5
            ) * len(scores)


def test_approx_heavy_series(spark, tables):
    weights = Counter()
    for row in read_table_rows(tables, "daily_issues"):
        if None not in row.values() and date(2024, 1, 1) <= row["issue_date"] <= AS_OF:
            weights[row["product"], row["issue_type"]] += max(row["issue_count"], 0)
    _assert_heavy_series(
        records(estimates.approx_heavy_series(spark, tables)), weights, 0.001
    )


def test_heavy_hitters_with_far_more_series_than_counters(spark):
    daily_df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        f"DATE '{AS_OF}' AS issue_date",
        """CASE WHEN id % 3 = 0 THEN 'hot'
                WHEN id % 61 = 1 THEN 'just heavy'
                WHEN id % 101 = 2 THEN 'just light'
                WHEN id > 196000 THEN 'only at the end'
                ELSE string(id) END AS product""",
        "'x' AS issue_type",
        "1 + id % 2 AS issue_count",
    )
    weights = Counter()
    for row in records(daily_df):
        weights[row["product"], row["issue_type"]] += row["issue_count"]
    heavy_hitters = records(
        sketches.find_heavy_hitters(daily_df, AS_OF, AS_OF, share=0.01)
    )
    assert {row["product"] for row in heavy_hitters} == {
        "hot",
        "just heavy",
        "only at the end",
    }
    _assert_heavy_series(heavy_hitters, weights, 0.01)
