"""Approximate aggregations using mergeable sketches, whose size is independent of catalogue size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import first_day, in_months, in_period, month_no
from spikewatch.operators import scoring
from spikewatch.operators.rolling import all_periods, rolling_scores
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# At most 1 / BUCKETS_PER_HEAVY_HITTER of the hash buckets can reach the heavy-hitter threshold.
BUCKETS_PER_HEAVY_HITTER = 50
# Caps the number of bucket totals collected to the driver at 500,000.
MIN_SHARE = 0.0001


def estimate_affected_products(
    daily: DataFrame, months: range, history_months: int = 18
) -> DataFrame:
    """Estimate distinct affected products per issue type, for each month and its history period.

    One HyperLogLog sketch is built per issue type and month. The history estimate is the union of
    the sketches of the preceding ``history_months`` months.
    """
    required_months = scoring.months_with_history(months, history_months)
    is_affected = in_months("issue_date", required_months) & F.expr(
        "issue_count > 0 AND product IS NOT NULL"
    )
    sketches = (
        daily.filter("issue_type IS NOT NULL")
        .withColumn("month_no", F.when(is_affected, month_no("issue_date")))
        .groupBy("issue_type", "month_no")
        .agg(
            F.expr(f"hll_sketch_agg(xxhash64(product), {HLL_REGISTER_BITS}) AS sketch")
        )
    )

    def estimate_distinct(min_lag: int, max_lag: int) -> Column:
        sketch_expr = f"IF(months_back BETWEEN {min_lag} AND {max_lag}, sketch, NULL)"
        return F.expr(f"hll_sketch_estimate(hll_union_agg({sketch_expr}, true))")

    return (
        sketches.selectExpr(
            "*", f"explode(sequence({months[0]}, {months[-1]})) AS reported"
        )
        .withColumn("months_back", F.expr("reported - month_no"))
        .groupBy("issue_type", first_day("reported").alias("report_month"))
        .agg(
            estimate_distinct(0, 0).alias("month_products"),
            estimate_distinct(1, history_months).alias("history_products"),
        )
    )


def estimate_z_quantiles(
    daily: DataFrame, months: range, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median, 95th and 99th percentile z-score of each issue type and window."""
    valid_daily = scoring.drop_null_keys(daily, settings.keys)
    quantiles_expr = (
        f"percentile_approx(z_score, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        rolling_scores(valid_daily, all_periods(months, settings.windows), settings)
        .groupBy("issue_type", "window_days")
        .agg(F.expr("count(*) AS score_count"), F.expr(f"{quantiles_expr} AS z"))
        .selectExpr("* EXCEPT (z)", "z[0] AS z_p50", "z[1] AS z_p95", "z[2] AS z_p99")
    )


def find_heavy_hitters(
    daily: DataFrame,
    start_date: date,
    end_date: date,
    share: float = 0.001,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Find the series that account for at least ``share`` of a period's issues.

    The first pass sums issues into a fixed number of hash buckets, like one row of a count-min
    sketch. A bucket's total is an upper bound for every series in it, so the second pass only
    shuffles and aggregates the series in buckets that reach the threshold. As a result,
    ``estimated_issues`` is exact and there are no false negatives.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1: {share}")
    num_buckets = math.ceil(BUCKETS_PER_HEAVY_HITTER / share)
    bucketed = (
        scoring.drop_null_keys(daily, keys)
        .filter(in_period("issue_date", start_date, end_date))
        .filter("issue_count > 0")
        .withColumn("bucket", F.pmod(F.xxhash64(*keys), num_buckets))
    )
    bucket_totals = dict(bucketed.groupBy("bucket").sum("issue_count").collect())
    total_issues = sum(bucket_totals.values())
    min_issues = math.ceil(total_issues * Fraction(str(share)))
    candidate_buckets = ", ".join(
        str(bucket) for bucket, total in bucket_totals.items() if total >= min_issues
    )
    return (
        bucketed.filter(f"bucket IN ({candidate_buckets or 'NULL'})")
        .groupBy(*keys)
        .agg(
            F.expr("sum(issue_count) AS estimated_issues"),
            F.expr(f"{total_issues}L AS all_issues"),
        )
        .filter(f"estimated_issues >= {min_issues}")
    )
