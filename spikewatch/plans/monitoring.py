"""Score the current month, then rank and explain its spikes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.jobs.monitor import run_checked_monitor, run_monitor
from spikewatch.operators import attribution, monitor, triage
from spikewatch.operators.daily import (
    as_daily_counts,
    filter_series,
    month_to_date_counts,
)
from spikewatch.plans.defaults import AS_OF, ISSUE_TYPE, ORDERS_AS_OF, PRODUCT
from spikewatch.settings import MonitorSettings
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import read_accepted_values, read_daily, read_table


def mtd_spike_monitor(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each series' first 7, 14, 21 and 28 days against the same days of 18 earlier months.

    This detects spikes before the month closes. The scores are saved as CSV and read back.
    """
    return run_monitor(
        read_daily(spark, sf_dir), new_scratch_path(spark, "monitor"), as_of
    )


def checked_spike_monitor(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Quarantine rows that fail the not-null or accepted-values checks, and score the rest."""
    daily = read_daily(spark, sf_dir)
    accepted_values = read_accepted_values(spark, sf_dir)
    return run_checked_monitor(
        daily, accepted_values, new_scratch_path(spark, "checked-monitor"), as_of
    )


def order_volume_spikes(
    spark: SparkSession, sf_dir: str, as_of: date = ORDERS_AS_OF
) -> DataFrame:
    """Score order counts by market segment and priority; the monitor works on any dated records."""
    settings = MonitorSettings(keys=("c_mktsegment", "o_orderpriority"))
    customers = read_table(spark, sf_dir, "customer").withColumnRenamed(
        "c_custkey", "o_custkey"
    )
    # Pre-aggregate to limit join skew: each customer has at most one row per day and priority.
    day = F.col("o_orderdate").cast("date").alias("day")
    grouped_orders = read_table(spark, sf_dir, "orders").groupBy(
        "o_custkey", "o_orderpriority", day
    )
    order_counts = grouped_orders.count().join(customers, "o_custkey")
    daily = as_daily_counts(order_counts, "day", settings.keys, F.col("count"))
    return monitor.mtd_analysis(daily, as_of, settings)


def month_to_date_totals(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Sum each series' issues from the 1st through ``as_of``, even between window boundaries."""
    return month_to_date_counts(read_daily(spark, sf_dir), as_of, as_of.day)


def baseline_matrix(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the 18 historical window sums behind each score, for auditing."""
    return monitor.build_baseline_matrix(read_daily(spark, sf_dir), as_of)


def ranked_spikes(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return spikes with their severity, ranked overall and within each product."""
    return triage.rank_spikes(monitor.mtd_analysis(read_daily(spark, sf_dir), as_of))


def top_normal_scores(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each product's top six non-spike scores by issue count, as context for its spikes."""
    top_scores = triage.top_normal(
        monitor.mtd_analysis(read_daily(spark, sf_dir), as_of)
    )
    metric_columns = ("window_days", "current_count", "hist_mean", "z_score")
    return top_scores.select("product", "normal_rank", "issue_type", *metric_columns)


def company_highlights(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the company-wide top 20 spikes by z-score and top 5 non-spike scores by count."""
    return triage.company_highlights(mtd_spike_monitor(spark, sf_dir, as_of)).drop(
        "color", "emoji"
    )


def closed_month_scores(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score the full as-of month after it closes, including the days after the last window."""
    return monitor.score_closed_month(read_daily(spark, sf_dir), as_of)


def line_threshold_spikes(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag spikes using per-product-line thresholds, and include the standard flag."""
    products = read_table(spark, sf_dir, "products")
    thresholds = read_table(spark, sf_dir, "alert_thresholds")
    return monitor.score_with_line_thresholds(
        read_daily(spark, sf_dir), products, thresholds, as_of
    )


def rollup_scores(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score product, product line, issue type and company rollups to detect broad increases."""
    products = read_table(spark, sf_dir, "products")
    return monitor.score_rollups(read_daily(spark, sf_dir), products, as_of)


def spike_attribution(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's contribution to issue type, product line and company spikes."""
    products = read_table(spark, sf_dir, "products")
    return attribution.spike_attribution(read_daily(spark, sf_dir), products, as_of)


def series_rows(
    spark: SparkSession,
    sf_dir: str,
    product: str | None = PRODUCT,
    issue_type: str | None = ISSUE_TYPE,
) -> DataFrame:
    """Return the raw daily rows of one series, to inspect the records behind its score."""
    return filter_series(
        read_daily(spark, sf_dir), product=product, issue_type=issue_type
    )


def spike_drilldown(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare each spiking series' daily running total with its historical mean."""
    return monitor.spike_drilldown(read_daily(spark, sf_dir), as_of)
