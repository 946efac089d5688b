"""Query plans for the warehouse layers."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs import incremental, warehouse
from spikewatch.operators import warehouse as layers
from spikewatch.operators.csv_records import (
    REJECTED_LINE_MESSAGE,
    parse_records,
    require_valid_records,
)
from spikewatch.operators.monitor import mtd_analysis_of_facts
from spikewatch.plans.defaults import AS_OF
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.scratch import materialize, new_scratch_path
from spikewatch.sources.tables import read_accepted_values, read_daily, read_table

logger = logging.getLogger(__name__)


def staged_daily_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging view: all daily rows, typed, with year, month and day columns."""
    return warehouse.publish_staging(read_daily(spark, sf_dir))


def monthly_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the table of monthly totals and cumulative 7, 14, 21 and 28-day sums per series."""
    staging_df = staged_daily_issues(spark, sf_dir)
    return warehouse.rebuild_monthly_facts(staging_df, new_scratch_path(spark, "facts"))


def monthly_facts_merge(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the monthly facts as of two weeks earlier, then merge each later weekly load."""
    daily_df = read_daily(spark, sf_dir)
    output_path = new_scratch_path(spark, "facts-merge")
    start_dates = [as_of - timedelta(weeks=weeks) for weeks in (2, 1, 0)]
    for start, end in pairwise([None, *start_dates, None]):
        batch_df = (
            daily_df.filter(f"loaded_at >= TIMESTAMP_NTZ '{start}'")
            if start
            else daily_df
        )
        batch_df = (
            batch_df.filter(f"loaded_at < TIMESTAMP_NTZ '{end}'") if end else batch_df
        )
        incremental.merge_facts(
            batch_df, f"from-{start}" if start else "opening", output_path
        )
    return incremental.facts_table(spark, output_path).read()


def series_history_stats(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each series' mean, stddev, min and max monthly total, excluding the current month."""
    monthly_df = layers.monthly_facts(layers.stage_daily(read_daily(spark, sf_dir)))
    return layers.history_stats(monthly_df, as_of)


def warehouse_build(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rebuild all layers and return the insights. The current month has a row per scored window."""
    return _build_layers(spark, sf_dir, as_of).insights


def warehouse_checks(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild all layers and return failure counts for the eleven data quality checks."""
    accepted_values = read_accepted_values(spark, sf_dir)
    return warehouse.check_warehouse(
        _build_layers(spark, sf_dir, as_of), accepted_values
    )


def dashboard_insights(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one numbered insight row per month and series, safe to aggregate and paginate.

    Only the widest window's score is included, and statistics use the monitor's 18-month history.
    """
    monthly_df = monthly_facts(spark, sf_dir)
    widest_window_settings = MonitorSettings(
        windows=(DEFAULT_SETTINGS.widest_window(as_of),)
    )
    scores_df = mtd_analysis_of_facts(
        monthly_df, as_of, widest_window_settings, read_daily(spark, sf_dir)
    )
    insights_df = layers.insights(
        monthly_df, scores_df, as_of, history_months=DEFAULT_SETTINGS.history_months
    )
    return layers.order_insights(insights_df)


def warehouse_recovery(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild a warehouse on three Mondays and report the per-product totals served after each run.

    Each rebuild reads the rows loaded by its run date. The second also ingests the full raw CSV
    feed and fails if any line is malformed, leaving the first run's tables in place until the third.
    """
    warehouse_path = new_scratch_path(spark, "warehouse")
    summary_dfs = []
    feed_df = require_valid_records(
        parse_records(read_table(spark, sf_dir, "issue_csv_lines"))
    )
    for weeks_back in (2, 1, 0):
        day = as_of - timedelta(weeks=weeks_back)
        loaded_df = _filter_loaded_by(read_daily(spark, sf_dir), day)
        daily_df = (
            loaded_df.select(feed_df.columns).union(feed_df)
            if weeks_back == 1
            else loaded_df
        )
        status = _try_rebuild(daily_df, warehouse_path, day)
        totals_df = layers.product_totals(
            warehouse.stored_monthly_facts(spark, warehouse_path),
            warehouse.stored_insights(spark, warehouse_path),
        )
        summary_df = totals_df.selectExpr(
            f"DATE '{day}' AS run_date",
            "product",
            f"'{status}' AS status",
            f"DATE '{warehouse.served_as_of(spark, warehouse_path)}' AS served_as_of",
            "* EXCEPT (product)",
        )
        summary_dfs.append(materialize(summary_df, "served"))
    return reduce(DataFrame.union, summary_dfs)


def rebuild_changes(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rebuild the facts twice, a week apart, and return the months that changed for each series.

    Each rebuild reads the rows loaded by its run date, so late-arriving rows appear as restatements
    of earlier months.
    """
    facts_path = new_scratch_path(spark, "facts")
    for day in (as_of - timedelta(weeks=1), as_of):
        staging_df = layers.stage_daily(
            _filter_loaded_by(read_daily(spark, sf_dir), day)
        )
        warehouse.rebuild_monthly_facts(staging_df, facts_path)
    return warehouse.diff_last_rebuild(spark, facts_path)


def _filter_loaded_by(daily: DataFrame, day: date) -> DataFrame:
    return daily.filter(f"loaded_at < TIMESTAMP_NTZ '{day + timedelta(1)}'")


def _try_rebuild(daily: DataFrame, warehouse_path: str, day: date) -> str:
    """Rebuild and return the status. Errors not caused by a rejected CSV line are re-raised."""
    try:
        warehouse.build_warehouse(daily, None, warehouse_path, day)
    except warehouse.RebuildError as exc:
        if REJECTED_LINE_MESSAGE not in str(exc):
            raise
        logger.error("%s: %s", day, exc)
        return "failed"
    return "built"


def _build_layers(spark: SparkSession, sf_dir: str, as_of: date) -> warehouse.Warehouse:
    """Build all layers. No saved scores exist yet, so the build computes them from the facts."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    return warehouse.build_warehouse(
        read_daily(spark, sf_dir), None, warehouse_path, as_of
    )
