"""Run each streaming job over all files currently available in its source table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.plans.defaults import AS_OF
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import read_daily, read_table, get_table_path
from spikewatch.streaming import alerts, feed, scores, totals
from spikewatch.streaming.runner import read_stream


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming CSV lines to a daily table or quarantine, with a load summary per file."""
    lines = read_stream(
        spark, get_table_path(sf_dir, "issue_csv_lines"), "issue_csv_lines"
    )
    return feed.ingest_lines(lines, new_scratch_path(spark, "stream-ingest"))


def stream_load_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late-arriving rows and rows for already closed months, per load date."""
    return feed.watch_load_delays(
        _read_daily_stream(spark, sf_dir), new_scratch_path(spark, "stream-delays")
    )


def stream_monthly_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the monthly facts, including all late-arriving rows."""
    facts = totals.maintain_monthly_facts(
        _read_daily_stream(spark, sf_dir), new_scratch_path(spark, "stream-facts")
    )
    return facts.drop("source_rows", "last_loaded_at")


def stream_distinct_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain one total per date and series, deduplicating redelivered rows."""
    return totals.maintain_distinct_totals(
        _read_daily_stream(spark, sf_dir), new_scratch_path(spark, "stream-days")
    )


def stream_weekly_rate_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each series' weekly issue count and compare it with the planned base rate."""
    rates = read_table(spark, sf_dir, "base_rates")
    output_path = new_scratch_path(spark, "stream-weeks")
    return totals.maintain_weekly_rates(
        _read_daily_stream(spark, sf_dir), rates, output_path
    )


def stream_spike_scores(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update the as-of month's scores and severities."""
    return scores.maintain_scores(
        _read_daily_stream(spark, sf_dir),
        new_scratch_path(spark, "stream-scores"),
        as_of,
    )


def stream_first_alerts(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Alert once, on the first load in which a running count reaches the spike threshold.

    This avoids waiting for the next batch run.
    """
    daily_stream = _read_daily_stream(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream-alerts")
    return alerts.raise_first_alerts(
        daily_stream, read_daily(spark, sf_dir), output_path, as_of
    )


def _read_daily_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_stream(spark, get_table_path(sf_dir, "daily_issues"), "daily_issues")
