"""Queries that replay the monitor over past runs and months."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import trailing_months
from spikewatch.jobs.backfill import backfill_scores
from spikewatch.operators import late_rows, replay, run_calendar, triage
from spikewatch.plans.defaults import AS_OF, REVIEW_MONTHS
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import read_daily, read_table


def comparison_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the active windows of every run date, each with its 18 baseline periods."""
    return run_calendar.comparison_periods(read_table(spark, sf_dir, "monitor_runs"))


def mtd_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the monitor's month-to-date scores for every date in the run calendar."""
    output_path = new_scratch_path(spark, "backfill")
    return backfill_scores(
        read_daily(spark, sf_dir), _read_run_dates(spark, sf_dir), output_path
    )


def alert_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spike count, status banner and email subject per product and run date."""
    scores = replay.replay_mtd(
        read_daily(spark, sf_dir), _read_run_dates(spark, sf_dir)
    )
    return triage.alert_status(scores)


def spike_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each flagged series' spikes across all runs."""
    return replay.spike_history(
        read_daily(spark, sf_dir), _read_run_dates(spark, sf_dir)
    )


def spike_episodes(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Group the past year's consecutive spike months, to tell sustained issues from one-offs."""
    return replay.spike_episodes(
        read_daily(spark, sf_dir), trailing_months(as_of, REVIEW_MONTHS)
    )


def alert_lead_time(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the days from first alert to month end for each of the past year's spikes."""
    months = trailing_months(as_of, REVIEW_MONTHS)
    return replay.alert_lead_time(
        read_daily(spark, sf_dir), _read_run_dates(spark, sf_dir), months
    )


def alert_changes(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Classify alerts as new, ongoing or cleared relative to the run a week earlier."""
    return replay.alert_changes(
        read_daily(spark, sf_dir), as_of - timedelta(weeks=1), as_of
    )


def late_row_flag_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the alerts that past runs missed or wrongly raised because of late-arriving data."""
    return late_rows.late_row_flag_changes(
        read_daily(spark, sf_dir), _read_run_dates(spark, sf_dir)
    )


def _read_run_dates(spark: SparkSession, sf_dir: str) -> list[date]:
    return run_calendar.collect_run_dates(read_table(spark, sf_dir, "monitor_runs"))
