"""Score a calendar of monitor runs in one pass and analyze their alerts over time.

Runs in the same month share most of their windows, so each month and window is scored once and the
scores are then joined to the runs that use them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.months import first_day, month_index
from spikewatch.operators import scoring
from spikewatch.operators.rolling import all_periods, rolling_scores
from spikewatch.operators.run_calendar import Schedule
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.schemas import SCORE_COLUMNS


def replay_mtd(
    daily: DataFrame,
    dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the published scores for each ``run_date``, using only rows dated on or before it."""
    return replay_dates(score_periods(daily, dates, settings), dates, settings)


def monitor_runs(
    daily: DataFrame,
    dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each as-of date's scores from current data, including series first seen later."""
    scores_df = Schedule(dates, settings).attach(score_periods(daily, dates, settings))
    return scores_df.select("run_date", *settings.keys, *SCORE_COLUMNS)


def score_periods(
    daily: DataFrame,
    dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the published scores for each month and window active on any of the ``dates``."""
    masked_df = scoring.mask_null_key_counts(daily, settings.keys)
    periods = Schedule(dates, settings).periods
    leading_cols = ["month_no", "first_seen", *settings.keys]
    return scoring.to_published_scores(
        rolling_scores(masked_df, periods, settings), leading_cols
    )


def replay_dates(
    periods: DataFrame,
    dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join :func:`score_periods` output to a subset of its dates, keeping series seen by then."""
    scores_df = (
        Schedule(dates, settings).attach(periods).filter("first_seen <= run_date")
    )
    return scores_df.select("run_date", *settings.keys, *SCORE_COLUMNS)


def spike_history(
    daily: DataFrame,
    dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each flagged series' alert counts, first and last alert dates, and peak z-score."""
    spikes_df = _score_runs(
        scoring.drop_null_keys(daily, settings.keys), dates, settings
    ).filter("is_spike")
    monthly_df = spikes_df.groupBy(*settings.keys, "month_no").agg(
        F.expr("count(DISTINCT run_date) AS runs"),
        F.expr("min(run_date) AS first_run"),
        F.expr("max(run_date) AS last_run"),
        F.expr("max(z_score) AS peak_z"),
    )
    return monthly_df.groupBy(*settings.keys).agg(
        F.expr("sum(runs) AS runs_flagged"),
        F.expr("count(*) AS months_flagged"),
        F.expr("min(first_run) AS first_flagged"),
        F.expr("max(last_run) AS last_flagged"),
        F.expr("max(peak_z) AS peak_z"),
    )


def alert_lead_time(
    daily: DataFrame,
    dates: Collection[date],
    months: range,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first alert and its lead time for each month that spikes over the longest window."""
    schedule = Schedule(dates, settings)
    max_window = max(settings.windows)
    periods = all_periods(months, [max_window]) + [
        period for period in schedule.periods if period[0] in months
    ]
    scores_df = rolling_scores(
        scoring.drop_null_keys(daily, settings.keys), periods, settings
    )
    return (
        schedule.attach(scores_df.filter("is_spike"), "left")
        .groupBy(*settings.keys, first_day("month_no").alias("spike_month"))
        .agg(
            F.expr(f"max(IF(window_days = {max_window}, z_score, NULL)) AS z_score"),
            F.expr("min(run_date) AS first_alert"),
        )
        .filter("z_score IS NOT NULL")
        .withColumn(
            "lead_days", F.expr("bigint(datediff(last_day(spike_month), first_alert))")
        )
    )


def alert_changes(
    daily: DataFrame,
    previous_date: date,
    current_date: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify alerts as ``new``, ``ongoing`` or ``cleared``, using each run's widest window."""
    run_periods = {
        name: (month_index(run_date), settings.widest_window(run_date))
        for name, run_date in (("previous", previous_date), ("current", current_date))
    }
    scores_df = rolling_scores(
        scoring.drop_null_keys(daily, settings.keys), run_periods.values(), settings
    )
    conditions = {
        name: f"month_no = {period[0]} AND window_days = {period[1]}"
        for name, period in run_periods.items()
    }
    change_sql = """CASE WHEN NOT previous_spike THEN 'new'
                     WHEN NOT current_spike THEN 'cleared'
                     ELSE 'ongoing' END"""
    return (
        scoring.pivot_scores(scores_df, settings.keys, conditions)
        .filter("previous_spike OR current_spike")
        .withColumn("alert_change", F.expr(change_sql))
        .drop("previous_spike", "current_spike")
    )


def monthly_spikes(
    daily: DataFrame,
    months: Sequence[int],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the unrounded scores of the months that spike over the longest window."""
    periods = all_periods(months, [max(settings.windows)])
    return rolling_scores(
        scoring.drop_null_keys(daily, settings.keys), periods, settings
    ).filter("is_spike")


def spike_episodes(
    daily: DataFrame, months: range, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group each series' consecutive spike months into episodes (gaps and islands)."""
    series_window = Window.partitionBy(*settings.keys).orderBy("month_no")
    return (
        monthly_spikes(daily, months, settings)
        .withColumn("episode", F.col("month_no") - F.row_number().over(series_window))
        .groupBy(*settings.keys, "episode")
        .agg(
            first_day("min(month_no)").alias("first_month"),
            first_day("max(month_no)").alias("last_month"),
            F.expr("count(*) AS month_count"),
            F.expr("sum(current_count) AS issues"),
            F.expr("max(z_score) AS peak_z"),
        )
        .drop("episode")
    )


def _score_runs(
    daily: DataFrame, dates: Collection[date], settings: MonitorSettings
) -> DataFrame:
    schedule = Schedule(dates, settings)
    return schedule.attach(rolling_scores(daily, schedule.periods, settings))
