"""Auditing past runs for alerts that late-arriving rows would have changed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import in_months, month_no
from spikewatch.operators import scoring
from spikewatch.operators.rolling import required_months_and_windows
from spikewatch.operators.run_calendar import Schedule
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings


def late_row_flag_changes(
    daily: DataFrame,
    run_dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return scores whose spike flag differs between the data available at run time and now.

    The full history isn't rescored for each run. A flag can change only where rows had not yet been
    loaded, so only those series, runs and windows are scored, with and without the late rows.
    """
    keys = list(settings.keys)
    schedule = Schedule(run_dates, settings)
    months, windows = required_months_and_windows(
        schedule.periods, settings.history_months
    )
    in_scope = scoring.drop_null_keys(daily, keys).filter(
        in_months("issue_date", months)
    )
    sums = scoring.window_sums(in_scope, keys, months, windows)

    score_keys = ["run_date", *keys, "window_days"]
    when_clauses = " ".join(
        f"WHEN {days} THEN {scoring.sum_column(days)}" for days in windows
    )
    counts = sums.join(_pending_counts(in_scope, schedule, settings), keys).withColumns(
        {
            "months_back": F.expr("run_month - month_no"),
            "final": F.expr(f"CASE window_days {when_clauses} END"),
        }
    )
    scenarios = counts.withColumn(
        "known", F.expr("final - coalesce(missing[month_no], 0)")
    )
    return (
        scoring.score_scenarios(scenarios, score_keys, ["known", "final"], settings)
        .filter("known_spike != final_spike")
        .withColumn("flag_change", F.expr("IF(final_spike, 'missed', 'withdrawn')"))
        .drop("known_spike", "final_spike")
    )


def _pending_counts(
    daily: DataFrame, schedule: Schedule, settings: MonitorSettings
) -> DataFrame:
    """Return the ``missing`` count by month for each series, run and window with late rows."""
    date_literals = ", ".join(f"DATE '{day}'" for day in schedule.dates)
    runs_before_load = f"""filter(CAST(array({date_literals}) AS ARRAY<DATE>),
                          run -> run >= issue_date AND run < load_date)"""
    runs = schedule.table(daily.sparkSession).withColumnRenamed("month_no", "run_month")
    group_keys = [*settings.keys, *runs.columns]
    return (
        daily.withColumn("load_date", F.expr("date(loaded_at)"))
        .filter("load_date > issue_date AND issue_count != 0")
        .withColumn("month_no", month_no("issue_date"))
        .withColumn("run_date", F.expr(f"explode({runs_before_load})"))
        .join(runs, "run_date")
        .filter("day(issue_date) <= window_days")
        .filter(f"run_month - month_no <= {settings.history_months}")
        .groupBy(*group_keys, "month_no")
        .agg(F.expr("sum(issue_count) AS late_count"))
        .repartition(*settings.keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("map_from_entries(collect_list((month_no, late_count))) AS missing")
        )
    )
