"""The calendar of monitor runs, with each run's active windows and comparison periods."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.months import month_index
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.tables import create_literal_df


class Schedule:
    """A set of run ``dates``, and the ``periods`` (month and window) that they score."""

    def __init__(self, dates: Collection[date], settings: MonitorSettings) -> None:
        self.dates = sorted(set(dates))
        self._runs = [
            (run_date, days)
            for run_date in self.dates
            for days in settings.active_windows(run_date)
        ]
        self.periods = {(month_index(run_date), days) for run_date, days in self._runs}

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the schedule as ``run_date``, ``month_no`` and ``window_days``.

        There are only a few rows per day, so the result is marked for broadcast.
        """
        rows = [
            (run_date, month_index(run_date), days) for run_date, days in self._runs
        ]
        schema = "run_date DATE, month_no INT, window_days BIGINT"
        return F.broadcast(create_literal_df(spark, rows, schema))

    def attach(self, scores_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each score to every ``run_date`` on which its month and window are active."""
        return scores_df.join(
            self.table(scores_df.sparkSession), ["month_no", "window_days"], how
        )


def collect_run_dates(runs_df: DataFrame) -> list[date]:
    """Return the sorted distinct run dates. With at most one per day, they are safe to collect."""
    dates_df = runs_df.select("run_date").filter("run_date IS NOT NULL").distinct()
    return sorted(row.run_date for row in dates_df.collect())


def active_windows(
    runs_df: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per distinct ``run_date`` and each ``window_days`` active on that date."""
    windows_sql = ", ".join(f"{days}L" for days in settings.windows)
    complete_windows = F.expr(
        f"filter(array({windows_sql}), days -> days <= day(run_date))"
    )
    active_windows_sql = "IF(size(complete) > 0, complete, array(day(run_date)))"
    dates_df = runs_df.select("run_date").filter("run_date IS NOT NULL").distinct()
    return dates_df.withColumn("complete", complete_windows).selectExpr(
        "run_date", f"explode({active_windows_sql}) AS window_days"
    )


def comparison_periods(
    runs_df: DataFrame, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the historical periods each active window is compared with, e.g. ``March 2024 1–7``."""
    return (
        active_windows(runs_df, settings)
        .selectExpr(
            "*", f"explode(sequence(1, {settings.history_months})) AS months_back"
        )
        .selectExpr("*", "add_months(run_date, -months_back) AS earlier")
        .selectExpr(
            "run_date",
            "window_days",
            "bigint(months_back) AS months_back",
            "bigint(year(earlier)) AS hist_year",
            "bigint(month(earlier)) AS hist_month",
            "concat(date_format(earlier, 'MMMM yyyy'), ' 1–', window_days) AS period_label",
        )
    )
