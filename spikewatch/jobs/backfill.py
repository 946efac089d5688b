"""Backfill the score history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.months import month_index
from spikewatch.operators.replay import score_periods, replay_dates
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources import folders, schemas
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import (
    create_empty_df,
    overwrite_folder,
    read_table_or_empty,
    replace_partitions,
)

DATES_PER_COMMIT = 26


def backfill_scores(
    daily: DataFrame,
    dates: Collection[date],
    output: str,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    resume: bool = False,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> DataFrame:
    """Write each date's scores to ``output/score_history`` and return the full table.

    Each date is one partition, which is moved into place only once complete. Rerunning a date
    overwrites only that partition, and ``resume`` skips dates that already have one. On storage
    without atomic folder renames, rerun without ``resume``.

    The daily rows are scanned once. Dates are then committed in batches, so an interrupted backfill
    keeps its completed batches.
    """
    spark = daily.sparkSession
    path = folders.join_path(output, "score_history")
    existing_partitions = set(folders.list_entry_names(spark, path))
    existing_dates = {
        day for day in dates if _partition_name(day) in existing_partitions
    }
    pending_dates = set(dates) - existing_dates if resume else set(dates)
    if pending_dates:
        with cached(score_periods(daily, pending_dates, settings)) as periods_df:
            for batch_dates in batched(sorted(pending_dates), dates_per_commit):
                month_filter = F.col("month_no").between(
                    month_index(batch_dates[0]), month_index(batch_dates[-1])
                )
                scores_df = replay_dates(
                    periods_df.filter(month_filter), batch_dates, settings
                )
                replace_partitions(
                    scores_df.hint("rebalance", "run_date"), path, "run_date"
                )
        _clear_stale_partitions(daily, pending_dates & existing_dates, path)
    return score_history(spark, output)


def score_history(spark: SparkSession, output: str) -> DataFrame:
    """Read all stored scores, with ``run_date`` as the first column."""
    path = folders.join_path(output, "score_history")
    history_df = read_table_or_empty(
        spark, path, f"{schemas.SCORES_SCHEMA}, run_date DATE"
    )
    return history_df.selectExpr("run_date", "* EXCEPT (run_date)")


def _clear_stale_partitions(
    daily: DataFrame, rerun_dates: Collection[date], path: str
) -> None:
    """Clear partitions for rerun dates that now precede all data, as no new rows overwrote them."""
    if not rerun_dates:
        return
    earliest_date = daily.selectExpr("min(issue_date)").first()[0] or date.max
    for day in rerun_dates:
        if day < earliest_date:
            empty_df = create_empty_df(daily.sparkSession, schemas.SCORES_SCHEMA)
            overwrite_folder(empty_df, folders.join_path(path, _partition_name(day)))


def _partition_name(day: date) -> str:
    return f"run_date={day}"
