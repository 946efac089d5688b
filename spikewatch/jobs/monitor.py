"""Jobs that run the monitor and save its scores for downstream jobs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.keys import all_not_null
from spikewatch.jobs.ingest import ingest_csv
from spikewatch.operators import quality
from spikewatch.operators.monitor import mtd_analysis, mtd_analysis_of_facts
from spikewatch.operators.replay import monitor_runs
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.csv_files import read_scores_csv, write_csv, write_run_scores
from spikewatch.sources.folders import join_path
from spikewatch.sources.tables import write_table


def scores_root(output_dir: str) -> str:
    """Return the directory that holds the scores of all runs."""
    return join_path(output_dir, "scores")


def scores_folder(output_dir: str, as_of: date) -> str:
    """Return the directory of a run's score CSV. The date in the path keeps runs separate."""
    return join_path(scores_root(output_dir), as_of.isoformat())


def run_monitor(
    daily: DataFrame,
    output_dir: str,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    known_series: DataFrame | None = None,
) -> DataFrame:
    """Score the daily counts and overwrite ``output_dir/scores/<date>``, as CSV with a header.

    If ``known_series`` lists every series, only the scored month and its history are read.
    """
    scores_dir = scores_folder(output_dir, as_of)
    write_csv(mtd_analysis(daily, as_of, settings, known_series), scores_dir)
    return read_scores_csv(daily.sparkSession, scores_dir, settings.keys)


def run_monitors(
    daily: DataFrame,
    output_dir: str,
    run_dates: Collection[date],
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> None:
    """Save the scores of :func:`run_monitor` for several run dates, with one scan and one write."""
    write_run_scores(
        monitor_runs(daily, run_dates, settings), scores_root(output_dir), run_dates
    )


def run_monitor_on_facts(
    monthly: DataFrame,
    daily: DataFrame,
    output_dir: str,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> None:
    """Compute and save scores from the monthly facts, falling back to ``daily`` if a window is missing."""
    write_csv(
        mtd_analysis_of_facts(monthly, as_of, settings, daily),
        scores_folder(output_dir, as_of),
    )


def run_csv_monitor(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest a directory of raw CSV files, quarantine malformed lines and score the valid ones."""
    return run_monitor(
        ingest_csv(spark, csv_dir, output_dir).daily, output_dir, as_of, settings
    )


def run_checked_monitor(
    daily: DataFrame,
    accepted_values: Mapping[str, DataFrame],
    output_dir: str,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score only the rows that pass the staging checks.

    A row passes if its date, keys and count are non-null and each key column in
    ``accepted_values`` holds an accepted value. Failing rows are quarantined in
    ``output_dir/failing_rows``. The scores overwrite ``output_dir/checked_scores`` and include a
    ``rows_quarantined`` count for each series.
    """
    keys = list(settings.keys)
    checks = quality.TableChecks(["issue_date", *keys, "issue_count"], accepted_values)
    has_required_values = all_not_null(checks.not_null)
    quarantine = write_table(
        quality.failing_rows(daily, checks), join_path(output_dir, "failing_rows")
    )
    quarantine_stats = quarantine.groupBy(*keys).agg(
        F.expr("count(*) AS rows_quarantined"),
        F.bool_or(has_required_values).alias("is_unlisted"),
    )

    # A row without nulls can only fail the accepted-values check, which fails its whole series.
    # Dropping those series after aggregation avoids a second row-level lookup.
    checked_scores = (
        mtd_analysis(daily.filter(has_required_values), as_of, settings)
        .join(quarantine_stats, keys, "left")
        .filter("is_unlisted IS NOT TRUE")
        .drop("is_unlisted")
        .fillna({"rows_quarantined": 0})
    )
    return write_table(checked_scores, join_path(output_dir, "checked_scores"))
