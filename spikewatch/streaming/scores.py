"""Streaming job that incrementally updates the month's scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import trailing_months
from spikewatch.operators import scoring
from spikewatch.operators.triage import with_severity
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources import folders, schemas
from spikewatch.sources.scratch import cached
from spikewatch.streaming.runner import load_id, run_stream, get_stream_folder
from spikewatch.streaming.state import (
    get_latest_records,
    filter_by_series,
    create_series_table,
)


def maintain_scores(
    daily: DataFrame,
    output: str,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``scores/<date>/live_scores``: the monitor's scores with their ``severity``.

    Each micro-batch is merged into the stored monthly window sums, and only the affected series
    are rescored and upserted. A late row for an earlier month therefore shifts the baseline and
    can clear a spike flag.
    """
    spark = daily.sparkSession
    windows = settings.active_windows(as_of)
    months = trailing_months(as_of, settings.history_months + 1)
    folder = get_stream_folder(output, "scores", as_of.isoformat())
    sum_columns_ddl = ", ".join(
        f"{scoring.sum_column(days)} BIGINT" for days in windows
    )
    sums_table = create_series_table(
        spark,
        folders.join_path(folder, "window_sums"),
        f"product STRING, issue_type STRING, month_no INT, first_seen DATE, {sum_columns_ddl}",
        lambda df: scoring.roll_up_sums(df, SERIES_KEYS, windows),
    )
    scores_table = create_series_table(
        spark,
        folders.join_path(folder, "live_scores"),
        f"{schemas.SCORES_SCHEMA}, severity STRING, batch_id BIGINT",
        lambda df: get_latest_records(df, [*SERIES_KEYS, "window_days"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            scoring.window_sums(batch_df, SERIES_KEYS, months, windows)
        ) as batch_sums_df:
            sums_table.merge(load_id(batch_id), batch_sums_df)
            affected_sums_df = (
                batch_sums_df
                if batch_id == 0
                else sums_table.read(filter_by_series(batch_sums_df))
            )
            rescored_df = scoring.score_sums(
                affected_sums_df, months[-1], windows, settings
            )
            updates_df = with_severity(
                scoring.to_published_scores(rescored_df, SERIES_KEYS)
            ).drop("color", "emoji")
            scores_table.merge(
                load_id(batch_id),
                updates_df.withColumn("batch_id", F.expr(f"{batch_id}L")),
            )

    counts_df = scoring.mask_null_key_counts(daily, SERIES_KEYS).select(
        *schemas.DAILY_COLUMNS
    )
    run_stream(counts_df, process_batch, folder, interval)
    return scores_table.read().drop("batch_id")
