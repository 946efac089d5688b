"""Streaming jobs that ingest the feed and monitor its load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.csv_records import (
    summarise_file_statuses,
    parse_records,
    split_records,
)
from spikewatch.sources.folders import join_path
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import overwrite_folder, read_table_or_empty
from spikewatch.streaming.runner import get_batch_folder, run_stream, get_stream_folder


def ingest_lines(
    lines: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Append CSV lines to ``ingest/daily`` or ``ingest/quarantine``; return a per-file summary."""
    records_df = parse_records(lines)
    folder = get_stream_folder(output, "ingest")
    table_paths = join_path(folder, "daily"), join_path(folder, "quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for split_df, path in zip(split_records(batch_df), table_paths):
                overwrite_folder(split_df, get_batch_folder(path, batch_id))

    run_stream(records_df, process_batch, folder, interval)
    schema = f"{records_df.schema.toNullable().toDDL()}, batch_id BIGINT"
    valid_df, quarantine_df = (
        read_table_or_empty(lines.sparkSession, path, schema) for path in table_paths
    )
    return summarise_file_statuses(valid_df.unionByName(quarantine_df))


def watch_load_delays(
    daily: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``load_delays/delays``: late-arrival metrics per load date.

    There is only one row per calendar day, so the aggregates are kept in Spark's state store.
    """
    delays_df = (
        daily.withColumn("load_date", F.expr("date(loaded_at)"))
        .groupBy("load_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(issue_date IS NULL) AS undated_rows"),
            F.expr("count_if(issue_date < load_date) AS late_rows"),
            F.expr(
                "count_if(issue_date < trunc(load_date, 'month')) AS closed_month_rows"
            ),
            F.expr("bigint(max(datediff(load_date, issue_date))) AS max_delay_days"),
        )
    )
    folder = get_stream_folder(output, "load_delays")
    table_path = join_path(folder, "delays")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        overwrite_folder(batch_df.repartition(F.year("load_date")), table_path)

    run_stream(delays_df, process_batch, folder, interval, output_mode="complete")
    return read_table_or_empty(daily.sparkSession, table_path, delays_df.schema.toDDL())
