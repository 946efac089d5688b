"""CSV ingestion and export of daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import MONTH_KEY
from spikewatch.jobs import incremental
from spikewatch.jobs.ingest import ingest_csv
from spikewatch.jobs.monitor import run_csv_monitor
from spikewatch.plans.defaults import AS_OF
from spikewatch.sources.csv_files import (
    read_daily_csv,
    write_csv_lines,
    write_daily_csv,
)
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import read_daily, read_table


def daily_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the daily counts as CSV with a header, then read them back with strict parsing."""
    export_path = new_scratch_path(spark, "export")
    write_daily_csv(read_daily(spark, sf_dir), export_path)
    return read_daily_csv(spark, export_path)


def daily_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw CSV feed and return every stored line with its status and parsed values."""
    ingested = ingest_csv(
        spark, _extract_feed_files(spark, sf_dir), new_scratch_path(spark, "ingest")
    )
    return ingested.daily.drop(MONTH_KEY).unionByName(
        ingested.quarantine, allowMissingColumns=True
    )


def csv_feed_monitor(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the monitor on the raw CSV feed and write the scores as CSV."""
    output_path = new_scratch_path(spark, "csv-monitor")
    return run_csv_monitor(
        spark, _extract_feed_files(spark, sf_dir), output_path, as_of
    )


def restated_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert restated counts into the loaded daily totals, using the latest CSV file per key."""
    output_path = new_scratch_path(spark, "restatement")
    incremental.init_restated_totals(read_daily(spark, sf_dir), output_path)
    incremental.upsert_restatements(
        read_table(spark, sf_dir, "issue_csv_lines"), output_path
    )
    return (
        incremental.restated_totals_table(spark, output_path).read().drop("received_at")
    )


def _extract_feed_files(spark: SparkSession, sf_dir: str) -> str:
    """Write the archived feed lines back out as CSV files and return their directory."""
    landing_path = new_scratch_path(spark, "inbox")
    write_csv_lines(read_table(spark, sf_dir, "issue_csv_lines"), landing_path)
    return landing_path
