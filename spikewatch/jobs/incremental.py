"""Incremental jobs that update stored tables one load at a time, without a full rebuild."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.keys import all_not_null
from spikewatch.functions.months import in_period, month_partition
from spikewatch.jobs.ingest import ingest_batch
from spikewatch.operators.bloom import BloomFilter
from spikewatch.operators.day_ranges import DAY_KEYS, partition_by_day_range
from spikewatch.operators.joins import lookup_join
from spikewatch.operators.warehouse import combine_facts, monthly_facts, stage_daily
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources import schemas
from spikewatch.sources.folders import join_path
from spikewatch.sources.logged_table import LoggedTable
from spikewatch.sources.merge_table import MergeTable
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import overwrite_folder, read_table_or_empty

_DAILY_KEYS = ["issue_date", *SERIES_KEYS]
_FILE_KEYS = ["file_name", "received_at"]
_APPLIED_FILES_SCHEMA = (
    "file_name STRING, received_at TIMESTAMP_NTZ, row_count BIGINT, load BIGINT"
)
_RESTATED_TOTALS_SCHEMA = (
    "issue_date DATE, product STRING, issue_type STRING, issue_count BIGINT, previous_count BIGINT,"
    " file_name STRING, outcome STRING, received_at TIMESTAMP_NTZ"
)


def facts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return ``output_dir/merged_facts``: monthly facts with ``source_rows`` and ``last_loaded_at``."""

    def merge_aggregates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        lineage_exprs = (
            "sum(source_rows) AS source_rows",
            "max(last_loaded_at) AS last_loaded_at",
        )
        return combine_facts(
            stored.unionByName(incoming), extra=list(map(F.expr, lineage_exprs))
        )

    return MergeTable(
        spark,
        join_path(output_dir, "merged_facts"),
        f"{schemas.MONTHLY_FACTS_SCHEMA}, source_rows BIGINT, last_loaded_at TIMESTAMP_NTZ",
        "period",
        F.expr("int(coalesce(issue_year * 100 + issue_month, 0))"),
        merge_aggregates,
    )


def merge_facts(daily: DataFrame, load_id: str, output_dir: str) -> None:
    """Merge a load of daily rows into :func:`facts_table`. Idempotent for a given ``load_id``."""
    lineage_exprs = ("count(*) AS source_rows", "max(loaded_at) AS last_loaded_at")
    staged = stage_daily(daily, (*SERIES_KEYS, "loaded_at"))
    facts = monthly_facts(staged, extra=list(map(F.expr, lineage_exprs)))
    facts_table(daily.sparkSession, output_dir).merge(load_id, facts)


def restated_totals_table(spark: SparkSession, output_dir: str) -> LoggedTable:
    """``output/restated_totals``: each series' daily totals, and the files that restated them."""
    path = join_path(output_dir, "restated_totals")
    partition_expr = month_partition("issue_date")
    return LoggedTable(
        MergeTable(
            spark,
            path,
            _RESTATED_TOTALS_SCHEMA,
            "period",
            partition_expr,
            _merge_latest_totals,
        )
    )


def init_restated_totals(daily: DataFrame, output_dir: str) -> None:
    """Seed :func:`restated_totals_table` with the daily totals, unless it is already initialized."""
    table = restated_totals_table(daily.sparkSession, output_dir)
    row_count = 0 if table.has_load("opening") else None
    partitioned = partition_by_day_range(
        daily.select(*schemas.DAILY_COLUMNS), row_count
    )
    # Spark pushes this filter below the shuffle. Filtering earlier would make the row count read
    # every filtered column.
    non_null_rows = partitioned.filter(all_not_null(schemas.DAILY_COLUMNS))
    totals = non_null_rows.groupBy(*DAY_KEYS).agg(
        F.expr("sum(issue_count) AS issue_count")
    )
    initial_totals = totals.sortWithinPartitions(*DAY_KEYS).selectExpr(
        *_DAILY_KEYS,
        "issue_count",
        "issue_count AS previous_count",
        "string(NULL) AS file_name",
        "'kept' AS outcome",
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
    )
    table.merge("opening", initial_totals, clustered=True)


def upsert_restatements(lines: DataFrame, output_dir: str) -> None:
    """Upsert daily totals from CSV files. The latest file wins, regardless of processing order.

    ``lines`` must contain complete files, with the columns ``file_name``, ``received_at`` and
    ``csv_line``; the first two identify a file. Files that were already applied are skipped, so
    the call is idempotent. The remaining files form the next numbered load, whose lines are stored
    under ``output_dir/restatements``, with malformed lines quarantined. An interrupted load is
    overwritten by the next call.
    """
    spark = lines.sparkSession
    ledger_path = join_path(output_dir, "restated_files")
    table = restated_totals_table(spark, output_dir)
    load_number = next(
        number for number in count() if not table.has_load(f"restatement-{number}")
    )
    applied_files = read_table_or_empty(
        spark, ledger_path, _APPLIED_FILES_SCHEMA
    ).filter(f"load < {load_number}")
    incoming_files = lines.groupBy(*_FILE_KEYS).agg(F.expr("count(*) AS row_count"))
    with cached(
        incoming_files.join(applied_files, _FILE_KEYS, "left_anti")
    ) as pending_files:
        if pending_files.isEmpty():
            return
        new_files = overwrite_folder(
            pending_files, join_path(ledger_path, f"load={load_number}")
        )
    new_lines = lookup_join(
        lines, new_files.select(*_FILE_KEYS), _FILE_KEYS, "inner", key_counts=new_files
    )
    records = ingest_batch(
        new_lines, join_path(output_dir, "restatements", f"load={load_number}")
    ).daily
    totals = (
        records.filter(all_not_null(schemas.DAILY_COLUMNS))
        .groupBy(*_DAILY_KEYS, *_FILE_KEYS)
        .agg(F.expr("sum(issue_count) AS issue_count"))
    )
    table.merge(f"restatement-{load_number}", _get_latest_totals(totals))


def _get_latest_totals(restatements: DataFrame) -> DataFrame:
    """Return the latest file's total per day and series, as an insert with no previous count."""
    return (
        restatements.groupBy(*_DAILY_KEYS)
        .agg(F.expr("max(struct(received_at, file_name, issue_count)) AS newest"))
        .selectExpr(
            *_DAILY_KEYS,
            "newest.*",
            "bigint(NULL) AS previous_count",
            "'inserted' AS outcome",
        )
    )


def _merge_latest_totals(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge incoming totals into the stored ones, keeping the latest per day and series.

    A total with no source file has a null ``received_at``, which sorts before any file.

    Only rows whose series and month may have been restated are shuffled. A Bloom filter selects
    them, and is only probed from the first restated month to the last. All other rows pass
    through unchanged.
    """
    month = F.trunc("issue_date", "month").alias("month")
    with cached(loads.select(*SERIES_KEYS, month).distinct()) as restated_keys:
        key_stats = restated_keys.selectExpr(
            "count(*)", "min(month)", "last_day(max(month))"
        )
        row_count, start_date, end_date = key_stats.first()
        bloom_filter = BloomFilter(
            restated_keys, restated_keys.columns, row_count=row_count
        )
    in_date_range = (
        in_period("issue_date", start_date, end_date) if start_date else F.lit(False)
    )
    splits = bloom_filter.split(stored.select("*", month), in_date_range)
    candidates, unaffected = (df.drop("month") for df in splits)
    latest_expr = """greatest(struct(stored.received_at, stored.file_name, stored.issue_count),
                         struct(load.received_at, load.file_name, load.issue_count))"""
    outcome_expr = """CASE WHEN previous_count IS NULL THEN 'inserted'
                      WHEN newest.issue_count != previous_count THEN 'updated'
                      ELSE 'kept' END"""
    return (
        candidates.alias("stored")
        .join(_get_latest_totals(loads).alias("load"), _DAILY_KEYS, "full")
        .selectExpr(*_DAILY_KEYS, f"{latest_expr} AS newest", "stored.previous_count")
        .selectExpr(
            *_DAILY_KEYS, "newest.*", "previous_count", f"{outcome_expr} AS outcome"
        )
        .unionByName(unaffected)
    )
