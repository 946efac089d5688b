"""Streaming jobs that maintain monthly, weekly and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.keys import all_not_null
from spikewatch.functions.months import month_partition
from spikewatch.jobs.incremental import facts_table, merge_facts
from spikewatch.operators.day_ranges import DAY_KEYS, partition_by_day_range
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources.folders import join_path
from spikewatch.sources.logged_table import LoggedTable
from spikewatch.sources.merge_table import MergeTable
from spikewatch.sources.schemas import DAILY_COLUMNS, TABLE_SCHEMAS
from spikewatch.sources.tables import overwrite_folder, read_table_or_empty
from spikewatch.streaming.runner import (
    get_batch_folder,
    load_id,
    run_stream,
    get_stream_folder,
)

_DAILY_KEYS = ("issue_date", *SERIES_KEYS)
_DEDUP_KEYS = (*DAILY_COLUMNS, "loaded_at")
_DELIVERIES_SCHEMA = (
    f"{TABLE_SCHEMAS['daily_issues']}, batch_id BIGINT, first_load DATE, last_load DATE"
)
_DAILY_TOTALS_SCHEMA = (
    "issue_date DATE, product STRING, issue_type STRING, deliveries BIGINT, total_issues BIGINT,"
    " last_loaded_at TIMESTAMP_NTZ"
)
_WEEKLY_RATES_SCHEMA = (
    "product STRING, issue_type STRING, week_start DATE, actual_issues BIGINT,"
    " expected_issues DOUBLE, actual_ratio DOUBLE"
)


def maintain_monthly_facts(
    daily: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``monthly/merged_facts``, rewriting only the months affected by each micro-batch."""
    folder = get_stream_folder(output, "monthly")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_facts(batch_df, load_id(batch_id), folder)

    run_stream(daily, process_batch, folder, interval)
    return facts_table(daily.sparkSession, folder).read()


def maintain_weekly_rates(
    daily: DataFrame, rates: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``weekly/rates``: actual and expected issues per week for each series in ``rates``.

    Each micro-batch is pre-aggregated by week, so a hot series doesn't skew the join with the rates.
    """
    folder = get_stream_folder(output, "weekly")
    table = MergeTable(
        daily.sparkSession,
        join_path(folder, "rates"),
        _WEEKLY_RATES_SCHEMA,
        "period",
        month_partition("week_start"),
        _merge_weekly_rates,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = (
            batch_df.groupBy(
                *SERIES_KEYS, F.expr("trunc(issue_date, 'week') AS week_start")
            )
            .agg(F.expr("coalesce(sum(issue_count), 0) AS actual_issues"))
            .join(
                rates.selectExpr(*SERIES_KEYS, "7 * base_rate AS expected_issues"),
                list(SERIES_KEYS),
            )
        )
        table.merge(load_id(batch_id), _with_actual_ratio(weekly_df))

    valid_df = daily.filter(all_not_null(_DAILY_KEYS)).select(*DAILY_COLUMNS)
    run_stream(valid_df, process_batch, folder, interval)
    return table.read()


def maintain_distinct_totals(
    daily: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``daily/totals``, deduplicating rows that were delivered more than once.

    Every distinct row is stored in ``daily/deliveries``. A duplicate has the same ``loaded_at`` as
    its original, so a micro-batch is compared only with earlier batches whose load dates overlap
    its own. Only the totals of its new rows are written to the table's log.
    """
    folder = get_stream_folder(output, "daily")
    deliveries_path = join_path(folder, "deliveries")
    base_table = MergeTable(
        daily.sparkSession,
        join_path(folder, "totals"),
        _DAILY_TOTALS_SCHEMA,
        "period",
        month_partition("issue_date"),
        lambda stored, load: _merge_daily_totals(stored.unionByName(load)),
    )
    table = LoggedTable(base_table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats_exprs = "date(min(loaded_at))", "date(max(loaded_at))", "count(*)"
        min_date, max_date, row_count = batch_df.selectExpr(*stats_exprs).first()
        if min_date is None:
            total_exprs = (
                "1L AS deliveries",
                "issue_count AS total_issues",
                "loaded_at AS last_loaded_at",
            )
            table.merge(
                load_id(batch_id),
                _merge_daily_totals(batch_df.selectExpr(*_DAILY_KEYS, *total_exprs)),
            )
            return
        seen_df = read_table_or_empty(
            batch_df.sparkSession, deliveries_path, _DELIVERIES_SCHEMA
        ).filter(
            f"batch_id < {batch_id} AND first_load <= DATE '{max_date}' AND last_load >= DATE '{min_date}'"
        )
        partition_path = join_path(
            get_batch_folder(deliveries_path, batch_id),
            f"first_load={min_date}",
            f"last_load={max_date}",
        )
        deduplicated_df = overwrite_folder(
            _deduplicate_deliveries(batch_df, seen_df, row_count + seen_df.count()),
            partition_path,
        )
        totals_df = deduplicated_df.filter("deliveries IS NOT NULL").selectExpr(
            *_DAILY_KEYS, "deliveries", "total_issues", "loaded_at AS last_loaded_at"
        )
        table.merge(load_id(batch_id), totals_df, clustered=True)

    valid_df = daily.filter(all_not_null(_DAILY_KEYS)).select(*_DEDUP_KEYS)
    run_stream(valid_df, process_batch, folder, interval)
    return table.read()


def _deduplicate_deliveries(
    batch_df: DataFrame, seen_df: DataFrame, row_count: int
) -> DataFrame:
    """Return a batch's distinct, unseen rows with their totals, using one shuffle of ``row_count`` rows.

    The last row of each series and day holds the row count (``deliveries``) and ``total_issues``.
    """
    combined_df = batch_df.selectExpr(*_DEDUP_KEYS, "true AS is_new").union(
        seen_df.selectExpr(*_DEDUP_KEYS, "false AS is_new")
    )
    day_window = Window.partitionBy(*DAY_KEYS).orderBy("loaded_at")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last = F.lead("is_new").over(day_window).isNull()
    return (
        partition_by_day_range(combined_df, row_count)
        .groupBy(*DAY_KEYS, "issue_count", "loaded_at")
        .agg(F.every("is_new").alias("is_new"))
        .filter("is_new")
        .select(
            *_DEDUP_KEYS,
            F.when(is_last, F.count("*").over(running_window)).alias("deliveries"),
            F.when(is_last, F.sum("issue_count").over(running_window)).alias(
                "total_issues"
            ),
        )
    )


def _merge_daily_totals(partial_totals_df: DataFrame) -> DataFrame:
    return partial_totals_df.groupBy(*_DAILY_KEYS).agg(
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("sum(total_issues) AS total_issues"),
        F.expr("max(last_loaded_at) AS last_loaded_at"),
    )


def _merge_weekly_rates(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Sum actual issues per series and week. Weeks that receive new rows use the current base rate."""
    combined_df = stored.selectExpr("*", "false AS is_new").unionByName(
        load.selectExpr("*", "true AS is_new")
    )
    weekly_df = combined_df.groupBy(*SERIES_KEYS, "week_start").agg(
        F.expr("sum(actual_issues) AS actual_issues"),
        F.expr("max_by(expected_issues, is_new) AS expected_issues"),
    )
    return _with_actual_ratio(weekly_df)


def _with_actual_ratio(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.withColumn(
        "actual_ratio", F.try_divide("actual_issues", "expected_issues")
    )
