"""Test that jobs over the full daily table shuffle its rows at most once, without widening them."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spikewatch.jobs.incremental import init_restated_totals
from spikewatch.jobs.ingest import repair_names
from spikewatch.operators import day_ranges
from spikewatch.plans import (
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from spikewatch.sources.tables import read_accepted_values, read_daily
from tests.plans import operator_input_columns, explain_plan, recorded_writes
from tests.support import assert_same_rows, run_reference_sql


def _daily_row_shuffles(*plans: str) -> list[set[str]]:
    return [
        columns
        for columns in operator_input_columns("Exchange", *plans)
        if "issue_date" in columns
    ]


def test_delivery_batch_is_shuffled_once(spark, tables, monkeypatch):
    monkeypatch.setattr(day_ranges, "ROWS_PER_TASK", range(100, 5000))
    with recorded_writes() as plans:
        totals_df = streams.stream_distinct_daily_totals(spark, tables)
    assert len(_daily_row_shuffles(*plans.values())) == 1
    assert_same_rows(
        totals_df, run_reference_sql(tables, streams_sql.STREAM_DISTINCT_DAILY_TOTALS)
    )


def test_day_range_partitioning_splits_single_product_month(spark, monkeypatch):
    monkeypatch.setattr(day_ranges, "ROWS_PER_TASK", range(100, 1000))
    daily_df = spark.range(20_000).selectExpr(
        "DATE '2025-07-01' + int(id % 31) AS issue_date",
        "'a' AS product",
        "id % 13 AS issue_type",
    )
    partition_ids_df = day_ranges.partition_by_day_range(daily_df, 20_000).selectExpr(
        "spark_partition_id() AS task"
    )
    assert max(dict(partition_ids_df.groupBy("task").count().collect()).values()) < 2000


@pytest.mark.parametrize(
    "day", ["id % 400", "IF(id % 3 = 0, 7, id % 400)", "0", "NULL"]
)
def test_count_based_day_range_partitions_are_balanced_and_colocate_keys(
    spark, monkeypatch, day
):
    monkeypatch.setattr(day_ranges, "ROWS_PER_TASK", range(100, 1000))
    daily_df = spark.range(10_000).selectExpr(
        f"DATE '2025-07-01' + int({day}) AS issue_date",
        "'a' AS product",
        "id AS issue_type",
    )
    partitioned_df = day_ranges.partition_by_day_range(daily_df.union(daily_df))
    partition_ids_df = partitioned_df.selectExpr(
        "issue_type", "spark_partition_id() AS task"
    )
    partition_sizes = dict(partition_ids_df.groupBy("task").count().collect()).values()
    assert (len(partition_sizes), sum(partition_sizes)) == (20, 20_000) and max(
        partition_sizes
    ) < 1200
    assert partition_ids_df.distinct().count() == 10_000


def test_init_restated_totals_pushes_null_filter_down_to_scan(spark, tables, output):
    with recorded_writes() as plans:
        init_restated_totals(read_daily(spark, tables), output)
    (plan,) = plans.values()
    assert "IsNotNull(issue_count)" in plan and "rangepartitioning" not in plan


def test_grain_violations_shuffles_only_candidate_rows_without_broadcast(
    spark, tables, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    violations_df = quality.grain_violations(spark, tables)
    shuffles = _daily_row_shuffles(plan := explain_plan(violations_df))
    assert "bloom_bits" in plan and not any(
        "grain_hash" in columns for columns in shuffles
    )
    assert_same_rows(
        violations_df, run_reference_sql(tables, quality_sql.GRAIN_VIOLATIONS)
    )


def test_upsert_shuffles_unchanged_totals_once(spark, tables, monkeypatch):
    monkeypatch.setattr(day_ranges, "ROWS_PER_TASK", range(100, 5000))
    with recorded_writes() as plans:
        totals_df = ingestion.restated_counts_upsert(spark, tables)
    (initial_load_plan,) = (
        plan for path, plan in plans.items() if path.endswith("/restated_totals")
    )
    assert len(
        _daily_row_shuffles(initial_load_plan)
    ) == 1 and "bloom_bits" in explain_plan(totals_df)
    assert_same_rows(
        totals_df, run_reference_sql(tables, ingestion_sql.RESTATED_COUNTS_UPSERT)
    )


def test_names_are_repaired_after_repartition_by_month(spark, awkward_tables, output):
    daily_df = read_daily(spark, awkward_tables)
    with recorded_writes() as plans:
        repair_names(daily_df, read_accepted_values(spark, awkward_tables), output)
    assert _daily_row_shuffles(*plans.values()) == [{*daily_df.columns, "month_key"}]
    for partition_dir in Path(output, "mended_daily").glob("month_key=2*"):
        (file,) = partition_dir.glob("*.parquet")
        issue_dates = pq.read_table(file, partitioning=None)["issue_date"].to_pylist()
        assert issue_dates == sorted(issue_dates)
