"""Test scalability properties: physical plans, skew handling and shared scratch storage."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch import mtd_analysis
from spikewatch.operators import joins
from spikewatch.operators.bloom import MAX_WORDS, BloomFilter
from spikewatch.operators.ordering import number_rows, running_total
from spikewatch.operators.planning import catalogue_series
from spikewatch.plans.catalog import get_named_queries
from spikewatch.plans.planning_sql import RULE_ADJUSTED_COUNTS
from spikewatch.sources import tables
from spikewatch.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
    scratch_tables,
)
from spikewatch.sources.tables import read_daily, read_table
from tests.support import (
    AS_OF,
    assert_same_rows,
    executed_plan,
    records,
    run_reference_sql,
    read_table_rows,
)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "8")


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"[+:]- Exchange ", plan))


def _largest_task_share(df: DataFrame) -> float:
    partition_sizes = dict(
        df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_monitor_scans_once_and_partially_aggregates_before_shuffle(
    spark, small_tables, capsys
):
    plan = executed_plan(mtd_analysis(read_daily(spark, small_tables), AS_OF), capsys)
    assert (plan.count("FileScan"), _count_shuffles(plan)) == (1, 2)
    assert "partial_sum" in plan.rpartition("Exchange")[2]
    assert not re.search("loaded_at|Join|Sort|Python", plan)


def test_known_series_enables_date_filter_pushdown(spark, small_tables, capsys):
    series_df = read_table(spark, small_tables, "base_rates")
    scores_df = mtd_analysis(
        read_daily(spark, small_tables), AS_OF, known_series=series_df
    )
    assert "GreaterThanOrEqual(issue_date,2024-01-01)" in executed_plan(
        scores_df, capsys
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("alert_changes", 1, 2),
        ("alert_lead_time", 1, 2),
        ("alert_status", 1, 3),
        ("briefing_context", 1, 3),
        ("clipped_baseline_scores", 1, 2),
        ("dense_daily_grid", 3, 3),
        ("level_shifts", 1, 2),
        ("spike_episodes", 1, 2),
        ("spike_history", 1, 2),
        ("threshold_sweep", 1, 3),
    ],
)
def test_scan_and_shuffle_budget(
    spark, small_tables, as_if_large, capsys, name, scans, shuffles
):
    plan = executed_plan(get_named_queries()[name](spark, small_tables), capsys)
    assert (plan.count("FileScan"), _count_shuffles(plan)) == (scans, shuffles)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_mitigates_skew_when_too_large_to_broadcast(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id % 1000 END AS key", "id"
    )
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "string(id) AS label")
    key_counts_df = facts_df.groupBy("key").agg(F.count("*").alias("row_count"))
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how, key_counts_df)
    assert _largest_task_share(joined_df) < 1 / 6
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_mitigates_skew_without_key_counts_or_aqe_skew_join(
    spark, as_if_large, configure, how
):
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    configure("spark.sql.shuffle.partitions", "64")
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 8, nullif(id % 1000, 1)) AS key", "id"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "string(id) AS label")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
    assert _largest_task_share(joined_df) < 1 / 6
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("daily_base_rates", "daily_issues", 1),
        ("rule_adjusted_counts", "daily_issues", 1),
        ("rule_effects", "daily_issues", 1),
        ("order_volume_spikes", "orders", 1),
        ("grain_violations", "daily_issues", 2),
        ("spike_drilldown", "daily_issues", 2),
        ("checked_spike_monitor", "daily_issues", 2),
        ("spike_attribution", "daily_issues", 1),
        ("monthly_report_run", "daily_issues", 1),
        ("warehouse_checks", "daily_issues", 1),
        ("misspelt_name_repair", "daily_issues", 2),
        ("restated_counts_upsert", "daily_issues", 2),
        ("report_archive_rerun", "daily_issues", 1),
    ],
)
def test_largest_table_scan_count_per_job(
    spark, small_tables, as_if_large, monkeypatch, name, table, scans
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_as = tables.read_as

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(session, path, table_name):
        df = original_read_as(session, path, table_name)
        return df.mapInArrow(count_rows, df.schema) if table_name == table else df

    monkeypatch.setattr(tables, "read_as", read_and_count)
    get_named_queries()[name](spark, small_tables).write.format("noop").mode(
        "append"
    ).save()
    assert rows_read.value == scans * len(read_table_rows(small_tables, table))


@pytest.mark.parametrize("max_words", [MAX_WORDS, 100])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words):
    keys_df = spark.range(0, 50_000, 10).selectExpr("int(id) AS id")
    candidates_df, absent_df = BloomFilter(keys_df, ["id"], max_words).split(
        spark.range(50_000)
    )
    assert (
        absent_df.filter("id % 10 = 0").isEmpty()
        and candidates_df.count() + absent_df.count() == 50_000
    )
    assert max_words < MAX_WORDS or candidates_df.count() < 5000 + 0.01 * 45_000


def test_bloom_filter_split_preserves_out_of_range_and_null_rows(spark):
    df = spark.range(100).selectExpr("nullif(id, 50) AS id")
    candidates_df, absent_df = BloomFilter(spark.range(10), ["id"], 1).split(
        df, F.col("id") < 10
    )
    assert (candidates_df.count(), absent_df.count()) == (10, 90)


def test_prefilter_skips_shuffle_for_rows_without_matching_rule(
    spark, tables, as_if_large, monkeypatch
):
    shuffled_counts = []
    original_lookup_join = joins.lookup_join

    def spy_lookup_join(facts_df, *args):
        shuffled_counts.append(facts_df.count())
        return original_lookup_join(facts_df, *args)

    monkeypatch.setattr(joins, "lookup_join", spy_lookup_join)
    rows = records(
        get_named_queries()["rule_adjusted_counts"](spark, tables, screen=True)
    )
    assert_same_rows(rows, run_reference_sql(tables, RULE_ADJUSTED_COUNTS))
    matched_count = sum(row["rule_order"] is not None for row in rows)
    assert (
        matched_count
        <= shuffled_counts[0]
        < matched_count + 0.03 * len(rows)
        < len(rows) / 3
    )


def test_catalogue_series_parallelizes_single_partition_inputs(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    products_df = spark.range(0, 400, numPartitions=1).selectExpr(
        "string(id) AS product"
    )
    issue_types_df = spark.range(0, 12_000, numPartitions=1).selectExpr(
        "string(id) AS issue_type"
    )
    series_df = catalogue_series(products_df, issue_types_df)
    assert series_df.count() == 400 * 12_000
    assert _largest_task_share(series_df) < 1 / 4


def test_series_filter_is_pushed_down_to_scan(spark, small_tables, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")
    query = get_named_queries()["series_rows"]
    assert "EqualTo(product,a%)" in executed_plan(
        query(spark, small_tables, "a%", "b"), capsys
    )
    assert query(spark, small_tables, None).isEmpty()


def test_fits_broadcast_compares_measured_size_to_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    assert joins.fits_broadcast(
        spark.range(10).withColumn("text", F.repeat(F.lit("a"), 6000))
    )
    assert not joins.fits_broadcast(
        spark.range(10).withColumn("text", F.repeat(F.lit("a"), 7000))
    )


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 5, id % 11), 0) AS key"
    )
    sort_keys = [F.desc_nulls_last("key"), "id"]
    expected_df = df.withColumn("n", F.row_number().over(Window.orderBy(*sort_keys)))
    numbered_df = number_rows(df, sort_keys, "n")
    assert len(numbered_df.inputFiles()) == 8
    assert_same_rows(numbered_df, expected_df)


def test_running_total_spans_minute_boundaries_and_dst_transition(spark, as_if_large):
    events_df = spark.range(3000).selectExpr(
        "id % 3 AS key",
        "TIMESTAMP_NTZ '2025-09-06 23:00:00' + make_dt_interval(0, 0, 0, id * 3.5) AS at",
        "id % 7 - 2 AS amount",
    )
    expected_total = F.sum("amount").over(Window.partitionBy("key").orderBy("at"))
    totals_df = running_total(events_df, ["key"], "at", "amount", "total")
    assert_same_rows(totals_df, events_df.withColumn("total", expected_total))


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "example").inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark):
    def exists_on_disk(df: DataFrame) -> bool:
        return Path.from_uri(df.inputFiles()[0]).exists()

    preexisting_df = materialize(spark.range(3), "before")
    with scratch_scope(spark):
        with scratch_tables(spark, "step") as write_scratch:
            intermediate_df = write_scratch(spark.range(3))
            result_df = materialize(intermediate_df, "result")
        assert exists_on_disk(result_df) and not exists_on_disk(intermediate_df)
    assert exists_on_disk(preexisting_df) and not exists_on_disk(result_df)


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "example"
        )
