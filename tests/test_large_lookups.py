"""Tests that lookup tables that are small on disk but too large in memory never reach the driver."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from spikewatch.operators import joins, planning
from spikewatch.operators.bloom import BloomFilter
from spikewatch.plans.planning import daily_base_rates, rule_adjusted_counts
from spikewatch.sources.scratch import materialize
from spikewatch.sources.tables import read_daily, read_table, get_table_path
from tests.plans import operator_input_columns, explain_plan
from tests.support import assert_same_rows, executed_plan

SERIES_EXPRS = "concat(repeat('p', 200), id) AS product", "'Login' AS issue_type"
RULE_EXPRS = (
    "id AS rule_order",
    "2025 AS rule_year",
    "7 AS rule_month",
    "3D AS multiplier",
)


@pytest.fixture
def daily(spark, configure) -> DataFrame:
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    count_exprs = "DATE '2025-07-01' AS issue_date", "2 AS issue_count"
    return spark.range(20_000).selectExpr(*SERIES_EXPRS, *count_exprs)


@pytest.fixture
def rated_tables(spark, configure, output) -> str:
    """Write a large daily table and a small rates table with a hot key, unmatched keys, nulls and duplicates."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    daily_df = spark.range(20_000).selectExpr(
        "DATE '2025-07-01' + int(nullif(id % 31, 0)) AS issue_date",
        "string(IF(id % 5 = 0, 0, nullif(id % 120, 1))) AS product",
        "IF(id % 97 = 0, NULL, 'Login') AS issue_type",
        "IF(id % 89 = 0, NULL, hash(id)) AS issue_count",
    )
    rates_df = spark.range(0, 102, 1, 1).selectExpr(
        "string(nullif(id % 100 + 2, 7) % 101) AS product",
        "'Login' AS issue_type",
        "nullif(id % 4, 3) / 2 AS base_rate",
    )
    daily_df.union(daily_df).write.parquet(get_table_path(output, "daily_issues"))
    rates_df.write.parquet(get_table_path(output, "base_rates"))
    return output


def _make_lookup_df(spark, *column_exprs: str) -> DataFrame:
    return materialize(
        spark.range(0, 1000, 1, 1).selectExpr(*SERIES_EXPRS, *column_exprs), "example"
    )


def _broadcasts_series(df: DataFrame) -> bool:
    return any(
        "product" in columns
        for columns in operator_input_columns("BroadcastExchange", explain_plan(df))
    )


def test_replicated_base_rates_are_not_broadcast(spark, daily):
    joined_df = planning.attach_base_rates(
        daily, _make_lookup_df(spark, "0.5D AS base_rate")
    )
    assert not _broadcasts_series(joined_df)
    assert dict(joined_df.groupBy("status").count().collect()) == {
        "ok": 1000,
        "unknown_series": 19_000,
    }


@pytest.mark.parametrize("partitions", ["16", "64"])
def test_rates_join_uses_eight_salts_and_no_sort(
    spark, rated_tables, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    plan = explain_plan(daily_base_rates(spark, rated_tables))
    assert re.findall(r"(\d+)\) AS salt#", plan) == ["8"]
    assert "ShuffledHashJoin" in plan and not re.search("Sort|Broadcast", plan)


def test_rates_hash_join_matches_plain_join_on_null_keys_and_duplicates(
    spark, rated_tables
):
    daily_df = read_daily(spark, rated_tables).drop("loaded_at")
    rates_df = read_table(spark, rated_tables, "base_rates")
    expected = daily_df.join(rates_df, ["product", "issue_type"], "left").selectExpr(
        *daily_df.columns,
        "base_rate",
        "nvl2(base_rate, 'ok', 'unknown_series') AS status",
    )
    assert_same_rows(daily_base_rates(spark, rated_tables), expected)
    with pytest.raises(Exception, match="no base rate for series"):
        daily_base_rates(spark, rated_tables, strict=True).count()


def test_aqe_splits_skewed_partitions_of_salted_hot_key(
    spark, rated_tables, configure, capsys
):
    configure("spark.sql.shuffle.partitions", "200")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    plan = executed_plan(daily_base_rates(spark, rated_tables), capsys)
    assert "ShuffledHashJoin(skew=true)" in plan


def test_rates_exceeding_task_memory_limit_use_sort_merge_join(
    spark, rated_tables, monkeypatch
):
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", 1000)
    assert "SortMergeJoin" in explain_plan(daily_base_rates(spark, rated_tables))


def test_rates_larger_than_daily_table_use_sort_merge_join(spark, daily):
    daily_df = materialize(daily.limit(100), "example")
    rates_df = _make_lookup_df(spark, "0.5D AS base_rate")
    assert "SortMergeJoin" in explain_plan(
        planning.attach_base_rates(daily_df, rates_df, whole_table=True)
    )


def test_rule_effects_broadcast_only_the_bloom_filter(spark, daily):
    effects_df = planning.rule_effects(daily, _make_lookup_df(spark, *RULE_EXPRS))
    assert not _broadcasts_series(effects_df)
    assert effects_df.filter("outcome = 'applied' AND added_issues = 4").count() == 1000


@pytest.mark.parametrize("screen", [False, True])
def test_replicated_rules_are_not_broadcast(spark, daily, screen):
    adjusted_df = planning.apply_multipliers(
        daily, _make_lookup_df(spark, *RULE_EXPRS), screen
    )
    assert not _broadcasts_series(adjusted_df)
    assert dict(adjusted_df.groupBy("adjusted_count").count().collect()) == {
        6: 1000,
        2: 19_000,
    }


def test_rule_totals_are_not_broadcast_at_runtime(spark, daily):
    effects_df = planning.rule_effects(daily, _make_lookup_df(spark, *RULE_EXPRS))
    assert [row.issues for row in effects_df.collect()] == [2] * 1000
    assert not operator_input_columns("BroadcastExchange", explain_plan(effects_df))


def test_prefiltered_rules_salt_count_does_not_grow_with_shuffle_partitions(
    spark, daily, configure
):
    configure("spark.sql.shuffle.partitions", "64")
    plan = explain_plan(
        planning.rule_effects(daily, _make_lookup_df(spark, *RULE_EXPRS))
    )
    assert re.findall(r"(\d+)\) AS salt#", plan) == ["8"]


def test_bloom_filter_is_broadcast_in_few_rows(spark):
    keys_df = spark.range(100_000)
    candidates_df, _ = BloomFilter(keys_df, ["id"]).split(keys_df)
    assert candidates_df.columns == ["id"] and candidates_df.count() == 100_000
    assert spark.read.parquet(*candidates_df.inputFiles()).count() < 1000


def test_stored_rows_without_matching_rule_skip_join_by_default(
    spark, daily, output, monkeypatch
):
    null_keys_df = spark.range(2).selectExpr("2 AS issue_count")
    input_df = daily.unionByName(null_keys_df, allowMissingColumns=True)
    input_df.write.parquet(get_table_path(output, "daily_issues"))
    _make_lookup_df(spark, *RULE_EXPRS).write.parquet(
        get_table_path(output, "spike_rules")
    )
    join_spy = Mock(wraps=joins.lookup_join)
    for module in (joins, planning):
        monkeypatch.setattr(module, "lookup_join", join_spy)

    adjusted_df = rule_adjusted_counts(spark, output)
    assert 1000 <= join_spy.call_args.args[0].count() < 1300 and not _broadcasts_series(
        adjusted_df
    )
    assert dict(adjusted_df.groupBy("adjusted_count").count().collect()) == {
        6: 1000,
        2: 19_002,
    }
