"""Tests that shards are complete, balanced and sorted for any key distribution."""

from __future__ import annotations

from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spikewatch.llm import sharding
from spikewatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    sort_null_safe,
    assign_doc_ids,
    results,
)
from tests.support import executed_plan, records


def _assert_contiguous_slots(shard_slots: list[tuple[int, int]]) -> None:
    row_counts = Counter(shard for shard, _ in shard_slots)
    assert set(shard_slots) == {
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    }


def test_splits_hot_key_and_colocates_small_groups(spark, capsys):
    df = spark.range(12_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', nullif(string(id % 3001), '7')) AS name",
        "id % 90 + 1 AS bytes",
    )
    sharded_df = assign_shards(
        df, 5, F.col("name"), F.col("id"), F.col("bytes"), part_bytes=30_000
    )
    rows = sorted(records(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    keys = [(row["name"] or "", row["id"]) for row in rows]
    assert keys == sorted(keys) and len(set(keys)) == 12_000
    _assert_contiguous_slots([(row["shard"], row["slot"]) for row in rows])

    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for row in rows:
        shard_sizes[row["shard"]] += row["bytes"]
        shards_by_key[row["name"]].add(row["shard"])
    assert all(
        abs(shard_sizes[shard] * 5 / shard_sizes.total() - 1) < 0.02
        for shard in range(5)
    )
    assert {name for name, shards in shards_by_key.items() if len(shards) > 1} == {
        "hot"
    }

    rows_per_partition = dict(
        sharded_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(rows_per_partition) == 20 and max(rows_per_partition.values()) < 12_000 / 15
    )
    plan = executed_plan(sharded_df, capsys)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_shard_boundaries_approximate_global_sort_quantiles(spark):
    df = spark.range(9000).selectExpr(
        "id", "id * 7919 % 9001 AS key", "id % 50 + 1 AS bytes"
    )
    rows = assign_shards(df, 6, F.col("key"), F.col("id"), F.col("bytes")).collect()
    total_bytes = sum(row.bytes for row in rows)
    cumulative_bytes = 0
    for row in sorted(rows, key=lambda row: row.key):
        assert (
            row.shard - 0.02 <= 6 * cumulative_bytes / total_bytes <= row.shard + 1.02
        )
        cumulative_bytes += row.bytes


def test_splitter_and_task_counts_are_bounded_at_petabyte_scale(spark):
    df = spark.range(20_000).selectExpr("id", "(id % 9 + 1) * 10000000000 AS bytes")
    with patch.object(sharding, "constant", wraps=sharding.constant) as constant_spy:
        sharded_df = assign_shards(
            df, 3, F.xxhash64("id"), F.col("id"), F.col("bytes"), max_parts=12
        )
    assert max(len(call.args[0]) for call in constant_spy.call_args_list) < 2 * 3 * 128
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.bytes
    assert len(rows) == 20_000 and len({row.task for row in rows}) == 12
    assert all(
        abs(shard_sizes[shard] * 3 / shard_sizes.total() - 1) < 0.02
        for shard in range(3)
    )
    _assert_contiguous_slots([(row.shard, row.slot) for row in rows])


def test_writes_all_edge_case_and_duplicate_rows(spark, output):
    docs = [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        *[(1, "again")] * 40,
        (None, "no id"),
        (None, None),
    ]
    written_df = write_shards(
        frame(spark, docs).withColumn("SLOT", F.lit("replaced")), output, 4
    )
    assert results(written_df, "doc_id", "text") == sort_null_safe(docs)
    shard_slots = results(written_df, "shard", "slot")
    _assert_contiguous_slots(shard_slots)
    assert {shard for shard, _ in shard_slots} <= set(range(4))


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(frame(spark, [(1, "one")]), str(tmp_path), 2)
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_empty_input_produces_no_shards(spark, output):
    assert results(write_shards(frame(spark, []), output, 4), "shard", "slot") == []
