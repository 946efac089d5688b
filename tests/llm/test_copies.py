"""Exact deduplication matches grouping by text, regardless of hash collisions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spikewatch.llm.copies import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
    remove_white_space,
)
from spikewatch.llm.frames import whole_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Docs,
    frame,
    huge_text,
    sort_null_safe,
    assign_doc_ids,
    results,
)
from tests.support import executed_plan

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
HASH_FUNCTIONS = {
    "md5": md5_bytes,
    "length": F.length,
    "constant": lambda content: F.lit(0),
}


def _reference_duplicate_groups(docs: Docs, loosely: bool) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in ((doc_id, text or "") for doc_id, text in docs):
        content = b"".join(text.encode().split()) if loosely else text
        groups[content].append(
            (-len(text) * loosely, doc_id is None, doc_id or 0, doc_id)
        )
    return sort_null_safe(
        (sort_key[-1], min(sort_keys)[-1], len(sort_keys), sort_key == min(sort_keys))
        for sort_keys in groups.values()
        for sort_key in sort_keys
    )


def _normalized_match_options() -> dict:
    return {
        "content": remove_white_space(whole_text()),
        "prefer": F.length(whole_text()),
    }


@pytest.mark.parametrize("fingerprint", HASH_FUNCTIONS)
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_groups_by_content_despite_hash_collisions(
    spark, configure, fingerprint, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab\x0b",
        "a\r\nb",
        "a\xa0b",
        "ba",
        "é",
        "e\u0301",
        *["hot"] * 200,
    ]
    docs = [
        *assign_doc_ids(texts),
        (None, "h o t"),
        (None, "one"),
        *[(900, "twice")] * 2,
    ]
    options = _normalized_match_options() | {"fingerprint": HASH_FUNCTIONS[fingerprint]}
    marked_df = mark_exact_duplicates(frame(spark, docs), **options)
    assert results(marked_df, *COLUMNS) == _reference_duplicate_groups(
        docs, loosely=True
    )


def test_compares_full_unnormalized_text_by_default(spark):
    long_text = huge_text()
    docs = assign_doc_ids(
        [f"{long_text} x", f"{long_text} y", f"{long_text} x", "a b", "a  b", None, ""]
    )[::-1]
    assert results(
        mark_exact_duplicates(frame(spark, docs)), *COLUMNS
    ) == _reference_duplicate_groups(docs, False)


def test_drop_keeps_one_row_per_group_even_with_identical_rows(spark):
    docs_df = frame(
        spark, [(2, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (3, "c")]
    )
    deduped_df = drop_exact_duplicates(
        docs_df.withColumn("tags", F.expr("map('k', 1)"))
    )
    assert deduped_df.columns == [*docs_df.columns, "tags"]
    assert results(deduped_df, "doc_id", "text") == [(1, "a"), (3, "c"), (None, "b")]


def test_overwrites_existing_output_columns_and_handles_empty_input(spark):
    docs_df = frame(spark, [(1, "a"), (2, "a")]).withColumns(
        {name: F.lit("old") for name in COLUMNS[1:]}
    )
    marked_df = mark_exact_duplicates(
        docs_df.withColumns({"content": F.lit(5), "claim": F.lit(6)})
    )
    assert results(marked_df, *COLUMNS, "content") == [
        (1, 1, 2, True, 5),
        (2, 1, 2, False, 5),
    ]
    assert results(mark_exact_duplicates(docs_df.limit(0)), *COLUMNS) == []


def test_skewed_group_is_spread_across_partitions_without_python_udfs(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    marked_df = mark_exact_duplicates(docs_df)
    partition_ids_df = marked_df.select(
        "group_size", F.spark_partition_id().alias("task")
    )
    hot_key_counts = (
        partition_ids_df.groupBy("task")
        .agg(F.expr("count_if(group_size = 3000)"))
        .collect()
    )
    assert max(count for _, count in hot_key_counts) < 1500
    assert not any(
        keyword in executed_plan(marked_df, capsys)
        for keyword in ("Python", "Arrow", "RDD")
    )
