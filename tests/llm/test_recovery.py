"""Tests that operators return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

import pytest

from spikewatch.llm import queries
from spikewatch.llm.spelling import spelling_variants
from tests.crashes import losing_shuffles
from tests.support import assert_same_rows, records


def variants(spark, tables):
    return spelling_variants(queries.read_corpus_table(spark, tables, "documents"))


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, variants, queries.token_alignment]
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, small_tables, configure, query
):
    expected = records(query(spark, small_tables))
    # Force salted joins, and give each stage more tasks than can run concurrently.
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "12")
    with losing_shuffles(spark):
        actual = records(query(spark, small_tables))
    assert expected
    assert_same_rows(actual, expected)
