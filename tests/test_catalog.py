"""Tests that apply to every named query in the catalog."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from spikewatch.plans.catalog import get_named_queries

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def results_of_nothing(spark, empty_tables) -> dict[str, pa.Table]:
    def run_query(query) -> pa.Table:
        return query(spark.newSession(), empty_tables).toArrow()

    queries = get_named_queries()
    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(zip(queries, pool.map(run_query, queries.values())))


def test_empty_input_returns_only_fixed_rows(results_of_nothing):
    row_counts = {
        name: table.num_rows
        for name, table in results_of_nothing.items()
        if table.num_rows
    }
    assert row_counts == {
        "dataset_profile": 1,
        "warehouse_checks": 11,
        "threshold_sweep": 60,
    }


def test_docs_list_every_query_with_its_columns(results_of_nothing):
    entries = re.findall(
        r"^### (\w+)$.*?^Columns: (.*?)\.$",
        QUERY_DOCS_PATH.read_text("utf-8"),
        re.M | re.S,
    )
    documented = {name: re.findall(r"`(\w+)`", columns) for name, columns in entries}
    assert documented == {
        name: table.column_names for name, table in results_of_nothing.items()
    }
