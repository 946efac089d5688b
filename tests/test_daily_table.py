"""Tests for partition pruning and name repair on the month-partitioned daily table."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from spikewatch import mtd_analysis
from spikewatch.jobs.ingest import repair_names
from spikewatch.operators import joins
from spikewatch.operators.daily import filter_mtd_window, month_to_date_counts
from spikewatch.operators.name_repair import (
    name_repairs,
    build_repair_lookup,
    size_of_repairs,
)
from spikewatch.plans.quality import misspelt_name_repair
from spikewatch.plans.quality_sql import MISSPELT_NAME_REPAIR
from spikewatch.sources.daily_table import read_daily_table, read_series_inventory
from spikewatch.sources.scratch import materialize
from spikewatch.sources.tables import (
    create_literal_df,
    read_accepted_values,
    read_daily,
)
from tests.support import (
    AS_OF,
    assert_same_rows,
    make_daily_df,
    records,
    run_reference_sql,
)


def _corrupt_month_partitions(table_path: Path, spared: range) -> None:
    for file in table_path.glob("month_key=*/*.parquet"):
        if int(file.parent.name.partition("=")[2]) not in spared:
            file.write_bytes(b"corrupted on purpose, so that opening this file fails")


def test_mtd_windows_and_monitor_prune_month_partitions(spark, awkward_tables, output):
    accepted_values = read_accepted_values(spark, awkward_tables)
    table_path = Path(output, "mended_daily")
    repaired_df = repair_names(
        read_daily(spark, awkward_tables), accepted_values, output, True
    ).drop("month_key")
    expected_scores = records(mtd_analysis(repaired_df, AS_OF))
    expected_counts = records(month_to_date_counts(repaired_df, AS_OF, 9))
    expected_window_rows = records(filter_mtd_window(repaired_df, AS_OF, 9))

    _corrupt_month_partitions(table_path, spared=range(202401, 202508))
    daily_df = read_daily_table(spark, str(table_path))
    series_df = read_series_inventory(spark, str(table_path))
    assert_same_rows(
        mtd_analysis(daily_df, AS_OF, known_series=series_df), expected_scores
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        mtd_analysis(daily_df, AS_OF).collect()

    _corrupt_month_partitions(table_path, spared=range(202507, 202508))
    assert_same_rows(
        filter_mtd_window(daily_df, AS_OF, 9).drop("month_key"), expected_window_rows
    )
    assert_same_rows(
        month_to_date_counts(daily_df, AS_OF, 9, known_series=series_df),
        expected_counts,
    )


@pytest.mark.parametrize("threshold", ["10m", "200", "-1"])
def test_repairs_are_not_rescanned_to_measure_their_size(
    spark, awkward_tables, configure, monkeypatch, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(
        joins, "_measured_bytes", measure_spy := Mock(wraps=joins._measured_bytes)
    )
    repaired_df = misspelt_name_repair(spark, awkward_tables)
    assert_same_rows(
        repaired_df, run_reference_sql(awkward_tables, MISSPELT_NAME_REPAIR)
    )
    assert measure_spy.call_count == 0


def test_repair_sizes_match_measured_lookup_sizes(spark, awkward_tables):
    accepted_values = read_accepted_values(spark, awkward_tables)
    repairs_df = materialize(
        name_repairs(read_daily(spark, awkward_tables), accepted_values), "example"
    )
    sizes = repairs_df.select(*map(size_of_repairs, accepted_values)).first()
    for column in accepted_values:
        assert (
            sizes[column]
            == joins._measured_bytes(build_repair_lookup(repairs_df, column))
            > 0
        )


@pytest.mark.parametrize(
    ("names", "status"),
    [([], None), ([("a", "x")] * 2, "ok"), ([(None, None)] * 2, "unresolved")],
)
def test_rows_are_unchanged_when_there_is_nothing_to_repair(
    spark, output, names, status
):
    accepted_values = {
        "product": create_literal_df(spark, [("a",)], "product STRING"),
        "issue_type": create_literal_df(spark, [("x",)], "issue_type STRING"),
    }
    daily_df = make_daily_df(spark, [(None, *pair, None) for pair in names])
    repaired_df = repair_names(daily_df, accepted_values, output).select(
        "product", "issue_type", "status"
    )
    assert repaired_df.collect() == [(*pair, status) for pair in names]


def test_name_repair_requires_a_unique_match_and_is_idempotent(spark, output):
    products = ["Café", "Twin", "TWIN", "Two words", "ΟΔΟΣ", "İz", ""]
    cases = [
        ("Café", "Login", "Café", "Login", "ok"),
        ("\u3000CAFÉ\xa0\t", "Login", "Café", "Login", "mended"),
        ("Twin", " login", "Twin", "Login", "mended"),
        ("οδος", "Login", "ΟΔΟΣ", "Login", "mended"),
        ("i\u0307Z", "Login", "İz", "Login", "mended"),
        (" ", "Login", "", "Login", "mended"),
        ("twin", "LOGIN", "twin", "Login", "unresolved"),
        ("Cafe", "Login", "Cafe", "Login", "unresolved"),
        ("Two  words", "Login", "Two  words", "Login", "unresolved"),
        ("login", "café", "login", "café", "unresolved"),
        ("café", None, "Café", None, "unresolved"),
        (None, "Login", None, "Login", "unresolved"),
    ] * 2
    accepted_values = {
        "product": create_literal_df(spark, zip(products), "product STRING"),
        "issue_type": create_literal_df(spark, [("Login",)], "issue_type STRING"),
    }
    daily_df = make_daily_df(
        spark, [(date(2025, 7, 1), *case[:2], 1) for case in cases]
    )
    columns = ("sent_product", "sent_issue_type", "product", "issue_type", "status")
    repaired_df = repair_names(daily_df, accepted_values, output)
    assert_same_rows(
        repaired_df.select(*columns), [dict(zip(columns, case)) for case in cases]
    )

    rerun_df = repair_names(repaired_df, accepted_values, output)
    assert rerun_df.columns == repaired_df.columns
    assert_same_rows(
        rerun_df.select(*columns),
        [
            dict(zip(columns, (*case[2:4] * 2, case[4].replace("mended", "ok"))))
            for case in cases
        ],
    )
