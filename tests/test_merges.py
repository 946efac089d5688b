"""Tests that merges apply each load exactly once, regardless of interruptions and load order."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from spikewatch.jobs import incremental
from spikewatch.plans.ingestion_sql import RESTATED_COUNTS_UPSERT
from spikewatch.sources import logged_table
from spikewatch.sources.merge_table import MergeTable
from spikewatch.sources.tables import read_daily, read_table
from tests.crashes import stop_before_marker
from tests.plans import explain_plan
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_daily_df,
    records,
    run_reference_sql,
)

SCHEMA = "id INT, amount BIGINT"


@pytest.fixture
def table(spark, output) -> MergeTable:
    def sum_amounts(stored_df, load_df):
        return (
            stored_df.unionByName(load_df)
            .groupBy("id")
            .agg(F.sum("amount").alias("amount"))
        )

    return MergeTable(
        spark, output, SCHEMA, "tens", F.expr("int(id DIV 10)"), sum_amounts
    )


def _merge(table: MergeTable, load_id: str, amounts: dict[int, int]) -> None:
    table.merge(load_id, table.spark.createDataFrame(amounts.items(), SCHEMA))


def _read_amounts(table: MergeTable) -> dict[int, int]:
    return {key: row["amount"] for key, row in index_by_key(table.read(), "id").items()}


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    assert _read_amounts(table) == {}
    _merge(table, "first", {1: 1, 2: 1, 11: 1})
    unaffected_files = set(Path(table.path, "tens=1").iterdir())
    for load_id, amounts in [
        ("second", {2: 5, 21: 5}),
        ("empty", {}),
        ("first", {1: 1}),
    ] * 2:
        _merge(table, load_id, amounts)
    assert _read_amounts(table) == {1: 1, 2: 6, 11: 1, 21: 5}
    assert set(Path(table.path, "tens=1").iterdir()) == unaffected_files
    assert spark.read.parquet(table.path).count() == 4


@pytest.mark.parametrize("moment", ["opened/first", "staged/second", "applied/second"])
def test_interrupted_merge_does_not_lose_or_duplicate_data(table, moment):
    def merge_both():
        _merge(table, "first", {1: 1, 2: 1, 11: 1})
        _merge(table, "second", {2: 5, 21: 5})

    with stop_before_marker(moment):
        merge_both()
    merge_both()
    assert _read_amounts(table) == {1: 1, 2: 6, 11: 1, 21: 5}


def test_partially_overwritten_table_reads_consistently_and_recovers_on_next_load(
    table,
):
    _merge(table, "first", {1: 1, 2: 1})
    with stop_before_marker("applied/second"):
        _merge(table, "second", {2: 5})
    shutil.rmtree(Path(table.path, "tens=0"))
    assert _read_amounts(table) == {1: 1, 2: 6}
    _merge(table, "third", {1: 100})
    assert _read_amounts(table) == {1: 101, 2: 6}


@pytest.mark.parametrize(
    "moment", ["logged/load-2", "staged/compaction-0", "applied/compaction-0"]
)
def test_log_is_compacted_exactly_once_after_interruption(
    spark, table, monkeypatch, moment
):
    monkeypatch.setattr(logged_table, "LOADS_PER_COMPACTION", 2)
    logged = logged_table.LoggedTable(table)

    def merge_all():
        for i in range(6):
            changes_df = spark.createDataFrame([(1, 10**i), (20 + i, 1)], SCHEMA)
            logged.merge(f"load-{i}", changes_df)

    with stop_before_marker(moment):
        merge_all()
    assert _read_amounts(logged)[1] == (11 if moment == "logged/load-2" else 111)
    merge_all()
    assert _read_amounts(logged) == {1: 111_111, **dict.fromkeys(range(20, 26), 1)}
    assert spark.read.parquet(table.path).filter("id = 1").first().amount == 11_111
    logged.compact()
    assert spark.read.parquet(table.path).filter("id = 1").first().amount == 111_111


def test_restatement_upsert_is_idempotent_across_reruns_and_interruptions(
    spark, awkward_tables, output
):
    lines_df = read_table(spark, awkward_tables, "issue_csv_lines")

    def read_outputs(output_dir: str) -> list[list[dict]]:
        paths = (
            f"{output_dir}/restatements/*/{name}" for name in ("daily", "quarantine")
        )
        totals_df = incremental.restated_totals_table(spark, output_dir).read()
        return [records(df) for df in (totals_df, *map(spark.read.parquet, paths))]

    single_run_dir = f"{output}/once"
    retried_dir = f"{output}/roughly"
    for output_dir in (single_run_dir, retried_dir):
        incremental.init_restated_totals(read_daily(spark, awkward_tables), output_dir)
    incremental.upsert_restatements(lines_df, single_run_dir)
    incremental.upsert_restatements(lines_df.filter("file_name = 'b.csv'"), retried_dir)
    with stop_before_marker("logged/restatement-1"):
        incremental.upsert_restatements(
            lines_df.filter("file_name = 'a.csv'"), retried_dir
        )
    for _ in range(2):
        incremental.upsert_restatements(lines_df, retried_dir)
    for actual, expected in zip(
        read_outputs(retried_dir), read_outputs(single_run_dir)
    ):
        assert_same_rows(actual, expected)


def test_initial_totals_sum_duplicates_skip_nulls_and_accept_any_date(
    spark, output, configure
):
    configure("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    days = [date.min, date(1969, 12, 31), date(1970, 1, 1), date(2025, 7, 1), date.max]
    valid_rows = [(day, "a", "x", 2) for day in days]
    null_rows = [
        (*row[:n], None, *row[n + 1 :]) for row in valid_rows for n in range(4)
    ]
    cases = {
        "mixed": ([*valid_rows, *null_rows, *valid_rows], days),
        "nulls": (null_rows, []),
        "empty": ([], []),
    }
    for name, (rows, expected_days) in cases.items():
        incremental.init_restated_totals(make_daily_df(spark, rows), f"{output}/{name}")
        stored_df = incremental.restated_totals_table(spark, f"{output}/{name}").read()
        totals = stored_df.select("issue_date", "issue_count").collect()
        assert sorted(totals) == [(day, 4) for day in expected_days]


@pytest.mark.parametrize(
    ("restated", "searched"),
    [
        (["2025-06-01", "2025-07-31"], ("2025-06-01", "2025-07-31")),
        (["0001-01-01", "9999-12-31"], ("0001-01-01", "9999-12-31")),
        (["", "no date"], ()),
    ],
)
def test_totals_lookup_pushes_down_restated_month_range(
    spark, output, restated, searched
):
    iso_dates = [
        "0001-01-01",
        "2025-05-31",
        "2025-06-01",
        "2025-07-31",
        "2025-08-01",
        "9999-12-31",
    ]
    days = list(map(date.fromisoformat, iso_dates))
    initial_df = make_daily_df(spark, [(day, "a", "x", 1) for day in days])
    incremental.init_restated_totals(initial_df, output)
    # These CSV lines, including the malformed ones, are synthetic test data.
    lines = [("a.csv", datetime(2025, 8, 2), f"{day},a,x,4") for day in restated] * 2
    schema = "file_name STRING, received_at TIMESTAMP_NTZ, csv_line STRING"
    incremental.upsert_restatements(spark.createDataFrame(lines, schema), output)

    stored_df = incremental.restated_totals_table(spark, output).read()
    totals = stored_df.select("issue_date", "issue_count", "outcome").collect()
    assert sorted(totals) == [
        (day, 8, "updated") if str(day) in restated else (day, 1, "kept")
        for day in days
    ]
    for predicate, day in zip(("GreaterThanOrEqual", "LessThanOrEqual"), searched):
        assert f"{predicate}(issue_date,{day})" in explain_plan(stored_df)


def test_reading_restated_totals_does_not_trigger_count(spark, awkward_tables, output):
    daily_df = read_daily(spark, awkward_tables)
    incremental.init_restated_totals(daily_df, output)
    incremental.upsert_restatements(
        read_table(spark, awkward_tables, "issue_csv_lines"), output
    )
    with patch.object(
        type(daily_df), "count", autospec=True, side_effect=type(daily_df).count
    ) as count_spy:
        stored_df = (
            incremental.restated_totals_table(spark, output).read().drop("received_at")
        )
    assert count_spy.call_count == 0
    assert_same_rows(
        stored_df, run_reference_sql(awkward_tables, RESTATED_COUNTS_UPSERT)
    )


def test_merge_rejects_path_traversal_in_load_id(table):
    with pytest.raises(ValueError, match="load id"):
        _merge(table, "../elsewhere", {1: 1})


def test_upsert_keeps_latest_restatement_when_files_arrive_out_of_order(spark, output):
    day = date(2025, 7, 1)
    files = {
        "new.csv": (30, ["a,x,4", "a,x,5", "b,x,2"]),
        "old.csv": (29, ["a,x,100", "b,x,100", "c,x,7", "d,x,unreadable"]),
    }
    initial_df = make_daily_df(
        spark, [(day, "a", "x", 1), (day, "b", "x", 2), (day, "d", "x", 3)]
    )
    incremental.init_restated_totals(initial_df, output)
    for file_name in ("new.csv", "old.csv", "new.csv"):
        received_day, lines = files[file_name]
        rows = [
            (file_name, datetime(2025, 7, received_day), f"{day},{line}")
            for line in lines
        ]
        schema = "file_name STRING, received_at TIMESTAMP_NTZ, csv_line STRING"
        incremental.upsert_restatements(spark.createDataFrame(rows, schema), output)
    stored_df = incremental.restated_totals_table(spark, output).read()
    columns = ["product", "issue_count", "previous_count", "file_name", "outcome"]
    assert sorted(map(tuple, stored_df.select(columns).collect())) == [
        ("a", 9, 1, "new.csv", "updated"),
        ("b", 2, 2, "new.csv", "kept"),
        ("c", 7, None, "old.csv", "inserted"),
        ("d", 3, 3, None, "kept"),
    ]
