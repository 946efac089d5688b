"""Tests that jobs overwrite their output on rerun, fail fast and resume after a failure."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from spikewatch.jobs import backfill, monitor, outbox
from spikewatch.jobs.scheduled import RunContext, run_weekly
from spikewatch.jobs.warehouse import FACTS_TABLE, INSIGHTS_TABLE, DataQualityError
from spikewatch.operators.planning import attach_base_rates
from spikewatch.operators.replay import replay_mtd
from spikewatch.sources.csv_files import read_scores_csv
from spikewatch.sources.schemas import TABLE_SCHEMAS
from spikewatch.sources.tables import create_empty_df, read_accepted_values, read_daily
from tests.crashes import INJECTED_FAILURE_MESSAGE, stop_before_marker
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    assert_same_rows,
    make_daily_df,
    monthly_rows,
    records,
    read_table_rows,
)


@pytest.fixture(scope="module")
def daily(spark):
    return make_daily_df(
        spark,
        [
            *monthly_rows("a", [30, *BASELINE_COUNTS]),
            *monthly_rows("b", [9, *BASELINE_COUNTS]),
        ],
    )


@pytest.fixture(scope="module")
def narratives(spark):
    return spark.createDataFrame(
        [(1, "a", AS_OF, "All about a.")], TABLE_SCHEMAS["narratives"]
    )


def _list_part_files(*path_segments: str) -> set[Path]:
    return set(Path(*path_segments).rglob("part-*"))


@pytest.fixture(scope="module")
def broken(narratives):
    return narratives.withColumn(
        "narrative", F.raise_error(F.lit("no briefing")).cast("string")
    )


def test_failed_stage_stops_downstream_stages(daily, broken, output):
    context = RunContext(daily, output, AS_OF, broken)
    with pytest.raises(SparkRuntimeException, match="no briefing"):
        run_weekly(context)
    fact_files = _list_part_files(context.prepared, "monthly_facts")
    score_files = _list_part_files(output, "scores")
    assert fact_files and score_files
    assert _list_part_files(output) == fact_files | score_files


def test_warehouse_serves_last_successful_run_until_restart_swaps_both_tables(
    spark, daily, narratives, broken, output
):
    def read_published_products() -> list[set[str]]:
        tables = (
            spark.read.parquet(f"{output}/warehouse/{name}")
            for name in (FACTS_TABLE, INSIGHTS_TABLE)
        )
        return [{row.product for row in table.collect()} for table in tables]

    run_weekly(
        RunContext(daily.filter("product = 'b'"), output, date(2025, 7, 21), narratives)
    )
    context = RunContext(
        daily, output, AS_OF, narratives, attempt_id="monday", max_loss=0
    )
    with pytest.raises(DataQualityError, match="lack 19 of the 19 rows"):
        run_weekly(replace(context, daily=daily.filter("product = 'a'")))
    assert not _list_part_files(context.scores)
    with pytest.raises(SparkRuntimeException, match="no briefing"):
        run_weekly(replace(context, narratives=broken))
    assert read_published_products() == [{"b"}, {"b"}]

    prepared_file_names = {
        file.name for file in _list_part_files(context.prepared, FACTS_TABLE)
    }
    run_weekly(context)
    assert read_published_products() == [{"a", "b"}, {"a", "b"}]
    assert {
        file.name for file in _list_part_files(context.warehouse, FACTS_TABLE)
    } == prepared_file_names


def test_failed_monitor_rerun_preserves_saved_scores(spark, daily, output):
    saved_scores = records(monitor.run_monitor(daily, output, AS_OF))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        failing_df = daily.filter(
            f"assert_true(issue_count < 30, '{INJECTED_FAILURE_MESSAGE}') IS NULL"
        )
        monitor.run_monitor(failing_df, output, AS_OF)
    assert_same_rows(
        read_scores_csv(spark, monitor.scores_folder(output, AS_OF)), saved_scores
    )


def test_restarted_run_skips_completed_stages_and_matches_fresh_run(
    daily, narratives, output
):
    context = RunContext(daily, output, AS_OF, narratives, attempt_id="monday")
    with stop_before_marker("swap"):
        run_weekly(context)
    completed_files = _list_part_files(output)
    assert completed_files > _list_part_files(output, "reports") != set()
    assert not _list_part_files(output, "outbox")

    resumed_rows = records(run_weekly(context))
    assert completed_files <= _list_part_files(output)
    assert {row["product"]: row["spike_count"] for row in resumed_rows} == {
        "a": 4,
        "b": 0,
    }

    assert_same_rows(
        run_weekly(RunContext(daily, output, AS_OF, narratives)), resumed_rows
    )
    assert not completed_files & _list_part_files(output)


def test_products_without_recipients_are_non_fatal_errors(spark, daily, output, caplog):
    monitor.run_monitor(daily, output, AS_OF)
    # The email address is synthetic test data.
    subscriptions_df = spark.createDataFrame(
        [("a", "a@example.com"), ("b", " , ")], TABLE_SCHEMAS["subscriptions"]
    )
    reports_df = create_empty_df(spark, TABLE_SCHEMAS["report_files"])
    scores_path = monitor.scores_folder(output, AS_OF)
    emails = outbox.queue_emails(
        scores_path, reports_df, subscriptions_df, output, AS_OF
    )
    assert dict(emails.queued.select("product", "to_header").collect()) == {
        "a": "a@example.com"
    }
    assert dict(emails.errors.select("product", "error").collect()) == {
        "b": "no_recipients"
    }
    assert "1 product(s) have no recipients" in caplog.text


def test_chat_alerts_raise_when_scores_are_missing(spark, output):
    reports_df = create_empty_df(spark, TABLE_SCHEMAS["report_files"])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        outbox.queue_chat_alerts(
            monitor.scores_folder(output, AS_OF), reports_df, output, AS_OF
        )


def test_quarantine_lists_all_failed_checks_per_row(spark, awkward_tables, output):
    allowed_values = {
        column: {row[column] for row in read_table_rows(awkward_tables, table)} | {None}
        for column, table in (("product", "products"), ("issue_type", "issue_types"))
    }
    expected = []
    for row in read_table_rows(awkward_tables, "daily_issues"):
        failed_checks = [
            f"not_null:{column}" for column, value in row.items() if value is None
        ]
        failed_checks += [
            f"accepted_values:{name}"
            for name in allowed_values
            if row[name] not in allowed_values[name]
        ]
        if failed_checks:
            expected.append({**row, "failed_checks": failed_checks})
    accepted_values = read_accepted_values(spark, awkward_tables)
    for _ in range(2):
        monitor.run_checked_monitor(
            read_daily(spark, awkward_tables), accepted_values, output, AS_OF
        )
    assert_same_rows(spark.read.parquet(f"{output}/failing_rows"), expected)


def test_strict_base_rates_error_identifies_unknown_series(spark, daily):
    rates_df = spark.createDataFrame([("a", "x", 0.0)], TABLE_SCHEMAS["base_rates"])
    assert (
        attach_base_rates(daily.filter("product = 'a'"), rates_df, strict=True).count()
        == 19
    )
    with pytest.raises(
        SparkRuntimeException, match=r"no base rate for series \(b, x\)"
    ):
        attach_base_rates(daily, rates_df, strict=True).count()


def test_backfill_overwrites_only_requested_dates_and_resumes(daily, output):
    june = date(2025, 6, 30)
    july = AS_OF
    august = date(2025, 8, 4)
    product_a_df = daily.filter("product = 'a'")
    backfill.backfill_scores(daily, [june, july], output)
    backfill.backfill_scores(product_a_df, [july], output)
    stored_df = backfill.backfill_scores(
        daily, [june, july, august], output, resume=True
    )
    assert_same_rows(
        stored_df,
        replay_mtd(daily, [june, august]).union(replay_mtd(product_a_df, [july])),
    )


def test_interrupted_backfill_resumes_from_last_commit(spark, daily, output):
    dates = [date(2025, month, 9) for month in range(3, 8)]
    original_replay_dates = backfill.replay_dates

    def fail_in_june(periods, days, settings):
        not_june_assertion = (
            f"assert_true(month(run_date) != 6, '{INJECTED_FAILURE_MESSAGE}') IS NULL"
        )
        return original_replay_dates(periods, days, settings).filter(not_june_assertion)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(backfill, "replay_dates", fail_in_june)
        backfill.backfill_scores(daily, dates, output, dates_per_commit=2)
    committed_rows = records(backfill.score_history(spark, output))
    committed_files = _list_part_files(output)
    assert {row["run_date"] for row in committed_rows} == set(dates[:2])

    stored_df = backfill.backfill_scores(daily, dates, output, resume=True)
    assert committed_files < _list_part_files(output)
    assert_same_rows(stored_df, replay_mtd(daily, dates))


def test_backfill_clears_date_that_no_longer_has_scores(daily, output):
    june = date(2025, 6, 30)
    backfill.backfill_scores(daily, [june, AS_OF], output)
    stored_df = backfill.backfill_scores(
        daily.filter(F.col("issue_date") > june), [june], output
    )
    assert {row["run_date"] for row in records(stored_df)} == {AS_OF}
