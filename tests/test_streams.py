"""Test that streaming results match batch results regardless of micro-batching or restarts."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from spikewatch.plans import streams_sql
from spikewatch.sources.tables import read_daily, read_table
from spikewatch.streaming import alerts, feed, scores, totals
from spikewatch.streaming.runner import read_stream
from tests.awkward_tables import write_rows
from tests.crashes import stop_before_marker
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    assert_same_rows,
    make_daily_df,
    monthly_rows,
    run_reference_sql,
    read_table_rows,
)


class LandingZone:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, directory: Path, tables: str, table_name: str) -> None:
        self.spark = spark
        self.folder = directory
        self.table = table_name
        self.rows = read_table_rows(tables, table_name)
        directory.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        staging_path = self.folder.with_name("unfinished.parquet")
        write_rows(staging_path, self.table, (tuple(row.values()) for row in rows))
        staging_path.rename(path)

    def stream(self) -> DataFrame:
        return read_stream(self.spark, str(self.folder), self.table, files_per_batch=1)


@pytest.fixture
def daily(spark, tmp_path, awkward_tables) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing", awkward_tables, "daily_issues")


def _delete_last_commit(output_dir: str) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(output_dir).rglob("_checkpoint/commits")
    last_batch_id = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def _run_with_failure_and_replay(
    landing_zone: LandingZone,
    job: Callable[[DataFrame], DataFrame],
    output_dir: str,
    failure_marker: str | None = None,
    pieces: list[list[dict]] | None = None,
) -> DataFrame:
    """Run ``job`` over three micro-batches, replaying the second, and return the final result.

    If ``failure_marker`` is set, the second batch first fails just before writing that marker.
    It then runs to completion and is replayed after its checkpoint commit is deleted.
    """
    first_batch, second_batch, third_batch = pieces or [
        landing_zone.rows[start::3] for start in range(3)
    ]
    landing_zone.deliver(first_batch)
    job(landing_zone.stream())
    landing_zone.deliver(second_batch)
    if failure_marker:
        with stop_before_marker(failure_marker):
            job(landing_zone.stream())
    job(landing_zone.stream())
    _delete_last_commit(output_dir)
    landing_zone.deliver(third_batch)
    return job(landing_zone.stream())


def test_csv_ingest(spark, tmp_path, awkward_tables, output):
    landing_zone = LandingZone(
        spark, tmp_path / "landing", awkward_tables, "issue_csv_lines"
    )
    result_df = _run_with_failure_and_replay(
        landing_zone, lambda df: feed.ingest_lines(df, output), output
    )
    assert_same_rows(
        result_df, run_reference_sql(awkward_tables, streams_sql.STREAM_CSV_INGEST)
    )


def test_load_delays(daily, awkward_tables, output):
    result_df = _run_with_failure_and_replay(
        daily, lambda df: feed.watch_load_delays(df, output), output
    )
    assert_same_rows(
        result_df, run_reference_sql(awkward_tables, streams_sql.STREAM_LOAD_DELAYS)
    )


def test_monthly_facts(daily, awkward_tables, output):
    def job(df):
        return totals.maintain_monthly_facts(df, output).drop(
            "source_rows", "last_loaded_at"
        )

    result_df = _run_with_failure_and_replay(daily, job, output, "applied/batch-1")
    assert_same_rows(
        result_df, run_reference_sql(awkward_tables, streams_sql.STREAM_MONTHLY_FACTS)
    )


def test_weekly_rates(spark, daily, awkward_tables, output):
    rates_df = read_table(spark, awkward_tables, "base_rates")

    def job(df):
        return totals.maintain_weekly_rates(df, rates_df, output)

    result_df = _run_with_failure_and_replay(daily, job, output, "staged/batch-1")
    assert_same_rows(
        result_df,
        run_reference_sql(awkward_tables, streams_sql.STREAM_WEEKLY_RATE_CHECK),
    )


def test_distinct_totals_deduplicate_redelivered_rows(daily, awkward_tables, output):
    def job(df):
        return totals.maintain_distinct_totals(df, output)

    batches = [daily.rows[::2], daily.rows[::3], daily.rows]
    result_df = _run_with_failure_and_replay(
        daily, job, output, "logged/batch-1", batches
    )
    assert_same_rows(
        result_df,
        run_reference_sql(awkward_tables, streams_sql.STREAM_DISTINCT_DAILY_TOTALS),
    )


def test_live_scores_when_batches_update_a_subset_of_series(
    daily, awkward_tables, output
):
    def job(df):
        return scores.maintain_scores(df, output, AS_OF)

    remaining_rows = daily.rows[1::2]
    batches = [
        daily.rows[::2],
        [row for row in remaining_rows if row["issue_type"] != "Login"],
        [row for row in remaining_rows if row["issue_type"] == "Login"],
    ]
    result_df = _run_with_failure_and_replay(
        daily, job, output, "live_scores/_log/logged/batch-1", batches
    )
    assert_same_rows(
        result_df, run_reference_sql(awkward_tables, streams_sql.STREAM_SPIKE_SCORES)
    )


def test_first_alerts(spark, daily, awkward_tables, output):
    def job(df):
        return alerts.raise_first_alerts(
            df, read_daily(spark, awkward_tables), output, AS_OF
        )

    boundaries = [
        datetime.min,
        datetime(2025, 7, 6),
        datetime(2025, 7, 18),
        datetime.max,
    ]
    batches = [
        [row for row in daily.rows if start <= row["loaded_at"] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]
    result_df = _run_with_failure_and_replay(
        daily, job, output, "logged/batch-1", batches
    )
    assert_same_rows(
        result_df, run_reference_sql(awkward_tables, streams_sql.STREAM_FIRST_ALERTS)
    )


@pytest.mark.parametrize("order", ["interleaved", "negatives last"])
def test_first_alerts_with_out_of_order_files(
    spark, daily, awkward_tables, output, order
):
    def job(df):
        return alerts.raise_first_alerts(
            df, read_daily(spark, awkward_tables), output, AS_OF
        )

    newest_first = sorted(daily.rows, key=lambda row: row["loaded_at"], reverse=True)
    negative_rows = [row for row in newest_first if row["issue_count"] == -1]
    other_rows = [row for row in newest_first if row["issue_count"] != -1]
    num_recent = sum(row["loaded_at"] > datetime(2025, 7, 12) for row in other_rows)
    batches = (
        None
        if order == "interleaved"
        else [other_rows[:num_recent], other_rows[num_recent:], negative_rows]
    )
    result_df = _run_with_failure_and_replay(daily, job, output, pieces=batches)
    assert_same_rows(
        result_df, run_reference_sql(awkward_tables, streams_sql.STREAM_FIRST_ALERTS)
    )


def test_late_data_appends_correction_only_when_alert_changes(spark, daily, output):
    history_df = make_daily_df(
        spark,
        [
            row
            for product in "ab"
            for row in monthly_rows(product, [None, *BASELINE_COUNTS])
        ],
    )
    for hour, counts in [(12, {"a": 15, "b": 15}), (9, {"a": 0, "b": -2})]:
        rows = (
            (AS_OF, product, "x", count, datetime(2025, 7, 28, hour))
            for product, count in counts.items()
        )
        daily.deliver([dict(zip(daily.rows[0], row)) for row in rows])
    active_alerts_df = alerts.raise_first_alerts(
        daily.stream(), history_df, output, AS_OF
    )
    assert [(row.product, row.running_count) for row in active_alerts_df.collect()] == [
        ("a", 15)
    ]
    alert_log_df = spark.read.parquet(f"{output}/streams/first_alerts/2025-07/alerts")
    entries = alert_log_df.select("batch_id", "product", "running_count").collect()
    assert sorted(map(tuple, entries)) == [(0, "a", 15), (0, "b", 15), (1, "b", None)]


@pytest.mark.parametrize(
    ("name", "rows_per_key"), [("scores", 5), ("alerts", 12), ("totals", 2)]
)
def test_incremental_batch_writes_only_affected_keys(
    spark, tmp_path, medium_tables, output, name, rows_per_key
):
    history_df = read_daily(spark, medium_tables)
    job = {
        "scores": lambda df: scores.maintain_scores(df, output, AS_OF),
        "alerts": lambda df: alerts.raise_first_alerts(df, history_df, output, AS_OF),
        "totals": lambda df: totals.maintain_distinct_totals(df, output),
    }[name]
    landing_zone = LandingZone(
        spark, tmp_path / "landing", medium_tables, "daily_issues"
    )
    landing_zone.deliver(landing_zone.rows)
    job(landing_zone.stream())
    files_before = set(Path(output).rglob("part-*"))

    redelivered_rows = [
        row for row in landing_zone.rows if row["issue_date"] == AS_OF.replace(day=5)
    ][:100]
    landing_zone.deliver(
        [row | {"loaded_at": datetime(2026, 1, 1)} for row in redelivered_rows]
    )
    job(landing_zone.stream())
    files_after = set(Path(output).rglob("part-*"))
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in files_after - files_before
    )
    assert files_before < files_after and 0 < rows_written <= rows_per_key * len(
        redelivered_rows
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, daily, output):
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            feed.watch_load_delays, daily.stream(), output, "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch in (daily.rows[:100], daily.rows[100:]):
                daily.deliver(batch)
                query.processAllAvailable()
        finally:
            query.stop()
    assert sum(row.row_count for row in future.result().collect()) == len(daily.rows)


def test_stream_without_input_files_returns_empty_result(daily, output):
    assert totals.maintain_monthly_facts(daily.stream(), output).isEmpty()
    assert feed.watch_load_delays(daily.stream(), output).isEmpty()
