"""Test that tables and the warehouse are replaced atomically on any storage backend."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.jobs import warehouse
from spikewatch.operators.warehouse import history_stats, join_history, stage_daily
from spikewatch.plans.warehouse import warehouse_recovery
from spikewatch.plans.warehouse_sql import WAREHOUSE_RECOVERY
from spikewatch.sources.releases import (
    get_pending_path,
    previous,
    promote,
    release,
    list_replaced_versions,
)
from spikewatch.sources.run_folders import write_runs
from spikewatch.sources.tables import (
    read_committed_table,
    read_accepted_values,
    read_daily,
    read_table_metadata,
    replace_table,
    write_new_table,
)
from tests.awkward_tables import write_edge_case_tables, write_rows
from tests.crashes import (
    INJECTED_FAILURE_MESSAGE,
    losing_shuffles,
    stop_before_marker,
    stop_before_move,
)
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    assert_same_rows,
    make_daily_df,
    executed_plan,
    monthly_rows,
    records,
    run_reference_sql,
    read_table_rows,
)

WEEK_BEFORE = date(2025, 7, 21)


def _ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def _contents(spark, warehouse_dir: str) -> tuple:
    tables = warehouse.stored_monthly_facts(
        spark, warehouse_dir
    ), warehouse.stored_insights(spark, warehouse_dir)
    return warehouse.served_as_of(spark, warehouse_dir), *(
        sorted(map(repr, records(df))) for df in tables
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


def test_failed_replace_keeps_old_table_visible_to_all_readers(spark, storage):
    path = f"{storage}/table"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        replace_table(
            spark.range(99).filter(
                f"assert_true(id < 90, '{INJECTED_FAILURE_MESSAGE}') IS NULL"
            ),
            path,
        )
    with stop_before_marker("_COMMITTED"):
        replace_table(spark.range(5), path)
    assert (
        _ids(spark.read.parquet(path))
        == _ids(read_committed_table(spark, path, "id BIGINT"))
        == [0, 1, 2]
    )

    replace_table(spark.read.parquet(path).filter("id > 0"), path)
    assert _ids(spark.read.parquet(path)) == [1, 2]
    assert [
        _ids(spark.read.parquet(version))
        for version in list_replaced_versions(spark, path)
    ] == [[0, 1, 2]]


@pytest.mark.parametrize("moves", range(4))
def test_multi_table_release_is_atomic_when_swap_is_interrupted(spark, output, moves):
    def publish(num_rows: int) -> None:
        with release(spark, output) as staging_dir:
            for name in "ab":
                write_new_table(
                    spark.range(0, num_rows, numPartitions=1), f"{staging_dir}/{name}"
                )

    publish(1)
    with stop_before_move(moves):
        publish(2)
    assert [
        read_committed_table(spark, f"{output}/{name}", "id BIGINT").count()
        for name in "ab"
    ] == [2, 2]
    publish(3)
    for path in (f"{output}/a", f"{output}/b"):
        versions = [*list_replaced_versions(spark, path), path]
        assert [spark.read.parquet(version).count() for version in versions] == [
            1,
            2,
            3,
        ]


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_promote_is_atomic_and_completes_on_retry(spark, output, moves):
    def write_pending(num_rows: int) -> None:
        for name in "ab":
            replace_table(
                spark.range(0, num_rows, numPartitions=1),
                f"{get_pending_path(output, 'job')}/{name}",
            )

    paths = [f"{output}/{name}" for name in "ab"]
    write_pending(1)
    promote(spark, output, "job", ["a", "b"])
    write_pending(2)
    with stop_before_move(moves):
        promote(spark, output, "job", ["a", "b"])
    assert {
        read_committed_table(spark, path, "id BIGINT").count() for path in paths
    } == {2 if moves else 1}
    if moves:
        assert {pq.read_table(previous(spark, path)).num_rows for path in paths} == {1}
    promote(spark, output, "job", ["a", "b"])
    assert {pq.read_table(path).num_rows for path in paths} == {2}


def test_write_runs_overwrites_by_date_and_clears_dates_without_rows(spark, storage):
    def make_runs_df(*days: date):
        return spark.createDataFrame(
            [(day, day.day) for day in days], "run_date DATE, id BIGINT"
        )

    dates = [date(2025, 7, 14), WEEK_BEFORE, AS_OF]
    assert_same_rows(
        write_runs(make_runs_df(*dates), storage, dates), make_runs_df(*dates)
    )
    write_runs(make_runs_df(AS_OF, AS_OF), storage, dates[1:])
    assert [_ids(spark.read.parquet(f"{storage}/{day}")) for day in dates] == [
        [14],
        [],
        [28, 28],
    ]


def test_failure_in_any_layer_leaves_tables_unchanged_and_reports_cause(
    spark, daily, storage
):
    warehouse.build_warehouse(daily, None, storage, WEEK_BEFORE)
    before = _contents(spark, storage)
    product_a_df = daily.filter("product = 'a'")
    failing_df = product_a_df.filter(
        f"assert_true(issue_count < 30, '{INJECTED_FAILURE_MESSAGE}') IS NULL"
    )
    accepted_without_a = {"product": daily.filter("product = 'b'")}
    for layer, cause, input_df, overrides in [
        ("monthly_facts", INJECTED_FAILURE_MESSAGE, failing_df, {}),
        (
            "insights",
            "PATH_NOT_FOUND",
            product_a_df,
            {"scores": f"{storage}/no-scores"},
        ),
        (
            "checks",
            "staging.product accepted_values: 1",
            product_a_df,
            {"accepted": accepted_without_a},
        ),
    ]:
        with pytest.raises(warehouse.RebuildError, match=cause) as exc_info:
            kwargs = {"scores": None, "warehouse": storage, "as_of": AS_OF} | overrides
            warehouse.build_warehouse(input_df, **kwargs)
        assert exc_info.value.layer == layer
        assert _contents(spark, storage) == before
    warehouse.build_warehouse(
        product_a_df, None, storage, AS_OF, accepted={"product": daily}
    )
    served_as_of, facts, insights = _contents(spark, storage)
    assert (served_as_of, len(facts), len(insights)) == (AS_OF, 19, 22)


def test_rebuild_exceeding_max_loss_is_rejected(spark, daily, output):
    warehouse.build_warehouse(daily, None, output, WEEK_BEFORE, max_loss=0)
    before = _contents(spark, output)
    renamed_df = daily.replace("b", "c", "product")
    for input_df, lost_count in [
        (daily.filter("issue_count < 0"), 38),
        (renamed_df, 19),
    ]:
        with pytest.raises(
            warehouse.RebuildError, match=f"lack {lost_count} of the 38 rows"
        ):
            warehouse.build_warehouse(input_df, None, output, AS_OF, max_loss=0.49)
    assert _contents(spark, output) == before
    warehouse.build_warehouse(
        renamed_df, None, output, AS_OF, ["issue_year"], max_loss=0.5
    )
    changes_df = (
        warehouse.diff_last_rebuild(spark, output).groupBy("product", "change").count()
    )
    assert set(changes_df.collect()) == {("b", "removed", 19), ("c", "added", 19)}


def test_diff_last_rebuild_detects_changes_without_shuffle(spark, output, capsys):
    def rebuild_and_diff(*rows: tuple) -> DataFrame:
        warehouse.rebuild_monthly_facts(stage_daily(make_daily_df(spark, rows)), output)
        return warehouse.diff_last_rebuild(spark, output).drop(
            "issue_year", "issue_month", "issue_type"
        )

    unchanged_rows = [(None, None, None, 1), (AS_OF, "blank", "x", None)]
    first_of_month = AS_OF.replace(day=1)
    initial_df = rebuild_and_diff(
        *unchanged_rows,
        (AS_OF, "gone", "x", 2),
        (AS_OF, "moved", "x", 3),
        (AS_OF, None, "x", 4),
    )
    assert [row.change for row in initial_df.collect()] == ["added"] * 5
    changes_df = rebuild_and_diff(
        *unchanged_rows,
        (AS_OF, "new", "x", None),
        (first_of_month, "moved", "x", 3),
        (AS_OF, None, "x", 5),
    )
    assert "Exchange" not in executed_plan(changes_df, capsys)
    assert set(changes_df.collect()) == {
        ("gone", "removed", 2, None),
        ("new", "added", None, None),
        ("moved", "restated", 3, 3),
        (None, "restated", 4, 5),
    }


def test_reading_never_committed_table_raises(spark, daily, output):
    with pytest.raises(warehouse.RebuildError) as exc_info:
        failing_df = daily.filter(
            F.raise_error(F.lit(INJECTED_FAILURE_MESSAGE)).isNull()
        )
        warehouse.build_warehouse(failing_df, None, output, AS_OF)
    assert isinstance(exc_info.value.__cause__, SparkRuntimeException)
    Path(output, "insights").mkdir(parents=True)
    for reader in (warehouse.stored_monthly_facts, warehouse.stored_insights):
        with pytest.raises(FileNotFoundError, match="never been built"):
            reader(spark, output)


@pytest.mark.parametrize("partition_by", [(), ("issue_year",)])
def test_null_counts_collected_during_rebuild_match_rescan(
    spark, awkward_tables, output, partition_by
):
    daily_df = read_daily(spark, awkward_tables)
    accepted_values = read_accepted_values(spark, awkward_tables)
    build_result = warehouse.build_warehouse(
        daily_df, None, output, AS_OF, partition_by
    )
    assert warehouse.check_warehouse(build_result, {}).inputFiles() == []
    rescan_checks_df = warehouse.check_warehouse(
        warehouse.open_warehouse(daily_df, output), accepted_values
    )
    assert_same_rows(
        warehouse.check_warehouse(build_result, accepted_values), rescan_checks_df
    )
    assert (
        read_table_metadata(spark, f"{output}/insights")["rows"]
        == build_result.insights.count()
    )


def test_stage_retries_do_not_double_count_rows(
    spark, awkward_tables, output, configure
):
    daily_df = read_daily(spark, awkward_tables)
    expected = warehouse.build_warehouse(
        daily_df, None, output, AS_OF
    ).nulls, _contents(spark, output)
    configure("spark.sql.shuffle.partitions", "12")
    with losing_shuffles(spark):
        build_result = warehouse.build_warehouse(daily_df, None, output, AS_OF)
    assert (build_result.nulls, _contents(spark, output)) == expected


def test_history_join_on_stored_facts_avoids_shuffle(
    spark, small_tables, output, configure, capsys
):
    staging_df = warehouse.publish_staging(read_daily(spark, small_tables))
    warehouse.rebuild_monthly_facts(staging_df, f"{output}/it's here")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "5")
    facts_df = warehouse.stored_monthly_facts(spark, f"{output}/it's here")
    joined_df = join_history(facts_df, history_stats(facts_df, AS_OF))
    assert not re.search("Exchange", executed_plan(joined_df, capsys))
    parquet_df = spark.read.parquet(f"{output}/it's here/monthly_facts")
    assert_same_rows(
        joined_df, join_history(parquet_df, history_stats(parquet_df, AS_OF))
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_warehouse_recovery_serves_only_second_rebuild_for_valid_feed(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    lines = read_table_rows(str(tmp_path), "issue_csv_lines")
    valid_lines = [
        row.values() for row in lines if row["csv_line"].endswith(("Login,3", "count"))
    ]
    write_rows(tmp_path / "issue_csv_lines.parquet", "issue_csv_lines", valid_lines)
    served_rows = records(warehouse_recovery(spark, str(tmp_path)))
    assert {row["status"] for row in served_rows} == {"built"}
    assert_same_rows(served_rows, run_reference_sql(str(tmp_path), WAREHOUSE_RECOVERY))
