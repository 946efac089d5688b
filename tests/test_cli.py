"""End-to-end tests of the CLI subcommands, chained through files as a scheduler would run them."""

from __future__ import annotations

from pathlib import Path

import pytest

from spikewatch import MonitorSettings, mtd_analysis
from spikewatch.cli import main
from spikewatch.jobs.archive import read_archive
from spikewatch.sources.csv_files import read_scores_csv
from spikewatch.sources.schemas import DAILY_CSV_HEADER
from spikewatch.sources.scratch import CHECKPOINT_SETTING
from spikewatch.sources.tables import read_daily
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    assert_same_rows,
    index_by_key,
    monthly_rows,
)


@pytest.fixture
def run(spark, awkward_tables, output):
    def run_command(command: str) -> int:
        args = (
            arg.format(tables=awkward_tables, out=output, day=AS_OF)
            for arg in command.split()
        )
        return main(list(args))

    return run_command


def test_export_then_monitor_with_custom_settings(spark, run, awkward_tables, output):
    assert run("export --input {tables} --output {out}") == 0
    options = " --history-months 6 --threshold 3"
    assert run("monitor --input {tables} --output {out} --as-of {day}" + options) == 0
    settings = MonitorSettings(history_months=6, threshold=3)
    expected_df = mtd_analysis(read_daily(spark, awkward_tables), AS_OF, settings)
    assert_same_rows(read_scores_csv(spark, f"{output}/scores/{AS_OF}"), expected_df)
    assert list(Path(output, "daily_csv").glob("*.csv"))


@pytest.mark.parametrize("layout", ["reports/{day}", "report_texts"])
def test_pipeline_from_scores_to_chat_and_email_outboxes(spark, run, output, layout):
    score_args = "--scores {out}/scores/{day} --as-of {day}"
    queue_args = f"{score_args} --reports {{out}}/{layout} --outbox {{out}}/outbox"
    for command in [
        "monitor --input {tables} --output {out} --as-of {day}",
        f"narrate {score_args} --output {{out}}",
        f"reports {score_args} --narratives {{out}}/narratives/{{day}} --output {{out}} --plain-text",
        f"extract --input {{out}}/{layout} --output {{out}}",
        f"chat {queue_args}",
        f"email {queue_args} --subscriptions {{tables}}/subscriptions.parquet",
    ]:
        assert run(command) == 0

    def read_narratives(*folders: str):
        return spark.read.parquet(*(f"{output}/{name}" for name in folders)).select(
            "narrative"
        )

    extracted_df = read_narratives("extracted_narratives")
    assert extracted_df.filter("narrative LIKE '%The strongest is%'").count() > 0
    assert_same_rows(read_narratives(f"outbox/chat/{AS_OF}"), extracted_df)
    assert_same_rows(
        read_narratives(f"outbox/email/{AS_OF}", f"outbox/email_errors/{AS_OF}"),
        extracted_df,
    )


def test_dispatch_is_idempotent_and_logs_unmatched_files(spark, run, output, caplog):
    report_path = Path(
        output, "inbox", f"run_date={AS_OF}", "product=Atlas", "_latest.txt"
    )
    report_path.parent.mkdir(parents=True)
    report_path.write_text("All about Atlas.")
    Path(output, "inbox", "stray.txt").touch()
    run("monitor --input {tables} --output {out} --as-of {day}")
    path_args = "--input {out}/inbox --all-scores {out}/scores --outbox {out}"
    for _ in range(2):
        assert (
            run(
                f"dispatch {path_args} --subscriptions {{tables}}/subscriptions.parquet"
            )
            == 0
        )
    alerts = index_by_key(spark.read.parquet(f"{output}/chat/{AS_OF}"), "product")
    assert alerts["Atlas"]["narrative"] == "All about Atlas."
    assert "1 file(s)" in caplog.text and "have no recipients" in caplog.text


def test_repaired_table_feeds_monitor_and_gated_rebuild(spark, run, output, capsys):
    daily_args = "--input {tables} --daily-table {out}/mended_daily --as-of {day}"
    assert run("mend-names --input {tables} --output {out}") == 0
    assert run(f"monitor {daily_args} --output {{out}}") == 0
    assert run(f"rebuild {daily_args} --warehouse {{out}}") == 0
    scores_df = read_scores_csv(spark, f"{output}/current_scores")
    assert run(f"rebuild {daily_args} --warehouse {{out}} --threshold 9 --gate") == 1
    assert "stopped at checks" in capsys.readouterr().err
    assert run("changes --warehouse {out} --output {out}") == 0
    changes_df = spark.read.parquet(f"{output}/rebuild_changes")
    assert {row.change for row in changes_df.collect()} == {"added"}
    assert_same_rows(read_scores_csv(spark, f"{output}/scores/{AS_OF}"), scores_df)


def test_rerun_overwrites_a_single_archive_date(spark, run, output):
    assert run("archive --reports {tables}/report_files.parquet --archive {out}") == 0
    assert run("rerun-reports --input {tables} --archive {out} --as-of 2025-07-21") == 0
    archived = index_by_key(read_archive(spark, output), "run_date", "product")
    assert {run_date.day for run_date, product in archived if product == "Atlas"} == {
        21,
        28,
    }
    assert "Only reported" not in {product for _, product in archived}


def test_weekly_run_requires_only_a_csv_file(spark, run, tmp_path, output):
    csv_path = tmp_path / "daily.csv"
    rows = (
        ",".join(map(str, row)) for row in monthly_rows("Atlas", [30, *BASELINE_COUNTS])
    )
    csv_path.write_text("\n".join([DAILY_CSV_HEADER, *rows]))
    options = " --write-briefings --output {out} --as-of {day}"
    assert run(f"weekly --daily-csv {csv_path}" + options) == 0
    (alert,) = spark.read.parquet(f"{output}/outbox/chat/{AS_OF}").collect()
    assert alert.spike_count == 4
    assert alert.narrative.startswith(
        "Atlas logged 30 issues in the first 28 days of July 2025"
    )


@pytest.mark.parametrize(
    ("row", "failures"),
    [
        ("2025-07-01,Atlas,Login,1", []),
        (
            "2025-07-01,Unlisted,Login,",
            [
                "monthly.total_issues not_null: 1 failure(s)",
                "staging.issue_count not_null: 1 failure(s)",
                "staging.product accepted_values: 1 failure(s)",
            ],
        ),
    ],
)
def test_check_reports_failures_in_exit_code(
    run, tmp_path, output, capsys, row, failures
):
    csv_path = tmp_path / "daily.csv"
    csv_path.write_text(f"{DAILY_CSV_HEADER}\n{row}\n")
    source_args = f" --input {{tables}} --daily-csv {csv_path}"
    run("monitor --output {out} --as-of {day}" + source_args)
    run(
        "warehouse --scores {out}/scores/{day} --warehouse {out} --as-of {day} --by-year"
        + source_args
    )
    assert Path(output, "insights", "issue_year=2025").is_dir()
    capsys.readouterr()
    assert run("check --warehouse {out}" + source_args) == (1 if failures else 0)
    assert capsys.readouterr().err.splitlines() == failures


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("query feed_gaps --input {tables} --as-of {day}", "feed_gaps"),
        ("query dataset_profile --input {tables}", "dataset_profile"),
        ("query ranked_spikes --input {tables} --as-of {day}", "ranked_spikes"),
        ("series --input {tables} --product Atlas --issue-type Login", "series_rows"),
        ("backfill --input {tables} --dates {day} --resume", "score_history"),
        (
            "merge-facts --load {tables}/daily_issues.parquet --load-id week-1",
            "merged_facts",
        ),
    ],
)
def test_commands_write_plain_parquet_and_clean_up_scratch_files(
    spark, run, output, line, table
):
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING), "spikewatch")
    paths_before = set(scratch_dir.glob("*"))
    assert run(line + " --output {out}") == 0
    assert spark.read.parquet(f"{output}/{table}").count() > 0
    assert set(scratch_dir.glob("*")) == paths_before
