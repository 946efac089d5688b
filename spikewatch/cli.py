"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs import (
    archive,
    backfill,
    dispatch,
    incremental,
    ingest,
    monitor,
    outbox,
    reports,
    scheduled,
    warehouse,
)
from spikewatch.operators.briefings import extract_narratives
from spikewatch.operators.daily import filter_series
from spikewatch.operators.monitor import mtd_analysis
from spikewatch.operators.run_calendar import collect_run_dates
from spikewatch.operators.writers import LanguageModel
from spikewatch.plans.catalog import get_named_queries
from spikewatch.session import build_session
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources import csv_files, daily_table, report_files, tables
from spikewatch.sources.folders import join_path
from spikewatch.sources.scratch import scratch_scope
from spikewatch.streaming import alerts, feed, scores, totals
from spikewatch.streaming.runner import read_stream


def _cmd_monitor(spark: SparkSession, args: Namespace) -> None:
    """Compute month-to-date scores and save them as CSV."""
    inventory_df = (
        daily_table.read_series_inventory(spark, args.daily_table)
        if args.daily_table
        else None
    )
    monitor.run_monitor(
        _read_daily_input(spark, args),
        args.output,
        args.as_of,
        _build_settings(args),
        inventory_df,
    )


def _cmd_checked_monitor(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the rows that fail a staging check, and score the rest."""
    daily_df = _read_daily_input(spark, args)
    accepted_values = tables.read_accepted_values(spark, args.input)
    monitor.run_checked_monitor(
        daily_df, accepted_values, args.output, args.as_of, _build_settings(args)
    )


def _cmd_csv_monitor(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of raw CSV files and score the rows that can be parsed."""
    monitor.run_csv_monitor(
        spark, args.input, args.output, args.as_of, _build_settings(args)
    )


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of raw CSV files into a daily table and a quarantine table."""
    ingest.ingest_csv(spark, args.input, args.output, inventory=True)


def _cmd_repair_names(spark: SparkSession, args: Namespace) -> None:
    """Correct misspelt products and issue types, and write the daily counts partitioned by month."""
    accepted_values = tables.read_accepted_values(spark, args.input)
    ingest.repair_names(
        _read_daily_input(spark, args), accepted_values, args.output, inventory=True
    )


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Write the daily counts as CSV with a header row."""
    csv_files.write_daily_csv(
        tables.read_daily(spark, args.input), join_path(args.output, "daily_csv")
    )


def _cmd_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Atomically rebuild the monthly facts and insights tables from saved scores."""
    daily_df = _read_daily_input(spark, args)
    warehouse.build_warehouse(
        daily_df, args.scores, args.warehouse, args.as_of, args.by_year
    )


def _cmd_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Score the month and rebuild the warehouse, keeping the previous tables on failure."""
    accepted_values = (
        tables.read_accepted_values(spark, args.input) if args.gate else None
    )
    daily_df = _read_daily_input(spark, args)
    warehouse_args = (args.warehouse, args.as_of, args.by_year)
    warehouse.build_warehouse(
        daily_df,
        None,
        *warehouse_args,
        accepted_values,
        _build_settings(args),
        args.max_loss,
    )


def _cmd_changes(spark: SparkSession, args: Namespace) -> None:
    """Save the months of each series that the last rebuild added, removed or restated."""
    changes_df = warehouse.diff_last_rebuild(spark, args.warehouse)
    tables.replace_table(changes_df, join_path(args.output, "rebuild_changes"))


def _cmd_check(spark: SparkSession, args: Namespace) -> None:
    """Run the column checks on an existing warehouse; exit with status 1 if any fails."""
    warehouse_tables = warehouse.open_warehouse(
        _read_daily_input(spark, args), args.warehouse
    )
    accepted_values = tables.read_accepted_values(spark, args.input)
    warehouse.require_checks_passed(
        warehouse.check_warehouse(warehouse_tables, accepted_values)
    )


def _cmd_narrate(spark: SparkSession, args: Namespace) -> None:
    """Generate each product's briefing with a language model or from a template."""
    scores_df = csv_files.read_scores_csv(spark, args.scores)
    model = _model(args)
    settings = _build_settings(args)
    reports.write_narratives(
        scores_df, args.output, args.as_of, model, settings, args.strict
    )


def _cmd_reports(spark: SparkSession, args: Namespace) -> None:
    """Save each product's text report."""
    scores_df = csv_files.read_scores_csv(spark, args.scores)
    narratives_df = tables.read_as(spark, args.narratives, "narratives")
    reports_df = reports.save_reports(scores_df, narratives_df, args.output, args.as_of)
    if args.plain_text:
        folder = join_path(args.output, "report_texts")
        report_files.export_report_texts(
            archive.to_report_files(reports_df), folder, [args.as_of]
        )


def _cmd_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive saved reports as plain text files, replacing all reports for their run dates."""
    archive.archive_reports(_read_saved_reports(spark, args), args.archive)


def _cmd_rerun_reports(spark: SparkSession, args: Namespace) -> None:
    """Regenerate one date's reports and replace all archived reports for that date."""
    scores_df = mtd_analysis(
        _read_daily_input(spark, args), args.as_of, _build_settings(args)
    )
    input_dfs = (
        tables.read_table(spark, args.input, name)
        for name in ("narratives", "products")
    )
    archive.rerun_reports(scores_df, *input_dfs, args.archive, args.as_of)


def _cmd_audit_archive(spark: SparkSession, args: Namespace) -> None:
    """Verify every archived report against its checksum; exit with status 1 if any fails."""
    audit_path = join_path(args.output, "archive_audit")
    archive.require_intact(archive.audit_archive(spark, args.archive, audit_path))


def _cmd_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the briefing from every saved report in a folder."""
    narratives_df = extract_narratives(
        report_files.read_report_folder(spark, args.input)
    )
    tables.replace_table(narratives_df, join_path(args.output, "extracted_narratives"))


def _cmd_chat(spark: SparkSession, args: Namespace) -> None:
    """Queue a chat alert per product."""
    outbox.queue_chat_alerts(
        args.scores, _read_saved_reports(spark, args), args.outbox, args.as_of
    )


def _cmd_email(spark: SparkSession, args: Namespace) -> None:
    """Queue an HTML email per product."""
    subscriptions_df = tables.read_as(spark, args.subscriptions, "subscriptions")
    reports_df = _read_saved_reports(spark, args)
    outbox.queue_emails(
        args.scores, reports_df, subscriptions_df, args.outbox, args.as_of
    )


def _cmd_dispatch(spark: SparkSession, args: Namespace) -> None:
    """Queue the chat alerts and emails of every run that has reports in a folder."""
    subscriptions_df = tables.read_as(spark, args.subscriptions, "subscriptions")
    dispatch.dispatch_reports(
        args.input, args.all_scores, subscriptions_df, args.outbox
    )


def _cmd_series(spark: SparkSession, args: Namespace) -> None:
    """Save all daily rows of one product and issue type."""
    series_df = filter_series(
        _read_daily_input(spark, args), product=args.product, issue_type=args.issue_type
    )
    tables.replace_table(series_df, join_path(args.output, "series_rows"))


def _cmd_weekly(spark: SparkSession, args: Namespace) -> None:
    """Score, save reports, rebuild the warehouse and queue chat alerts."""
    scheduled.run_weekly(_build_run_context(spark, args))


def _cmd_monthly(spark: SparkSession, args: Namespace) -> None:
    """Score, save reports, rebuild the warehouse and queue emails."""
    subscriptions_df = tables.read_table(spark, args.input, "subscriptions")
    scheduled.run_monthly(_build_run_context(spark, args), subscriptions_df)


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the score history for past run dates."""
    run_dates = args.dates or collect_run_dates(
        tables.read_table(spark, args.input, "monitor_runs")
    )
    backfill.backfill_scores(
        _read_daily_input(spark, args),
        run_dates,
        args.output,
        _build_settings(args),
        args.resume,
    )


def _cmd_merge_facts(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of daily rows into the monthly facts."""
    load_df = tables.read_as(spark, args.load, "daily_issues")
    incremental.merge_facts(load_df, args.load_id, args.output)


def _cmd_restate(spark: SparkSession, args: Namespace) -> None:
    """Upsert restated CSV counts into the table of daily totals."""
    lines_df = tables.read_table(spark, args.input, "issue_csv_lines")
    incremental.init_restated_totals(_read_daily_input(spark, args), args.output)
    incremental.upsert_restatements(lines_df, args.output)
    if args.compact:
        incremental.restated_totals_table(spark, args.output).compact()


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files of an input table."""
    table_name = "issue_csv_lines" if args.stream == "ingest" else "daily_issues"
    stream_df = read_stream(
        spark, tables.get_table_path(args.input, table_name), table_name
    )
    output, interval = args.output, args.interval
    match args.stream:
        case "ingest":
            feed.ingest_lines(stream_df, output, interval)
        case "load-delays":
            feed.watch_load_delays(stream_df, output, interval)
        case "monthly-facts":
            totals.maintain_monthly_facts(stream_df, output, interval)
        case "daily-totals":
            totals.maintain_distinct_totals(stream_df, output, interval)
        case "weekly-rates":
            rates_df = tables.read_table(spark, args.input, "base_rates")
            totals.maintain_weekly_rates(stream_df, rates_df, output, interval)
        case "scores":
            scores.maintain_scores(
                stream_df, output, args.as_of, _build_settings(args), interval
            )
        case "first-alerts":
            history_df = tables.read_daily(spark, args.input)
            alerts.raise_first_alerts(
                stream_df,
                history_df,
                output,
                args.as_of,
                _build_settings(args),
                interval,
            )


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and save its result as a Parquet table of that name."""
    query = get_named_queries()[args.query]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    tables.replace_table(
        query(spark, args.input, **query_kwargs), join_path(args.output, args.query)
    )


_HANDLED_ERRORS = (
    archive.ArchiveIntegrityError,
    reports.UnansweredPromptsError,
    warehouse.DataQualityError,
    warehouse.RebuildError,
)
_STREAMING_JOBS = (
    "ingest",
    "load-delays",
    "monthly-facts",
    "daily-totals",
    "weekly-rates",
    "scores",
    "first-alerts",
)
_ARGUMENTS = {
    "--input": {"help": "folder of input tables or files"},
    "--daily-csv": {
        "help": "take the daily counts from this headed CSV instead of --input"
    },
    "--daily-table": {
        "help": "take them from a table that ingest or mend-names has stored"
    },
    "--output": {"required": True, "help": "folder below which the job writes"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "run date as YYYY-MM-DD (default: today)",
    },
    "--history-months": {
        "type": int,
        "default": DEFAULT_SETTINGS.history_months,
        "help": "baseline size",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_SETTINGS.threshold,
        "help": "lowest z of a spike",
    },
    "--scores": {"required": True, "help": "folder of the monitor's score CSV"},
    "--all-scores": {
        "required": True,
        "help": "folder with each run's score CSV under its date",
    },
    "--product": {"required": True},
    "--issue-type": {"required": True},
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--gate": {
        "action": "store_true",
        "help": "swap the tables in only if all checks pass",
    },
    "--max-loss": {
        "type": float,
        "help": "stop if a larger share of the served facts would go",
    },
    "--archive": {"required": True, "help": "folder of the archive of plain reports"},
    "--compact": {
        "action": "store_true",
        "help": "merge the log, for plain Parquet readers",
    },
    "--by-year": {
        "action": "store_const",
        "const": ("issue_year",),
        "default": (),
        "help": "partition the warehouse tables by year",
    },
    "--model": {"help": "package.module:function that connects to a language model"},
    "--model-tasks": {
        "type": int,
        "help": "tasks that call the model (default: one per core)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if the model leaves a prompt unanswered",
    },
    "--write-briefings": {
        "action": "store_true",
        "help": "don't read the narratives table",
    },
    "--narratives": {"required": True, "help": "Parquet table of briefings"},
    "--plain-text": {
        "action": "store_true",
        "help": "also write one text file per product",
    },
    "--reports": {
        "required": True,
        "help": "folder of saved reports, or a *.parquet table",
    },
    "--subscriptions": {"required": True, "help": "Parquet table of recipient lists"},
    "--outbox": {"required": True, "help": "folder to queue the messages in"},
    "--attempt-id": {
        "help": "pass the same id again to skip the stages that have finished"
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "default: the run calendar",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the dates that are stored already",
    },
    "--load": {"required": True, "help": "Parquet table of daily rows"},
    "--load-id": {
        "required": True,
        "help": "name of the load; a name is applied only once",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "stream": {"choices": _STREAMING_JOBS},
    "query": {
        "choices": sorted(get_named_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}
_DAILY_INPUT_ARGS = ("--input", "--daily-csv", "--daily-table")
_SETTINGS_ARGS = ("--history-months", "--threshold")
_RUN_ARGS = ("--output", "--as-of", *_SETTINGS_ARGS)
_MODEL_ARGS = ("--model", "--model-tasks", "--strict")
_REBUILD_ARGS = ("--by-year", "--max-loss")
_SCHEDULED_ARGS = (
    *_DAILY_INPUT_ARGS,
    *_RUN_ARGS,
    "--write-briefings",
    *_MODEL_ARGS,
    *_REBUILD_ARGS,
    "--attempt-id",
)
_COMMANDS = {
    "monitor": (_cmd_monitor, (*_DAILY_INPUT_ARGS, *_RUN_ARGS)),
    "checked-monitor": (_cmd_checked_monitor, (*_DAILY_INPUT_ARGS, *_RUN_ARGS)),
    "csv-monitor": (_cmd_csv_monitor, ("--input", *_RUN_ARGS)),
    "ingest": (_cmd_ingest, ("--input", "--output")),
    "mend-names": (_cmd_repair_names, (*_DAILY_INPUT_ARGS, "--output")),
    "export": (_cmd_export, ("--input", "--output")),
    "warehouse": (
        _cmd_warehouse,
        (*_DAILY_INPUT_ARGS, "--scores", "--warehouse", "--as-of", "--by-year"),
    ),
    "rebuild": (
        _cmd_rebuild,
        (
            *_DAILY_INPUT_ARGS,
            "--warehouse",
            "--as-of",
            *_SETTINGS_ARGS,
            *_REBUILD_ARGS,
            "--gate",
        ),
    ),
    "changes": (_cmd_changes, ("--warehouse", "--output")),
    "check": (_cmd_check, (*_DAILY_INPUT_ARGS, "--warehouse")),
    "narrate": (_cmd_narrate, ("--scores", *_MODEL_ARGS, *_RUN_ARGS)),
    "reports": (
        _cmd_reports,
        ("--scores", "--narratives", "--output", "--as-of", "--plain-text"),
    ),
    "archive": (_cmd_archive, ("--reports", "--archive")),
    "rerun-reports": (
        _cmd_rerun_reports,
        (*_DAILY_INPUT_ARGS, "--archive", "--as-of", *_SETTINGS_ARGS),
    ),
    "audit-archive": (_cmd_audit_archive, ("--archive", "--output")),
    "extract": (_cmd_extract, ("--input", "--output")),
    "chat": (_cmd_chat, ("--scores", "--reports", "--outbox", "--as-of")),
    "email": (
        _cmd_email,
        ("--scores", "--reports", "--subscriptions", "--outbox", "--as-of"),
    ),
    "dispatch": (
        _cmd_dispatch,
        ("--input", "--all-scores", "--subscriptions", "--outbox"),
    ),
    "series": (
        _cmd_series,
        (*_DAILY_INPUT_ARGS, "--product", "--issue-type", "--output"),
    ),
    "weekly": (_cmd_weekly, _SCHEDULED_ARGS),
    "monthly": (_cmd_monthly, _SCHEDULED_ARGS),
    "backfill": (
        _cmd_backfill,
        (*_DAILY_INPUT_ARGS, "--output", "--dates", "--resume", *_SETTINGS_ARGS),
    ),
    "merge-facts": (_cmd_merge_facts, ("--load", "--load-id", "--output")),
    "restate": (_cmd_restate, (*_DAILY_INPUT_ARGS, "--output", "--compact")),
    "stream": (_cmd_stream, ("stream", "--input", *_RUN_ARGS, "--interval")),
    "query": (_cmd_query, ("query", "--input", "--output", "--as-of")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="spikewatch", description="Month-to-date spike monitor."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, as_of=date.today())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "input" in args and not any(
        map(vars(args).get, ("input", "daily_csv", "daily_table"))
    ):
        parser.error("--input is required")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spikewatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except _HANDLED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _read_daily_input(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.daily_table:
        return daily_table.read_daily_table(spark, args.daily_table)
    if args.daily_csv:
        return csv_files.read_daily_csv(spark, args.daily_csv)
    return tables.read_daily(spark, args.input)


def _build_settings(args: Namespace) -> MonitorSettings:
    return MonitorSettings(history_months=args.history_months, threshold=args.threshold)


def _model(args: Namespace) -> LanguageModel | None:
    return (
        LanguageModel(resolve_name(args.model), tasks=args.model_tasks)
        if args.model
        else None
    )


def _build_run_context(spark: SparkSession, args: Namespace) -> scheduled.RunContext:
    generate_briefings = args.write_briefings or args.model
    return scheduled.RunContext(
        daily=_read_daily_input(spark, args),
        output=args.output,
        as_of=args.as_of,
        narratives=(
            None
            if generate_briefings
            else tables.read_table(spark, args.input, "narratives")
        ),
        model=_model(args),
        settings=_build_settings(args),
        partition_by=args.by_year,
        attempt_id=args.attempt_id,
        strict=args.strict,
        max_loss=args.max_loss,
    )


def _read_saved_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.reports.rstrip("/").endswith(".parquet"):
        return tables.read_as(spark, args.reports, "report_files")
    return report_files.read_report_folder(spark, args.reports)
