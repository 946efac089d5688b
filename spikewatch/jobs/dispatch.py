"""Dispatch a folder of saved reports from multiple runs in a single query plan."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.jobs.outbox import store_emails
from spikewatch.operators.briefings import extract_narratives
from spikewatch.operators.chat import alert_payloads
from spikewatch.operators.emails import html_reports
from spikewatch.operators.triage import prepare_digest_input
from spikewatch.sources.csv_files import read_run_scores
from spikewatch.sources.folders import join_path
from spikewatch.sources.report_files import read_report_folder
from spikewatch.sources.run_folders import write_runs
from spikewatch.sources.scratch import scratch_tables

logger = logging.getLogger(__name__)

_MESSAGE = ["run_date", "product"]
_DISPATCHED = (
    "file_path",
    "narrative",
    "spike_count",
    "payload",
    "subject",
    "to_header",
    "html",
)


def dispatch_reports(
    folder: str, scores: str, subscriptions: DataFrame, outbox: str
) -> DataFrame:
    """Queue the chat alerts and emails of every run that has reports in ``folder``.

    Messages are generated for each product that has scores or a report for the run. They overwrite
    that run's previous messages, and ``outbox/sources/<date>`` records their source files. The
    number of files missing a product or run date is logged as an error. The number of Spark jobs
    is independent of the number of runs, and the scores are parsed once for both message types.

    Args:
        folder: Folder of saved reports, in any layout supported by ``read_report_folder``.
        scores: Folder containing each run's score CSV, under its run date.
        subscriptions: Each product's recipients.
        outbox: Folder to queue the messages in.

    Returns:
        The chat alert and email for each run and product, including emails without recipients.
    """
    spark = subscriptions.sparkSession
    run_date = F.col("run_date")
    with scratch_tables(spark, "report-folder") as materialize:
        latest_df = materialize(
            _get_latest_report_files(read_report_folder(spark, folder))
        )
        run_dates = _collect_run_dates(latest_df, folder)
        reports = latest_df.dropna(subset=_MESSAGE)

        def write_to_outbox(df: DataFrame, subfolder: str) -> DataFrame:
            return write_runs(df, join_path(outbox, subfolder), run_dates)

        placeholder_df = reports.selectExpr(*_MESSAGE, "false AS is_spike")
        scores_df = read_run_scores(spark, scores, run_dates).unionByName(
            placeholder_df, allowMissingColumns=True
        )
        spikes_df = materialize(prepare_digest_input(scores_df, _MESSAGE))
        chat_alerts_df = write_to_outbox(
            alert_payloads(spikes_df, reports, run_date, _MESSAGE), "chat"
        )
        html_df = html_reports(spikes_df, reports, run_date, _MESSAGE)
        emails = store_emails(html_df, subscriptions, write_to_outbox)
        sources_df = write_to_outbox(reports.select(*_MESSAGE, "file_path"), "sources")
    return (
        chat_alerts_df.join(emails.all().drop("spike_count", "narrative"), _MESSAGE)
        .join(sources_df, _MESSAGE, "left")
        .select(*_MESSAGE, *_DISPATCHED)
    )


def _get_latest_report_files(reports: DataFrame) -> DataFrame:
    """Return the file count and the briefing with the greatest path for each run and product."""
    aggregated_df = (
        extract_narratives(reports)
        .groupBy(*_MESSAGE)
        .agg(
            F.expr("count(*) AS files"),
            F.expr("max(struct(file_path, narrative)) AS last"),
        )
    )
    return aggregated_df.select(*_MESSAGE, "files", "last.*")


def _collect_run_dates(latest_df: DataFrame, folder: str) -> list[date]:
    run_date = F.expr("IF(product IS NULL, NULL, run_date)")
    file_counts_by_date = dict(latest_df.groupBy(run_date).sum("files").collect())
    if invalid_file_count := file_counts_by_date.pop(None, 0):
        logger.error(
            "%d file(s) in %s name no product or no run date",
            invalid_file_count,
            folder,
        )
    return sorted(file_counts_by_date)
