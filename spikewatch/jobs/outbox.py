"""Jobs that queue chat alerts and emails. Delivery is left to the outbox consumer.

Each run date has its own directory, so a rerun overwrites only its own messages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from spikewatch.operators.briefings import extract_narratives, latest_narratives
from spikewatch.operators.chat import alert_payloads
from spikewatch.operators.emails import add_recipient_headers, html_reports
from spikewatch.sources.csv_files import read_scores_csv
from spikewatch.sources.folders import join_path
from spikewatch.sources.run_folders import get_run_folder
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import write_table

logger = logging.getLogger(__name__)


class EmailResult(NamedTuple):
    """The emails that are ready to send, and the undeliverable ones with an ``error`` column."""

    queued: DataFrame
    errors: DataFrame

    def all(self) -> DataFrame:
        """Return every product's email, whether or not it can be sent."""
        return self.queued.unionByName(self.errors.drop("error"))


def queue_chat_alerts(
    scores_dir: str, reports: DataFrame, outbox: str, as_of: date
) -> DataFrame:
    """Replace ``outbox/chat/<date>`` with one payload per product.

    Args:
        scores: The folder of the monitor's score CSV.
        reports: Saved reports, as ``file_path``, ``product``, ``run_date`` and ``report_text``.
        outbox: The folder to queue in.
        as_of: The run date.
    """
    scores = read_scores_csv(reports.sparkSession, scores_dir)
    payloads = alert_payloads(scores, _extract_latest_narratives(reports, as_of), as_of)
    return _write_to_outbox(outbox, as_of, payloads, "chat")


def queue_emails(
    scores_dir: str,
    reports: DataFrame,
    subscriptions: DataFrame,
    outbox: str,
    as_of: date,
) -> EmailResult:
    """Replace ``outbox/email/<date>`` with one addressed email per product.

    Products without recipients don't stop the others: their emails go to
    ``outbox/email_errors/<date>``. The arguments are those of :func:`queue_chat_alerts`.
    """
    scores = read_scores_csv(reports.sparkSession, scores_dir)
    rendered_reports = html_reports(
        scores, _extract_latest_narratives(reports, as_of), as_of
    )
    return store_emails(
        rendered_reports, subscriptions, partial(_write_to_outbox, outbox, as_of)
    )


def store_emails(
    rendered_reports: DataFrame,
    subscriptions: DataFrame,
    enqueue: Callable[[DataFrame, str], DataFrame],
) -> EmailResult:
    """Add recipients to the reports and store the emails with ``enqueue(messages, queue_name)``."""
    with cached(add_recipient_headers(rendered_reports, subscriptions)) as emails:
        deliverable = emails.filter("has_recipients").drop("has_recipients")
        undeliverable = emails.filter("NOT has_recipients").drop("has_recipients")
        queued = enqueue(deliverable, "email")
        errors = enqueue(
            undeliverable.selectExpr("*", "'no_recipients' AS error"), "email_errors"
        )
    if error_count := errors.count():
        logger.error(
            "%d product(s) have no recipients; see the outbox's email_errors",
            error_count,
        )
    return EmailResult(queued, errors)


def _write_to_outbox(
    outbox: str, as_of: date, messages: DataFrame, box: str
) -> DataFrame:
    return write_table(messages, get_run_folder(join_path(outbox, box), as_of))


def _extract_latest_narratives(reports: DataFrame, as_of: date) -> DataFrame:
    return latest_narratives(extract_narratives(reports), as_of, version="file_path")
