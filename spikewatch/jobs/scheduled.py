"""Scheduled pipelines: chat alerts every Monday and emails on the first of each month.

Both build the monthly facts, score them, save the reports, build the insights, promote both tables
atomically and queue messages in the outbox. The facts are built first and include the run's
windows, so the daily rows are scanned only once. A failed stage aborts the run, and the warehouse
serves the last successful run until promotion. Every stage overwrites its entire output, so reruns
are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.jobs import warehouse
from spikewatch.jobs.monitor import run_monitor_on_facts, scores_folder
from spikewatch.jobs.outbox import queue_chat_alerts, queue_emails
from spikewatch.jobs.reports import reports_folder, save_reports, write_narratives
from spikewatch.operators.writers import LanguageModel
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources import folders, releases
from spikewatch.sources.csv_files import read_scores_csv
from spikewatch.sources.report_files import read_reports

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class RunContext:
    """Inputs and configuration shared by all stages of a run.

    Attributes:
        daily: The daily counts.
        output: The root output directory. Only one run may use it at a time.
        as_of: The run date.
        narratives: Precomputed narratives. If omitted, the run generates its own.
        model: The language model that generates narratives. If omitted, a template is used.
        settings: The monitor's settings.
        partition_by: The partition columns of the warehouse tables.
        attempt_id: Pass the ID of an interrupted run to resume it, skipping its completed stages.
        strict: Whether the run fails if the model leaves a prompt unanswered.
        max_loss: If set, the run fails when more than this fraction of the published fact rows is
            missing from the new facts.
    """

    daily: DataFrame
    output: str
    as_of: date
    narratives: DataFrame | None = None
    model: LanguageModel | None = None
    settings: MonitorSettings = DEFAULT_SETTINGS
    partition_by: Sequence[str] = ()
    attempt_id: str | None = None
    strict: bool = False
    max_loss: float | None = None

    @property
    def name(self) -> str:
        """The run's identifier, which is stable across restarts."""
        return f"{self.as_of}-{self.attempt_id}"

    @property
    def windows(self) -> Sequence[int]:
        """The windows that the run scores."""
        return self.settings.active_windows(self.as_of)

    @property
    def scores(self) -> str:
        """The directory of the run's score CSV."""
        return scores_folder(self.output, self.as_of)

    @property
    def warehouse(self) -> str:
        """The directory of the warehouse tables."""
        return folders.join_path(self.output, "warehouse")

    @property
    def prepared(self) -> str:
        """The directory that holds the run's tables until they are promoted."""
        return releases.get_pending_path(self.warehouse, self.name)

    @property
    def outbox(self) -> str:
        """The directory in which messages are queued."""
        return folders.join_path(self.output, "outbox")


def run_weekly(run: RunContext) -> DataFrame:
    """Run the pipeline, queue chat alerts and return each product's alert with its stored row counts."""
    reports = _run_shared_stages(run)
    alerts = queue_chat_alerts(run.scores, reports, run.outbox, run.as_of)
    return _count_stored_rows(run).join(alerts, "product")


def run_monthly(run: RunContext, subscriptions: DataFrame) -> DataFrame:
    """Run the pipeline, queue emails and return each product's email with its stored row counts."""
    reports = _run_shared_stages(run)
    emails = queue_emails(run.scores, reports, subscriptions, run.outbox, run.as_of)
    return _count_stored_rows(run).join(emails.all(), "product")


def _run_shared_stages(run: RunContext) -> DataFrame:
    """Run the stages shared by the weekly and monthly pipelines, and return the saved reports."""
    stages = {
        "facts": _build_facts,
        "scores": _compute_scores,
        "reports": _write_reports,
        "insights": _build_insights,
        "swap": _promote_tables,
    }
    for stage_name, stage_fn in stages.items():
        _run_stage_once(run, stage_name, stage_fn)
    return read_reports(run.daily.sparkSession, reports_folder(run.output, run.as_of))


def _run_stage_once(
    run: RunContext, stage_name: str, stage_fn: Callable[[RunContext], None]
) -> None:
    spark = run.daily.sparkSession
    marker_path = folders.join_path(run.output, "_finished", run.name, stage_name)
    if run.attempt_id and folders.exists(spark, marker_path):
        logger.info("%s: %s finished earlier", run.as_of, stage_name)
        return
    stage_fn(run)
    logger.info("%s: %s finished", run.as_of, stage_name)
    if run.attempt_id:
        folders.touch(spark, marker_path)


def _build_facts(run: RunContext) -> None:
    staging = warehouse.publish_staging(run.daily)
    facts = warehouse.rebuild_monthly_facts(
        staging, run.prepared, run.partition_by, run.windows
    )
    if run.max_loss is not None:
        warehouse.require_row_loss_within_limit(facts, run.warehouse, run.max_loss)


def _compute_scores(run: RunContext) -> None:
    monthly = warehouse.stored_monthly_facts(
        run.daily.sparkSession, run.prepared, run.windows
    )
    run_monitor_on_facts(monthly, run.daily, run.output, run.as_of, run.settings)


def _write_reports(run: RunContext) -> None:
    scores = read_scores_csv(run.daily.sparkSession, run.scores)
    narratives = run.narratives
    if narratives is None:
        narratives = write_narratives(
            scores, run.output, run.as_of, run.model, run.settings, run.strict
        )
    save_reports(scores, narratives, run.output, run.as_of)


def _build_insights(run: RunContext) -> None:
    monthly = warehouse.stored_monthly_facts(run.daily.sparkSession, run.prepared)
    warehouse.rebuild_insights(
        monthly, run.scores, run.prepared, run.as_of, run.partition_by
    )


def _promote_tables(run: RunContext) -> None:
    table_names = (warehouse.FACTS_TABLE, warehouse.INSIGHTS_TABLE)
    releases.promote(run.daily.sparkSession, run.warehouse, run.name, table_names)


def _count_stored_rows(run: RunContext) -> DataFrame:
    """Count each product's rows in the stored scores, monthly facts and insights."""
    warehouse_layers = warehouse.open_warehouse(run.daily, run.warehouse)
    tagged_rows = (
        read_scores_csv(run.daily.sparkSession, run.scores)
        .selectExpr("product", "'score' AS kind")
        .unionByName(
            warehouse_layers.monthly.selectExpr("product", "'monthly' AS kind")
        )
        .unionByName(
            warehouse_layers.insights.selectExpr("product", "'insight' AS kind")
        )
    )
    kinds = ("score", "monthly", "insight")
    count_exprs = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}_rows") for kind in kinds
    )
    return tagged_rows.groupBy("product").agg(*count_exprs)
