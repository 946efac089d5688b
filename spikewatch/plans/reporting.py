"""Generate per-product briefings, reports, chat alerts and emails."""

from __future__ import annotations

from concurrent.futures import CancelledError
from contextlib import suppress
from datetime import date, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs import archive, dispatch, outbox, reports, scheduled
from spikewatch.jobs.monitor import (
    run_monitor,
    run_monitors,
    scores_folder,
    scores_root,
)
from spikewatch.operators import briefings, emails
from spikewatch.operators.monitor import mtd_analysis, shared_scan
from spikewatch.operators.replay import monitor_runs
from spikewatch.operators.run_calendar import collect_run_dates
from spikewatch.operators.writers import STUB_MODEL, LanguageModel
from spikewatch.plans.defaults import AS_OF, MONTHLY_AS_OF
from spikewatch.sources.folders import join_path
from spikewatch.sources.report_files import export_report_texts
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import read_daily, read_table

# Spark config key whose value names a LanguageModel.connect function as "package.module:function".
MODEL_SETTING = "spark.spikewatch.briefingModel"

_EMAIL = ("spike_count", "subject", "to_header", "narrative", "html")


def spike_summaries(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Format each product's spikes as lines of text, ordered by descending z-score."""
    return briefings.spike_summaries(mtd_analysis(read_daily(spark, sf_dir), as_of))


def briefing_context(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build each product's briefing input: date, spikes and top non-spike categories by count."""
    return briefings.briefing_context(
        mtd_analysis(read_daily(spark, sf_dir), as_of), as_of
    )


def narrative_writer(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate each product's briefing with the language model set in :data:`MODEL_SETTING`.

    If it is unset, fall back to a rule-based stub and record that in ``written_by``.
    """
    output_path = new_scratch_path(spark, "narratives")
    connect_name = spark.conf.get(MODEL_SETTING, None)
    model = LanguageModel(resolve_name(connect_name)) if connect_name else STUB_MODEL
    scores = run_monitor(read_daily(spark, sf_dir), output_path, as_of)
    narratives = reports.write_narratives(scores, output_path, as_of, model)
    return narratives.select("product", "run_date", "narrative", "written_by")


def briefing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each written briefing has five to seven sentences and names each spike of its run."""
    narratives = read_table(spark, sf_dir, "narratives")
    scores = monitor_runs(read_daily(spark, sf_dir), collect_run_dates(narratives))
    return briefings.audit_briefings(narratives, scores)


def briefing_report_files(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Save each product's dated text report, with its briefing and spike table."""
    scores = mtd_analysis(read_daily(spark, sf_dir), as_of)
    narratives = read_table(spark, sf_dir, "narratives")
    saved_reports = reports.save_reports(
        scores, narratives, new_scratch_path(spark, "reports"), as_of
    )
    return saved_reports.select("product", "spike_count", "report_head", "spike_table")


def extracted_narratives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the briefing from each saved report."""
    return briefings.extract_narratives(read_table(spark, sf_dir, "report_files"))


def html_spike_rows(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Render the rows of each product's HTML spike table, with severity badges."""
    return emails.html_spike_rows(mtd_analysis(read_daily(spark, sf_dir), as_of))


def html_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each briefing as HTML paragraphs."""
    paragraphs = emails.html_paragraphs(read_table(spark, sf_dir, "narratives"))
    return paragraphs.select("narrative_id", "paragraphs", "html")


def report_recipients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each product's report recipients, one row per address, and flag products with none."""
    products = (
        read_daily(spark, sf_dir)
        .select("product")
        .filter("product IS NOT NULL")
        .distinct()
    )
    return emails.report_recipients(
        products, read_table(spark, sf_dir, "subscriptions")
    )


def chat_alert_job(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Queue a chat alert for each product, from the saved scores and its saved report."""
    output_path = new_scratch_path(spark, "chat")
    run_monitor(read_daily(spark, sf_dir), output_path, as_of)
    saved_reports = read_table(spark, sf_dir, "report_files")
    return outbox.queue_chat_alerts(
        scores_folder(output_path, as_of), saved_reports, output_path, as_of
    )


def email_report_job(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Queue an HTML email for each product, from the saved scores and its saved report."""
    output_path = new_scratch_path(spark, "email")
    run_monitor(read_daily(spark, sf_dir), output_path, as_of)
    saved_reports = read_table(spark, sf_dir, "report_files")
    subscriptions = read_table(spark, sf_dir, "subscriptions")
    scores_path = scores_folder(output_path, as_of)
    queued_emails = outbox.queue_emails(
        scores_path, saved_reports, subscriptions, output_path, as_of
    )
    return queued_emails.all().select("product", *_EMAIL)


def report_folder_dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the archived reports as text files, and queue every run's messages from them."""
    saved_reports = read_table(spark, sf_dir, "report_files")
    export_path = new_scratch_path(spark, "report-texts")
    output_path = new_scratch_path(spark, "dispatch")
    export_report_texts(saved_reports, export_path)
    run_monitors(
        read_daily(spark, sf_dir), output_path, collect_run_dates(saved_reports)
    )
    subscriptions = read_table(spark, sf_dir, "subscriptions")
    return dispatch.dispatch_reports(
        export_path, scores_root(output_path), subscriptions, output_path
    )


def report_archive_rerun(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Archive all saved reports as text files, rerun one date, and read the archive back.

    A second rerun, for the previous week, is cancelled after its first files are written and
    leaves the archive unchanged.
    """
    archive_path = new_scratch_path(spark, "archive")
    previous_week = as_of - timedelta(weeks=1)
    archive.archive_reports(read_table(spark, sf_dir, "report_files"), archive_path)
    inputs = read_table(spark, sf_dir, "narratives"), read_table(
        spark, sf_dir, "products"
    )
    daily = read_daily(spark, sf_dir)
    with shared_scan(daily, as_of):
        archive.rerun_reports(mtd_analysis(daily, as_of), *inputs, archive_path, as_of)
        with suppress(CancelledError):
            scores = mtd_analysis(daily, previous_week)
            archive.rerun_reports(
                scores, *inputs, archive_path, previous_week, on_progress=_cancel_export
            )
    return archive.read_archive(spark, archive_path)


def report_archive_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all saved reports as text files, and verify each file's checksum."""
    output_path = new_scratch_path(spark, "audit")
    archive_path = join_path(output_path, "archive")
    archive.archive_reports(read_table(spark, sf_dir, "report_files"), archive_path)
    findings = archive.audit_archive(
        spark, archive_path, join_path(output_path, "findings")
    )
    return findings.select("run_date", "product", "size", "sha256", "status")


def weekly_alert_run(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the Monday pipeline: scores, reports, warehouse load and chat alerts."""
    daily = read_daily(spark, sf_dir)
    narratives = read_table(spark, sf_dir, "narratives")
    context = scheduled.RunContext(
        daily, new_scratch_path(spark, "weekly"), as_of, narratives
    )
    return scheduled.run_weekly(context)


def monthly_report_run(
    spark: SparkSession, sf_dir: str, as_of: date = MONTHLY_AS_OF
) -> DataFrame:
    """Run the first-of-month pipeline: scores, reports, warehouse load and emails."""
    daily = read_daily(spark, sf_dir)
    narratives = read_table(spark, sf_dir, "narratives")
    context = scheduled.RunContext(
        daily, new_scratch_path(spark, "monthly"), as_of, narratives
    )
    result = scheduled.run_monthly(context, read_table(spark, sf_dir, "subscriptions"))
    return result.select("product", "score_rows", "insight_rows", *_EMAIL)


def _cancel_export(written: int, total: int) -> None:
    raise CancelledError(f"called off after {written} of {total} files")
