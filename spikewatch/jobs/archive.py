"""Report archive for all runs, with at most one plain text file per run date and product."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators import briefings
from spikewatch.sources.report_files import (
    audit_report_texts,
    export_report_texts,
    read_report_folder,
)
from spikewatch.sources.tables import write_table
from spikewatch.sources.text_files import ProgressCallback

logger = logging.getLogger(__name__)


class ArchiveIntegrityError(Exception):
    """Raised when archived files fail the integrity check."""


def log_progress(written: int, total: int) -> None:
    """Log export progress."""
    logger.info("%d of %d report file(s) written", written, total)


def archive_reports(reports_df: DataFrame, archive_path: str) -> None:
    """Archive saved reports, replacing all existing reports for their run dates.

    Reports are deduplicated by run date and product, keeping the greatest ``file_path``.
    """
    latest_df = reports_df.groupBy("run_date", "product").agg(
        F.expr("max(struct(file_path, report_text)) AS file")
    )
    export_report_texts(
        latest_df.select("*", "file.*"), archive_path, on_progress=log_progress
    )


def rerun_reports(
    scores_df: DataFrame,
    narratives_df: DataFrame,
    products_df: DataFrame,
    archive_path: str,
    as_of: date,
    on_progress: ProgressCallback = log_progress,
) -> None:
    """Regenerate one date's reports for the products in ``products_df`` that have scores.

    The result replaces all archived reports for that date, even if it is empty; other dates are
    unaffected. If the rerun fails or is interrupted, by ``on_progress`` or externally, the previous
    reports are preserved.
    """
    product_scores_df = scores_df.join(products_df, "product", "left_semi")
    documents_df = briefings.report_documents(
        product_scores_df, briefings.latest_narratives(narratives_df, as_of), as_of
    )
    export_report_texts(
        to_report_files(documents_df), archive_path, [as_of], on_progress
    )


def to_report_files(documents_df: DataFrame) -> DataFrame:
    """Convert report documents to the ``report_files`` table schema."""
    return documents_df.selectExpr(
        "concat(run_date, '/', product, '.txt') AS file_path",
        "product",
        "run_date",
        "concat(report_head, spike_table) AS report_text",
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read each archived report's ``run_date``, ``product``, full ``report_text`` and ``narrative``."""
    reports_df = read_report_folder(spark, archive_path).select(
        "run_date", "product", "report_text"
    )
    return reports_df.withColumn("narrative", briefings.parse_narrative("report_text"))


def audit_archive(spark: SparkSession, archive_path: str, audit_path: str) -> DataFrame:
    """Write each file's status (intact, altered, missing or stray) to a table at ``audit_path``."""
    return write_table(audit_report_texts(spark, archive_path), audit_path)


def require_intact(audit_df: DataFrame) -> None:
    """Raise :class:`ArchiveIntegrityError` with file counts by status if any file is not intact."""
    failure_counts = (
        audit_df.filter("status != 'intact'").groupBy("status").count().collect()
    )
    if failure_counts:
        raise ArchiveIntegrityError(
            ", ".join(f"{count} {status}" for status, count in sorted(failure_counts))
        )
