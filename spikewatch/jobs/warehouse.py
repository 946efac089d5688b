"""Jobs that rebuild the warehouse and run its data quality checks.

A rebuild writes to a draft directory and publishes only complete tables, so a failure leaves the
last successful version in place. Row and null counts are collected during each write and stored in
the table's metadata.

The monthly facts are bucketed by series, so scoring, history statistics and their join with the
facts all run without shuffling the facts. If other consumers only read recent data, pass
``partition_by=["issue_year"]`` instead: there are few enough years to write without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators import warehouse as layers
from spikewatch.operators.monitor import mtd_analysis_of_facts
from spikewatch.operators.quality import TableChecks, NullCounter, quality_report
from spikewatch.session import get_shuffle_partitions
from spikewatch.settings import (
    SERIES_KEYS,
    DEFAULT_SETTINGS,
    STANDARD_WINDOWS,
    MonitorSettings,
)
from spikewatch.sources import schemas, tables
from spikewatch.sources.bucketed import read_bucketed, write_bucketed
from spikewatch.sources.csv_files import read_scores_csv, write_csv
from spikewatch.sources.folders import join_path, is_complete, mark_complete
from spikewatch.sources.releases import current, previous, release

logger = logging.getLogger(__name__)

STAGING_VIEW = "staged_daily_issues"
FACTS_TABLE = "monthly_facts"
SCORES_TABLE = "current_scores"
INSIGHTS_TABLE = "insights"

NOT_NULL_COLUMNS = {
    "staging": schemas.DAILY_COLUMNS,
    "monthly": ("total_issues", *SERIES_KEYS),
    "insights": SERIES_KEYS,
}

# For each staging column, the number of nulls among the source rows of one fact row.
_STAGING_NULL_COUNT_EXPRS = {
    "issue_date": "IF(issue_year IS NULL, source_rows, 0)",
    "product": "IF(product IS NULL, source_rows, 0)",
    "issue_type": "IF(issue_type IS NULL, source_rows, 0)",
    "issue_count": "source_rows - counted_rows",
}


class Warehouse(NamedTuple):
    """The three warehouse layers and, after a rebuild, the null counts of their checked columns."""

    staging: DataFrame
    monthly: DataFrame
    insights: DataFrame
    nulls: Mapping[str, Mapping[str, int]] | None = None


class DataQualityError(Exception):
    """Raised when at least one data quality check fails."""


class RebuildError(Exception):
    """Raised when a rebuild fails at ``layer``, leaving the published tables unchanged.

    ``__cause__`` holds the original exception.
    """

    def __init__(self, layer: str, cause: Exception) -> None:
        super().__init__(
            f"the rebuild stopped at {layer}, and the last good tables stay: {cause}"
        )
        self.layer = layer


def publish_staging(daily: DataFrame) -> DataFrame:
    """Publish the staging layer as the view :data:`STAGING_VIEW`."""
    return tables.publish_view(layers.stage_daily(daily), STAGING_VIEW)


def build_warehouse(
    daily: DataFrame,
    scores: str | None,
    warehouse: str,
    as_of: date,
    partition_by: Sequence[str] = (),
    accepted: Mapping[str, DataFrame] | None = None,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    max_loss: float | None = None,
) -> Warehouse:
    """Rebuild all layers from one scan of the daily counts, and publish both tables atomically.

    Args:
        daily: The daily counts.
        scores: The directory of the monitor's score CSV. If ``None``, the new facts are scored and
            the CSV is stored in ``warehouse/current_scores``.
        warehouse: The directory of the warehouse tables.
        as_of: The run date.
        partition_by: Columns to partition both tables by.
        accepted: The accepted values of each key column. If set, all data quality checks must pass
            before the tables are published.
        settings: The monitor's settings, used if the scores have to be computed.
        max_loss: If set, the rebuild must pass :func:`require_row_loss_within_limit`.

    Raises:
        RebuildError: A layer or a check failed. Downstream layers were skipped.
    """
    spark = daily.sparkSession
    with release(spark, warehouse) as draft_dir:
        with _track_layer_build("staging"):
            staging = publish_staging(daily)
        with _track_layer_build(FACTS_TABLE):
            windows = () if scores else settings.active_windows(as_of)
            null_counts = _write_facts(staging, draft_dir, partition_by, windows)
            if max_loss is not None:
                require_row_loss_within_limit(
                    stored_monthly_facts(spark, draft_dir), warehouse, max_loss
                )
        if not scores:
            with _track_layer_build(SCORES_TABLE):
                scores, facts = join_path(
                    draft_dir, SCORES_TABLE
                ), stored_monthly_facts(spark, draft_dir, windows)
                write_csv(mtd_analysis_of_facts(facts, as_of, settings), scores)
        with _track_layer_build(INSIGHTS_TABLE):
            monthly = stored_monthly_facts(spark, draft_dir)
            null_counts |= _write_insights(
                monthly, scores, draft_dir, as_of, partition_by
            )
        if accepted is not None:
            with _track_layer_build("checks"):
                draft_layers = Warehouse(
                    staging, monthly, stored_insights(spark, draft_dir), null_counts
                )
                require_checks_passed(check_warehouse(draft_layers, accepted))
    monthly = stored_monthly_facts(spark, warehouse)
    return Warehouse(staging, monthly, stored_insights(spark, warehouse), null_counts)


def rebuild_monthly_facts(
    staging: DataFrame,
    warehouse: str,
    partition_by: Sequence[str] = (),
    windows: Sequence[int] = (),
) -> DataFrame:
    """Rebuild only ``warehouse/monthly_facts``, including sums for any extra ``windows``."""
    with release(staging.sparkSession, warehouse) as draft_dir:
        _write_facts(staging, draft_dir, partition_by, windows)
    return stored_monthly_facts(staging.sparkSession, warehouse)


def rebuild_insights(
    monthly: DataFrame,
    scores: str,
    warehouse: str,
    as_of: date,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rebuild only ``warehouse/insights``, using the score CSV in the ``scores`` directory."""
    with release(monthly.sparkSession, warehouse) as draft_dir:
        _write_insights(monthly, scores, draft_dir, as_of, partition_by)
    return stored_insights(monthly.sparkSession, warehouse)


def stored_monthly_facts(
    spark: SparkSession, warehouse: str, windows: Sequence[int] = ()
) -> DataFrame:
    """Read the monthly facts of the last successful rebuild, with any requested ``windows`` it stored."""
    return _read_facts(
        spark,
        tables.resolve_committed_path(spark, join_path(warehouse, FACTS_TABLE)),
        windows,
    )


def diff_last_rebuild(spark: SparkSession, warehouse: str) -> DataFrame:
    """Diff the facts of the last successful rebuild against the previous version.

    If no previous version is retained, every row is reported as added.
    """
    facts = stored_monthly_facts(spark, warehouse)
    previous_path = previous(spark, join_path(warehouse, FACTS_TABLE))
    return layers.diff_facts(
        _read_facts(spark, previous_path) if previous_path else facts.limit(0), facts
    )


def stored_insights(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the insights of the last successful rebuild."""
    return tables.read_committed_table(
        spark, join_path(warehouse, INSIGHTS_TABLE), schemas.INSIGHTS_SCHEMA
    )


def served_as_of(spark: SparkSession, warehouse: str) -> date:
    """Return the run date of the last successful rebuild."""
    return date.fromisoformat(
        tables.read_table_metadata(spark, join_path(warehouse, INSIGHTS_TABLE))["as_of"]
    )


def open_warehouse(daily: DataFrame, warehouse: str) -> Warehouse:
    """Return the layers of the last successful rebuild. Raises if a table was never fully built."""
    spark = daily.sparkSession
    monthly = stored_monthly_facts(spark, warehouse)
    insights = stored_insights(spark, warehouse)
    return Warehouse(publish_staging(daily), monthly, insights)


def check_warehouse(
    warehouse_layers: Warehouse, accepted: Mapping[str, DataFrame]
) -> DataFrame:
    """Run every declared column check; ``accepted`` lists the accepted values of each key column.

    A freshly built warehouse already has null counts, and its facts contain the same keys as its
    staging rows, so only those keys are read again. One returned by :func:`open_warehouse` is
    scanned in full.
    """
    null_counts = warehouse_layers.nulls or {}
    staging_source = (
        warehouse_layers.monthly if null_counts else warehouse_layers.staging
    )
    dfs_by_layer = {
        "staging": staging_source,
        "monthly": warehouse_layers.monthly,
        "insights": warehouse_layers.insights,
    }
    accepted_by_layer = {"staging": accepted}
    return quality_report(
        {
            layer: (
                dfs_by_layer[layer],
                TableChecks(
                    columns,
                    accepted_by_layer.get(layer, {}),
                    null_counts.get(layer, {}),
                ),
            )
            for layer, columns in NOT_NULL_COLUMNS.items()
        }
    )


def require_checks_passed(report: DataFrame) -> None:
    """Raise :class:`DataQualityError` listing the failed checks, if the quality report has any."""
    failed_checks = report.filter("NOT passed").collect()
    if failed_checks:
        messages = (
            f"{row.model}.{row.column_name} {row.check_name}: {row.failures} failure(s)"
            for row in failed_checks
        )
        raise DataQualityError("\n".join(sorted(messages)))


def require_row_loss_within_limit(
    new_facts: DataFrame, warehouse: str, max_loss: float
) -> None:
    """Raise :class:`DataQualityError` if the fraction of published rows lost exceeds ``max_loss``.

    An empty or truncated feed passes every column check and would look like a month with few
    issues. Rows are matched by month and series, so added rows can't offset missing ones. The
    first build always passes.
    """
    spark = new_facts.sparkSession
    if not is_complete(spark, current(spark, join_path(warehouse, FACTS_TABLE))):
        return
    published_facts = stored_monthly_facts(spark, warehouse)
    removed_count = (
        layers.diff_facts(published_facts, new_facts)
        .filter("change = 'removed'")
        .count()
    )
    if removed_count and removed_count > max_loss * (
        published_count := published_facts.count()
    ):
        raise DataQualityError(
            f"the new facts lack {removed_count} of the {published_count} rows that are served"
        )


@contextmanager
def _track_layer_build(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as cause:
        raise RebuildError(name, cause) from cause
    logger.info("%s drafted", name)


def _read_facts(
    spark: SparkSession, path: str, windows: Sequence[int] = ()
) -> DataFrame:
    metadata = tables.read_table_metadata(spark, path)
    extra_windows = (days for days in metadata.get("windows", ()) if days in windows)
    column_defs = [
        schemas.MONTHLY_FACTS_SCHEMA,
        *(f"{layers.bucket_column(days)} BIGINT" for days in extra_windows),
    ]
    if metadata.get("buckets"):
        return read_bucketed(
            spark, path, ", ".join(column_defs), SERIES_KEYS, metadata["buckets"]
        )
    return spark.read.schema(", ".join(column_defs)).parquet(path)


def _write_facts(
    staging: DataFrame,
    draft_dir: str,
    partition_by: Sequence[str],
    windows: Sequence[int],
) -> dict[str, dict[str, int]]:
    spark = staging.sparkSession
    path = join_path(draft_dir, FACTS_TABLE)
    count_exprs = [
        F.expr("count(*) AS source_rows"),
        F.expr("count(issue_count) AS counted_rows"),
    ]
    facts = layers.monthly_facts(staging, extra=count_exprs, windows=windows)
    num_buckets = None if partition_by else get_shuffle_partitions(spark)
    if num_buckets:
        facts = facts.repartition(num_buckets, *SERIES_KEYS)
    staging_counter = NullCounter(_STAGING_NULL_COUNT_EXPRS)
    monthly_counter = NullCounter.of(NOT_NULL_COLUMNS["monthly"])
    facts = monthly_counter.watch(staging_counter.watch(facts)).drop(
        "source_rows", "counted_rows"
    )
    if num_buckets:
        write_bucketed(facts, path, SERIES_KEYS, num_buckets)
        mark_complete(spark, path)
    else:
        tables.write_new_table(facts, path, partition_by)
    extra_windows = sorted(set(windows) - set(STANDARD_WINDOWS))
    tables.write_table_metadata(
        spark,
        path,
        rows=monthly_counter.rows,
        nulls=monthly_counter.nulls,
        buckets=num_buckets,
        windows=extra_windows,
    )
    return {"staging": staging_counter.nulls, "monthly": monthly_counter.nulls}


def _write_insights(
    monthly: DataFrame,
    scores: str,
    draft_dir: str,
    as_of: date,
    partition_by: Sequence[str],
) -> dict[str, dict[str, int]]:
    spark = monthly.sparkSession
    path = join_path(draft_dir, INSIGHTS_TABLE)
    insights = layers.insights(monthly, read_scores_csv(spark, scores), as_of)
    counter = NullCounter.of(NOT_NULL_COLUMNS["insights"])
    tables.write_new_table(counter.watch(insights), path, partition_by)
    tables.write_table_metadata(
        spark, path, as_of=as_of.isoformat(), rows=counter.rows, nulls=counter.nulls
    )
    return {"insights": counter.nulls}
