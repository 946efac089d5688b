"""The month-to-date monitor for one as-of date, and the views that explain its scores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.arrays import timeline
from spikewatch.functions.baseline import meets_threshold
from spikewatch.functions.keys import all_not_null
from spikewatch.functions.months import month_index, trailing_months
from spikewatch.operators import scoring
from spikewatch.operators.joins import lookup_join
from spikewatch.operators.periods import filter_months
from spikewatch.operators.warehouse import bucket_column
from spikewatch.settings import (
    SERIES_KEYS,
    DEFAULT_SETTINGS,
    FULL_MONTH_DAYS,
    MonitorSettings,
)
from spikewatch.sources.scratch import cached


def mtd_analysis(
    daily: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    known_series: DataFrame | None = None,
) -> DataFrame:
    """Score every series' month-to-date counts against the same days of earlier months.

    Args:
        daily: ``issue_date``, the key columns and an integer ``issue_count``. Rows may be
            sparse; rows with the same series and date are summed.
        as_of: The run date. It is treated as complete, and later rows are ignored.
        settings: Keys, windows, history length and threshold.
        known_series: The series to report even if they have no recent rows. Without this list,
            all dates are scanned to find them; with it, only the scored month and its history.

    Returns:
        One row per series and active window, with the columns in ``schemas.SCORE_COLUMNS``.
    """
    keys = settings.keys
    if known_series is not None:
        months = trailing_months(as_of, settings.history_months + 1)
        daily = filter_months(daily, months).unionByName(
            known_series.select(*keys), allowMissingColumns=True
        )
    return scoring.to_published_scores(
        _score_as_of(scoring.mask_null_key_counts(daily, keys), as_of, settings), keys
    )


@contextmanager
def shared_scan(
    daily: DataFrame, as_of: date, settings: MonitorSettings = DEFAULT_SETTINGS
) -> Iterator[None]:
    """Cache monthly sums so :func:`mtd_analysis` runs in ``as_of``'s month scan ``daily`` once.

    The cache lasts for the ``with`` block. Runs for other months, or for dates before the first
    window is complete, scan ``daily`` separately.
    """
    counts = scoring.mask_null_key_counts(daily, settings.keys)
    sums = scoring.month_sums(counts, month_index(as_of), settings.windows, settings)
    with cached(sums.repartition(*settings.keys)):
        yield


def mtd_analysis_of_facts(
    monthly: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Compute the :func:`mtd_analysis` result from the monthly fact table instead of daily rows.

    If merges keep the fact table up to date, a run doesn't need to scan the daily rows at all.
    ``daily`` is required only for windows with no bucket column, such as the day 1 window.
    """
    keys = settings.keys
    windows = settings.active_windows(as_of)
    if missing_windows := [
        days for days in windows if bucket_column(days) not in monthly.columns
    ]:
        if daily is None:
            raise ValueError(
                f"the monthly facts hold no sums over {missing_windows} days"
            )
        return mtd_analysis(daily, as_of, settings)
    sums = monthly.select(
        *keys,
        F.expr("issue_year * 12 + issue_month - 1 AS month_no"),
        *(
            F.when(all_not_null(keys), F.col(bucket_column(days))).alias(
                scoring.sum_column(days)
            )
            for days in windows
        ),
    )
    return scoring.to_published_scores(
        scoring.score_sums(sums, month_index(as_of), windows, settings), keys
    )


def build_baseline_matrix(
    daily: DataFrame, as_of: date, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each score's historical ``window_count`` per ``months_back``, starting at 1."""
    keys = settings.keys
    windows = settings.active_windows(as_of)
    baseline_months = trailing_months(as_of, settings.history_months + 1)[:-1]
    return (
        scoring.build_timelines(
            scoring.mask_null_key_counts(daily, keys), keys, baseline_months, windows
        )
        .selectExpr("*", "posexplode(counts) AS (position, window_count)")
        .withColumn("months_back", F.expr(f"{len(baseline_months)}L - position"))
        .select(*keys, "window_days", "months_back", "window_count")
    )


def score_closed_month(
    daily: DataFrame, month: date, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score a closed month's ``month_total`` against earlier full months, without rounding."""
    valid_rows = scoring.drop_null_keys(daily, settings.keys)
    scores = scoring.score_month(
        valid_rows, month_index(month), [FULL_MONTH_DAYS], settings
    )
    month_total = F.expr("current_count AS month_total")
    return scores.select(*settings.keys, month_total, *scoring.STATISTIC_COLUMNS)


def score_with_line_thresholds(
    daily: DataFrame,
    products: DataFrame,
    thresholds: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag each series against both its product line's threshold and the standard threshold.

    Products without a line, and lines without a threshold, fall back to the standard threshold.
    """
    product_thresholds = lookup_join(products, thresholds, ["product_line"])
    return (
        _score_as_of(scoring.drop_null_keys(daily, settings.keys), as_of, settings)
        .withColumnRenamed("is_spike", "is_standard_spike")
        .join(product_thresholds, "product", "left")
        .fillna({"z_threshold": settings.threshold})
        .withColumn("is_spike", meets_threshold("z_threshold"))
        .select(
            *settings.keys,
            "window_days",
            "product_line",
            "z_threshold",
            "z_score",
            "is_spike",
            "is_standard_spike",
        )
    )


def score_rollups(
    daily: DataFrame,
    products: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each product, product line and issue type, and the company total, without rounding.

    Daily rows are aggregated per product and per issue type in one scan. Product line and company
    totals are rolled up from those monthly sums, so ``products`` is never joined to daily rows.
    """
    group_keys = ("rollup_level", "group_name")
    windows = settings.active_windows(as_of)
    months = trailing_months(as_of, settings.history_months + 1)
    lower_levels = scoring.drop_null_keys(daily, SERIES_KEYS).selectExpr(
        "issue_date",
        "issue_count",
        "stack(2, 'product', product, 'issue_type', issue_type) AS (level, name)",
    )
    product_lines = products.selectExpr(
        "'product' AS level", "product AS name", "product_line"
    )
    all_levels = (
        scoring.window_sums(lower_levels, ["level", "name"], months, windows)
        .join(product_lines, ["level", "name"], "left")
        .selectExpr(
            "*",
            """stack(2, level, name, IF(level = 'product', 'product_line', 'all'), product_line)
               AS (rollup_level, group_name)""",
        )
    )
    sums = scoring.roll_up_sums(all_levels, group_keys, windows)
    scores = scoring.score_sums(
        sums, months[-1], windows, replace(settings, keys=group_keys)
    )
    return scores.select(
        *group_keys, "window_days", "current_count", *scoring.STATISTIC_COLUMNS
    )


def spike_drilldown(
    daily: DataFrame, as_of: date, settings: MonitorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count, running total and baseline running total per spiking series and MTD day.

    Rows are aggregated by day before the join to spiking series, so a hot key doesn't cause skew.
    """
    keys = list(settings.keys)
    last_day = settings.widest_window(as_of)
    months = trailing_months(as_of, settings.history_months + 1)
    month_start_sql = f"DATE '{as_of.replace(day=1)}'"
    recent = (
        scoring.drop_null_keys(daily, keys)
        .transform(filter_months, months)
        .filter(f"day(issue_date) <= {last_day}")
    )
    spikes = _score_as_of(recent, as_of, settings).filter("is_spike")

    day_numbers = range(1, last_day + 1)
    current_sql, history_sql = (
        timeline(column, "day_no", day_numbers) for column in ("present", "past")
    )
    day_counts = (
        recent.groupBy(*keys, F.expr("day(issue_date) AS day_no"))
        .agg(
            F.expr(
                f"sum(issue_count) FILTER (WHERE issue_date >= {month_start_sql}) AS present"
            ),
            F.expr(
                f"sum(issue_count) FILTER (WHERE issue_date < {month_start_sql}) AS past"
            ),
        )
        .repartition(*keys)
        .join(spikes.select(*keys).distinct(), keys)
        .groupBy(*keys)
        .agg(F.expr(f"{current_sql} AS present"), F.expr(f"{history_sql} AS past"))
        .selectExpr("*", "posexplode(present) AS (days_in, day_count)")
        .select(
            *keys,
            F.expr(f"date_add({month_start_sql}, days_in) AS issue_date"),
            "day_count",
            F.expr("past[days_in] AS past_count"),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("issue_date")
    return day_counts.withColumns(
        {
            "running_count": F.sum("day_count").over(running_window),
            "usual_running_count": F.sum("past_count").over(running_window)
            / settings.history_months,
        }
    ).drop("past_count")


def _score_as_of(daily: DataFrame, as_of: date, settings: MonitorSettings) -> DataFrame:
    return scoring.score_month(
        daily, month_index(as_of), settings.active_windows(as_of), settings
    )
