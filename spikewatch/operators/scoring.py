"""Core scoring pipeline: daily rows -> monthly window sums -> baselines -> z-scores.

Scoring takes one scan and two shuffles. The first shuffle follows a map-side aggregation, so even a
skewed series with a third of the input emits only one row per month from each task. The second
co-locates each series' few monthly rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spikewatch.functions import baseline
from spikewatch.functions.arrays import timeline
from spikewatch.functions.keys import all_not_null
from spikewatch.functions.months import month_no
from spikewatch.functions.rounding import round_half_even
from spikewatch.settings import MonitorSettings

STATISTIC_COLUMNS = ("hist_mean", "hist_std", "z_score", "is_spike")


def sum_column(days: int) -> str:
    """Return the name of the :func:`window_sums` column for the sum of days 1 to ``days``."""
    return f"days_{days}"


def months_with_history(months: Sequence[int], history_months: int) -> range:
    """Return the range of months whose counts are needed to score ``months``."""
    return range(min(months) - history_months, max(months) + 1)


def window_sums(
    daily: DataFrame, keys: Sequence[str], months: range, windows: Sequence[int]
) -> DataFrame:
    """Sum days 1 to n per series and month, with one :func:`sum_column` per window.

    Rows with a null date or outside ``months`` are grouped under a null ``month_no`` rather than
    dropped, so that a series with no recent data is still scored. ``first_seen`` is the earliest
    date in each group.
    """
    if not isinstance(daily.schema["issue_count"].dataType, IntegralType):
        raise TypeError(
            "issue_count must hold whole numbers; warehouse.stage_daily rounds others"
        )
    with_date_parts_df = daily.withColumns(
        {"row_month": month_no("issue_date"), "row_day": F.dayofmonth("issue_date")}
    )
    month_expr = F.expr(
        f"IF(row_month >= {months[0]} AND row_month <= {months[-1]}, row_month, NULL)"
    )
    sum_exprs = [
        F.expr(
            f"sum(IF(row_day <= {days}, coalesce(issue_count, 0), 0)) AS {sum_column(days)}"
        )
        for days in windows
    ]
    return with_date_parts_df.groupBy(*keys, month_expr.alias("month_no")).agg(
        F.expr("min(issue_date) AS first_seen"), *sum_exprs
    )


def roll_up_sums(
    sums_df: DataFrame, keys: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Aggregate :func:`window_sums` output to one row per month and value of ``keys``."""
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}") for column in map(sum_column, windows)
    ]
    return sums_df.groupBy(*keys, "month_no").agg(
        F.expr("min(first_seen) AS first_seen"), *sum_exprs
    )


def unpivot_window_sums(sums_df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Unpivot the sum columns of :func:`window_sums` into rows of ``window_days`` and ``count``."""
    stack_args = ", ".join(f"{days}L, {sum_column(days)}" for days in windows)
    unpivoted_df = sums_df.selectExpr(
        "*", f"stack({len(windows)}, {stack_args}) AS (window_days, count)"
    )
    return unpivoted_df.drop(*map(sum_column, windows))


def build_timelines(
    daily: DataFrame, keys: Sequence[str], months: range, windows: Sequence[int]
) -> DataFrame:
    """Return one row per series and ``window_days``, with ``counts`` for ``months``, oldest first."""
    sums_df = window_sums(daily, keys, months, windows).repartition(*keys)
    grouped = unpivot_window_sums(sums_df, windows).groupBy(*keys, "window_days")
    return grouped.agg(F.expr(timeline("count", "month_no", months)).alias("counts"))


def baselines(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    history_lengths: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's ``current_count`` and baseline, with one row per history length.

    Args:
        counts_df: At most one ``count`` per group and ``months_back``, where 0 is the scored month.
            Missing months count as 0, and months outside the history are ignored.
        group_cols: The columns that identify one comparison, such as a series and a window.
        history_lengths: The history lengths to compare with, in months.
        extra_aggs: Additional aggregates over each group's rows.

    Returns:
        ``group_cols``, ``current_count`` and the columns of :mod:`spikewatch.functions.baseline`.
    """

    def build_baseline_struct(months: int) -> Column:
        hist_count_sql = (
            f"IF(months_back >= 1 AND months_back <= {months}, coalesce(count, 0L), 0L)"
        )
        return F.struct(
            F.expr(f"{months}L AS hist_months"),
            F.expr(f"sum({hist_count_sql}) AS hist_total"),
            baseline.scaled_variance(hist_count_sql, months).alias("hist_spread"),
        )

    aggregated_df = counts_df.groupBy(*group_cols).agg(
        F.expr(
            "coalesce(sum(count) FILTER (WHERE months_back = 0), 0) AS current_count"
        ),
        F.array(*map(build_baseline_struct, history_lengths)).alias("baselines"),
        *extra_aggs,
    )
    return aggregated_df.selectExpr("* EXCEPT (baselines)", "inline(baselines)")


def with_z_scores(baselines_df: DataFrame, threshold: float | str) -> DataFrame:
    """Add the unrounded :data:`STATISTIC_COLUMNS` to the output of :func:`baselines`."""
    return (
        baselines_df.withColumns(
            {
                "hist_mean": baseline.baseline_mean(),
                "hist_std": F.coalesce(baseline.baseline_std(), F.lit(0.0)),
            }
        )
        .withColumn(
            "z_score", baseline.z_score("current_count", "hist_mean", "hist_std")
        )
        .withColumn("is_spike", baseline.meets_threshold(threshold))
    )


def score_cases(
    counts_df: DataFrame, group_cols: Sequence[str], settings: MonitorSettings
) -> DataFrame:
    """Compute unrounded scores per group. See :func:`baselines` for the input format."""
    return with_z_scores(
        baselines(counts_df, group_cols, [settings.history_months]), settings.threshold
    )


def score_scenarios(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    scenarios: Sequence[str],
    settings: MonitorSettings,
) -> DataFrame:
    """Apply :func:`score_cases` to several count columns at once, then :func:`pivot_scores`."""
    stack_args = ", ".join(f"'{name}', {name}" for name in scenarios)
    unpivoted_df = counts_df.select(
        *group_cols,
        "months_back",
        F.expr(f"stack({len(scenarios)}, {stack_args}) AS (scenario, count)"),
    )
    scores_df = score_cases(unpivoted_df, [*group_cols, "scenario"], settings)
    return pivot_scores(
        scores_df, group_cols, {name: f"scenario = '{name}'" for name in scenarios}
    )


def pivot_scores(
    scores_df: DataFrame, group_cols: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per group, with ``<name>_count``, ``<name>_z`` and ``<name>_spike`` columns.

    ``conditions`` maps each name to a SQL predicate that selects one of the group's scores.
    """
    columns_by_suffix = {"count": "current_count", "z": "z_score", "spike": "is_spike"}
    return scores_df.groupBy(*group_cols).agg(
        *(
            F.expr(f"max({column}) FILTER (WHERE {condition}) AS {name}_{suffix}")
            for name, condition in conditions.items()
            for suffix, column in columns_by_suffix.items()
        )
    )


def score_sums(
    sums_df: DataFrame, month: int, windows: Sequence[int], settings: MonitorSettings
) -> DataFrame:
    """Compute one month's unrounded scores per series and window from :func:`window_sums`."""
    counts_df = unpivot_window_sums(sums_df.repartition(*settings.keys), windows)
    lagged_df = counts_df.withColumn("months_back", F.expr(f"{month} - month_no"))
    return score_cases(lagged_df, [*settings.keys, "window_days"], settings)


def month_sums(
    daily: DataFrame, month: int, windows: Sequence[int], settings: MonitorSettings
) -> DataFrame:
    """Return the :func:`window_sums` needed to score one month.

    All windows in ``settings`` are included, so that runs in the same month have the same query
    plan and can share its cache. Without a cache, Spark prunes the unused sum columns.
    """
    required_months = months_with_history([month], settings.history_months)
    return window_sums(
        daily, settings.keys, required_months, sorted({*settings.windows, *windows})
    )


def score_month(
    daily: DataFrame, month: int, windows: Sequence[int], settings: MonitorSettings
) -> DataFrame:
    """Compute one month's unrounded scores per series and window from the daily counts."""
    return score_sums(
        month_sums(daily, month, windows, settings), month, windows, settings
    )


def drop_null_keys(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return daily.filter(all_not_null(keys))


def mask_null_key_counts(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null out the counts of rows with a null key, so their series is reported but never spikes."""
    return daily.withColumn(
        "issue_count", F.when(all_not_null(keys), F.col("issue_count"))
    )


def to_published_scores(scores_df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Round scores and select the output schema for files and reports, with ``leading_cols`` first.

    ``is_spike`` is still based on the unrounded z-score, so 1.996 is shown as 2.0 but not flagged.
    """
    pct_above_mean = baseline.pct_above_mean("current_count", "hist_mean")
    return scores_df.withColumn("pct_above_mean", pct_above_mean).select(
        *leading_cols,
        "window_days",
        "current_count",
        *(
            round_half_even(name, 2).alias(name)
            for name in ("hist_mean", "hist_std", "z_score")
        ),
        round_half_even("pct_above_mean", 1).alias("pct_above_mean"),
        "is_spike",
    )
