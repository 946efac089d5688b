"""The three warehouse layers: staging, monthly facts and insights."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spikewatch.functions import baseline
from spikewatch.functions.months import month_index, month_label
from spikewatch.functions.rounding import round_half_away
from spikewatch.operators.ordering import number_rows
from spikewatch.settings import SERIES_KEYS, STANDARD_WINDOWS


def bucket_column(days: int) -> str:
    """Return the name of the monthly fact column that sums days 1 to ``days``."""
    return f"issues_day_01_{days:02d}"


MONTH_COLUMNS = ("issue_year", "issue_month")
TOTAL_COLUMNS = ("total_issues", *map(bucket_column, STANDARD_WINDOWS))
HISTORY_COLUMNS = (
    "avg_monthly_issues",
    "stddev_monthly_issues",
    "max_monthly_issues",
    "min_monthly_issues",
)


def stage_daily(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Cast the daily rows to the staging schema and add year, month and day columns.

    No row is dropped or merged. Fractional counts are rounded half to even, because a plain cast
    would truncate them.
    """
    is_integral = isinstance(daily.schema["issue_count"].dataType, IntegralType)
    count_expr = "issue_count" if is_integral else "rint(issue_count)"
    return daily.withColumn("issue_date", F.expr("date(issue_date)")).select(
        "issue_date",
        F.expr("bigint(year(issue_date)) AS issue_year"),
        F.expr("bigint(month(issue_date)) AS issue_month"),
        F.expr("bigint(day(issue_date)) AS issue_day"),
        *keys,
        F.expr(f"int({count_expr}) AS issue_count"),
    )


def monthly_facts(
    staged: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    extra: Sequence[Column] = (),
    windows: Sequence[int] = (),
) -> DataFrame:
    """Aggregate each series by observed month into a total, cumulative buckets and a date range.

    The same pass computes the ``extra`` aggregates and buckets for any additional ``windows``.
    """
    bucket_aggs = [
        F.expr(f"sum(IF(issue_day <= {days}, issue_count, 0)) AS {bucket_column(days)}")
        for days in dict.fromkeys([*STANDARD_WINDOWS, *windows])
    ]
    facts = staged.groupBy(*MONTH_COLUMNS, *keys).agg(
        F.expr("sum(issue_count) AS total_issues"),
        *bucket_aggs,
        F.expr("min(issue_date) AS month_start"),
        F.expr("max(issue_date) AS month_end_observed"),
        *extra,
    )
    return _with_month_label(facts)


def combine_facts(
    partial_facts: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Merge the partial monthly facts of separate loads into one row per month and series."""
    facts = partial_facts.groupBy(*MONTH_COLUMNS, *keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS),
        F.expr("min(month_start) AS month_start"),
        F.expr("max(month_end_observed) AS month_end_observed"),
        *extra,
    )
    return _with_month_label(facts)


def diff_facts(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each month and series whose totals differ between two versions of the facts.

    Both the monthly total and the cumulative buckets are compared. ``change`` is ``added``,
    ``removed`` or ``restated``. Union and aggregation match null keys to each other while avoiding
    the shuffle that a null-safe join would need for identically bucketed tables.
    """
    # A union preserves its inputs' partitioning only for columns without a table qualifier.
    grain = {
        f"grain_{i}": F.col(name) for i, name in enumerate([*MONTH_COLUMNS, *keys])
    }
    old, new = (
        facts.withColumns(grain).select(*grain, F.struct(*TOTAL_COLUMNS).alias(version))
        for facts, version in ((before, "old"), (after, "new"))
    )
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*grain)
    paired = grouped.agg(F.max("old"), F.max("new")).toDF(
        *MONTH_COLUMNS, *keys, "old", "new"
    )
    return paired.filter("old IS DISTINCT FROM new").selectExpr(
        *MONTH_COLUMNS,
        *keys,
        "nvl2(old, nvl2(new, 'restated', 'removed'), 'added') AS change",
        "old.total_issues AS issues_before",
        "new.total_issues AS issues_after",
    )


def exclude_current_month(
    monthly: DataFrame, as_of: date, history_months: int | None = None
) -> DataFrame:
    """Drop the facts of the as-of month and those with a null month.

    If ``history_months`` is given, keep only that many months before the as-of month.
    """
    months_back = _months_back(as_of)
    return monthly.filter(
        months_back != 0
        if history_months is None
        else months_back.between(1, history_months)
    )


def history_stats(
    monthly: DataFrame,
    as_of: date,
    keys: Sequence[str] = SERIES_KEYS,
    history_months: int | None = None,
) -> DataFrame:
    """Compute summary statistics of each series' monthly totals, excluding the current month.

    Unlike the monitor's baseline, this skips months without counts instead of zero-filling them,
    and the standard deviation of a single month is null.
    """
    totals = (
        exclude_current_month(monthly, as_of, history_months)
        .groupBy(*keys)
        .agg(
            F.expr("count(total_issues) AS hist_months"),
            F.expr("sum(total_issues) AS hist_total"),
            baseline.scaled_variance("total_issues", "count(total_issues)").alias(
                "hist_spread"
            ),
            F.expr("max(total_issues) AS max_monthly_issues"),
            F.expr("min(total_issues) AS min_monthly_issues"),
        )
    )
    return (
        totals.withColumns(
            {"mean": baseline.baseline_mean(), "std": baseline.baseline_std()}
        )
        .withColumns(
            {
                "avg_monthly_issues": round_half_away("mean", 2),
                "stddev_monthly_issues": round_half_away("std", 2),
            }
        )
        .select(*keys, *HISTORY_COLUMNS)
    )


def join_history(
    monthly: DataFrame, history: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Join the history statistics and flag totals over one standard deviation above the mean."""
    above_1std_expr = (
        "coalesce(total_issues > avg_monthly_issues + stddev_monthly_issues, false)"
    )
    return monthly.join(history, list(keys), "left").withColumn(
        "is_above_1std", F.expr(above_1std_expr)
    )


def join_current_scores(
    monthly: DataFrame,
    scores: DataFrame,
    as_of: date,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Left join the scores to the as-of month's facts, which are repeated per matching score.

    Pass the scores of a single window to keep one row per month and series.
    """
    key_conditions = [F.expr(f"facts.`{key}` = scores.`{key}`") for key in keys]
    joined = monthly.alias("facts").join(
        scores.alias("scores"), [*key_conditions, _months_back(as_of) == 0], "left"
    )
    return joined.selectExpr(
        "facts.*",
        "z_score",
        "pct_above_mean",
        "coalesce(is_spike, false) AS is_current_spike",
    )


def insights(
    monthly: DataFrame,
    scores: DataFrame,
    as_of: date,
    keys: Sequence[str] = SERIES_KEYS,
    history_months: int | None = None,
) -> DataFrame:
    """Enrich the monthly facts with each series' history and the current month's scores.

    Both joins use the series keys, so they share one shuffle. It isn't skewed, because a series has
    one fact row per month. Facts that are bucketed by series need no shuffle.
    """
    with_history = join_history(
        monthly, history_stats(monthly, as_of, keys, history_months), keys
    )
    return join_current_scores(with_history, scores, as_of, keys).select(
        *MONTH_COLUMNS,
        "month_label",
        *keys,
        *TOTAL_COLUMNS,
        *HISTORY_COLUMNS,
        "z_score",
        "pct_above_mean",
        "is_current_spike",
        "is_above_1std",
    )


def product_totals(monthly: DataFrame, insight_rows: DataFrame) -> DataFrame:
    """Count fact rows, insight rows, issues and spike rows per product, including the null product."""
    facts = monthly.selectExpr("product", "true AS is_fact", "total_issues")
    flags = insight_rows.selectExpr("product", "false AS is_fact", "is_current_spike")
    return (
        facts.unionByName(flags, allowMissingColumns=True)
        .groupBy("product")
        .agg(
            F.expr("count_if(is_fact) AS monthly_rows"),
            F.expr("count_if(NOT is_fact) AS insight_rows"),
            F.expr("coalesce(sum(total_issues), 0) AS total_issues"),
            F.expr("count_if(is_current_spike) AS spike_rows"),
        )
    )


def order_insights(
    insight_rows: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Prepend a ``row_no`` column for pagination: latest month first, then by series, nulls last."""
    sort_order = [*map(F.desc_nulls_last, MONTH_COLUMNS), *map(F.asc_nulls_last, keys)]
    return number_rows(insight_rows, sort_order, "row_no").select(
        "row_no", *insight_rows.columns
    )


def _months_back(as_of: date) -> Column:
    return F.expr(f"{month_index(as_of)} - (issue_year * 12 + issue_month - 1)")


def _with_month_label(facts: DataFrame) -> DataFrame:
    label = month_label(*MONTH_COLUMNS).alias("month_label")
    return facts.select(*MONTH_COLUMNS, label, *facts.columns[len(MONTH_COLUMNS) :])
