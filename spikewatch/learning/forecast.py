"""Forecast each series' month-end total from its month-to-date counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.arrays import median, total
from spikewatch.functions.months import first_day, month_index
from spikewatch.operators.scoring import drop_null_keys, sum_column, window_sums
from spikewatch.session import get_shuffle_partitions
from spikewatch.settings import SERIES_KEYS, FULL_MONTH_DAYS
from spikewatch.sources.scratch import materialize

LOOKBACK_MONTHS = 12
HALF_LIFE_MONTHS = 6

_MEAN_MONTH_DAYS = 30.44
# Pseudo-count: a series' own late-to-early ratio outweighs the prior beyond this many early issues.
_PRIOR_ISSUES = 5
# A month this many deviations from its pace gets half weight, so outliers cannot dominate the fit.
_OUTLIER_DEVIATIONS = 10
# Fallback weights for when there is no usable training data.
_DEFAULT_WEIGHTS = {"pace": 1.0, "usual": 0.0, "surplus": 0.0, "shortfall": 0.0}


def forecast_month_end(
    daily_counts: DataFrame,
    as_of: date,
    keys: Sequence[str] = SERIES_KEYS,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return each series' ``mtd_count`` on ``as_of``, ``predicted_total`` and ``actual_total``.

    The remaining count is a weighted sum of four features, with weights fitted on all earlier
    months of all series. A training month's sample weight halves every ``half_life`` months.

    * ``pace``: the month-to-date count, scaled by the series' historical late-to-early ratio;
    * ``usual``: the series' median count for the rest of a month, or 0 if it is inactive;
    * ``surplus`` and ``shortfall``: how far ``pace`` is above or below ``usual``, beyond noise.

    This shrinks ordinary noise toward the baseline while extrapolating real spikes.
    Counts dated after ``as_of`` only affect ``actual_total``.
    """
    if as_of.day > 28:
        raise ValueError(f"a forecast needs an as-of day that every month has: {as_of}")
    examples = materialize(
        _build_examples(drop_null_keys(daily_counts, keys), as_of, keys),
        "forecast-examples",
    )
    weights = _fit_weights(examples.filter("age > 0"), half_life)
    remaining_sql = " + ".join(
        f"{weight!r}D * {name}" for name, weight in weights.items()
    )
    return examples.filter("age = 0").select(
        *keys,
        "mtd_count",
        "actual_total",
        F.expr(f"mtd_count + greatest({remaining_sql}, 0D) AS predicted_total"),
    )


def _build_examples(
    daily_counts: DataFrame, as_of: date, keys: Sequence[str]
) -> DataFrame:
    """Build each series' features for the target month (``age`` 0) and all earlier months.

    An empty month that follows another empty month has all-zero features, so it adds no signal.
    """
    target_month = month_index(as_of)
    mean_days_left = _MEAN_MONTH_DAYS - as_of.day
    days_left = F.dayofmonth(F.last_day(first_day("month_no"))) - as_of.day
    prior_late = _PRIOR_ISSUES * mean_days_left / as_of.day
    late_ratio_sql = f"""(greatest({total("past_late")}, 0) + {prior_late!r}D)
                         / (greatest({total("past_early")}, 0) + {_PRIOR_ISSUES})"""
    is_active_sql = "mtd_count > 0 OR past_early[0] + past_late[0] > 0"
    median_late_sql = (
        f"IF({is_active_sql}, greatest({median('past_late', LOOKBACK_MONTHS)}, 0), 0)"
    )
    next_months_sql = (
        f"transform(map_keys(early), month -> least(month + 1, {target_month}))"
    )
    months_sql = (
        f"array_union(array_append(map_keys(early), {target_month}), {next_months_sql})"
    )

    def lagged_counts(map_col: str) -> Column:
        lookups = (
            f"{map_col}[month_no - {offset + 1}]" for offset in range(LOOKBACK_MONTHS)
        )
        return F.array(*(F.expr(f"coalesce({lookup}, 0)") for lookup in lookups))

    return (
        _split_counts_at_day(daily_counts, keys, range(target_month + 1), as_of.day)
        .selectExpr("*", f"explode({months_sql}) AS month_no")
        .withColumns(
            {
                "span": days_left / mean_days_left,
                "mtd_count": F.expr("coalesce(early[month_no], 0)"),
                "past_early": lagged_counts("early"),
                "past_late": lagged_counts("late"),
            }
        )
        .select(
            *keys,
            "mtd_count",
            F.expr("mtd_count + coalesce(late[month_no], 0) AS actual_total"),
            F.expr(f"{target_month} - month_no AS age"),
            F.expr(f"span * greatest(mtd_count, 0) * {late_ratio_sql} AS pace"),
            F.expr(f"span * {median_late_sql} AS usual"),
        )
        .selectExpr(
            "*",
            "greatest(pace - usual - 2 * sqrt(usual + 1), 0) AS surplus",
            "greatest(usual - pace - 2 * sqrt(usual + 1), 0) AS shortfall",
        )
    )


def _split_counts_at_day(
    daily_counts: DataFrame, keys: Sequence[str], months: range, cutoff_day: int
) -> DataFrame:
    """Return each series' counts through and after ``cutoff_day``, as maps keyed by non-empty month."""
    early_col = sum_column(cutoff_day)
    total_col = sum_column(FULL_MONTH_DAYS)
    monthly_sums = window_sums(
        daily_counts, keys, months, [cutoff_day, FULL_MONTH_DAYS]
    )
    grouped = monthly_sums.repartition(
        get_shuffle_partitions(daily_counts.sparkSession), *keys
    ).groupBy(*keys)

    def collect_by_month(count_sql: str) -> Column:
        entries_sql = f"collect_list(struct(month_no, {count_sql})) FILTER (WHERE month_no IS NOT NULL)"
        return F.map_from_entries(F.expr(entries_sql))

    return grouped.agg(
        collect_by_month(early_col).alias("early"),
        collect_by_month(f"{total_col} - {early_col}").alias("late"),
    )


def _fit_weights(examples: DataFrame, half_life: float) -> dict[str, float]:
    """Fit weighted least squares in one pass, assuming a count's variance scales with its mean."""
    feature_cols = list(_DEFAULT_WEIGHTS)
    variance_sql = f"2 + pace + usual + pow((label - pace) / {_OUTLIER_DEVIATIONS}, 2)"
    training = examples.filter("pace > 0 OR usual > 0").selectExpr(
        *feature_cols,
        "double(actual_total - mtd_count) AS label",
        f"pow(0.5, age / {half_life!r}) / ({variance_sql}) AS weight",
    )
    if not training.selectExpr("min(label) < max(label)").first()[0]:
        return _DEFAULT_WEIGHTS
    regression = LinearRegression(
        solver="normal", weightCol="weight", fitIntercept=False, regParam=1e-3
    )
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training
    )
    model = regression.fit(assembled)
    # Round off floating-point noise from summation order so that reruns give the same predictions.
    return {
        name: round(float(weight), 6)
        for name, weight in zip(feature_cols, model.coefficients)
    }
