"""Predict the probability that a series-month is a real incident, using analyst verdicts as labels."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.arrays import median, timeline
from spikewatch.functions.months import first_day
from spikewatch.operators.calibration import get_latest_verdicts
from spikewatch.operators.scoring import sum_column, window_sums, months_with_history
from spikewatch.settings import SERIES_KEYS, FULL_MONTH_DAYS
from spikewatch.sources.scratch import materialize

HISTORY_MONTHS = 18

# Intermediate columns for the features, derived from the current and preceding monthly totals. The
# square-root (Anscombe) transform stabilizes variance, so noise is similar at any count size.
_INTERMEDIATE_EXPRS = {
    "roots": "transform(totals, total -> sqrt(greatest(total, 0) + 0.375D))",
    "now": "element_at(roots, -1)",
    "past": f"slice(roots, 1, {HISTORY_MONTHS})",
    "typical": median("past", HISTORY_MONTHS),
    "mean": "reduce(past, 0D, (sum, x) -> sum + x) / size(past)",
    "deviation": "sqrt(reduce(past, 0D, (sum, x) -> sum + pow(x - mean, 2)) / (size(past) - 1))",
    "active_months": "size(filter(slice(totals, 1, size(past)), total -> total > 0))",
}
_FEATURE_EXPRS = {
    "surprise": "asinh((now - mean) / (deviation + 0.25))",
    "above_median": "asinh(now - typical)",
    "above_quarter": f"asinh(now - {median('slice(past, -3, 3)', 3)})",
    "above_last_month": "asinh(now - element_at(past, -1))",
    "above_last_year": "asinh(now - element_at(past, -12))",
    "growth": "ln(now / typical)",
    "level": "ln(typical)",
    "volatility": "ln(deviation + 0.25)",
    "activity": f"active_months / {HISTORY_MONTHS}",
}


def predict_incident_probabilities(
    daily_counts: DataFrame, reviews: DataFrame, months: range
) -> DataFrame:
    """Return the ``incident_probability`` of each series-month in ``months`` that has a verdict.

    A logistic regression is trained on verdicts from earlier months, so the returned verdicts are
    held out. A month's features use only its own total and earlier totals.
    """
    labels = get_latest_verdicts(reviews).filter(f"month_no <= {months[-1]}")
    earliest_month = labels.selectExpr(f"coalesce(min(month_no), {months[0]})").first()[
        0
    ]
    examples = materialize(
        with_features(labels, daily_counts, range(earliest_month, months[-1] + 1)),
        "incident-examples",
    )
    probability = fit(examples.filter(f"month_no < {months[0]}"))
    return examples.filter(f"month_no >= {months[0]}").select(
        *SERIES_KEYS,
        first_day("month_no").alias("review_month"),
        "is_incident",
        probability.alias("incident_probability"),
    )


def with_features(
    series_months: DataFrame, daily_counts: DataFrame, months: range
) -> DataFrame:
    """Add feature columns to rows keyed by a known series and a ``month_no`` within ``months``."""
    required_months = months_with_history(months, HISTORY_MONTHS)
    totals_sql = timeline(
        sum_column(FULL_MONTH_DAYS), "months_on", range(-HISTORY_MONTHS, 1)
    )
    history = (
        window_sums(daily_counts, SERIES_KEYS, required_months, [FULL_MONTH_DAYS])
        .withColumnRenamed("month_no", "counted")
        .repartition(*SERIES_KEYS)
        .join(series_months, list(SERIES_KEYS))
        .withColumn("months_on", F.expr("counted - month_no"))
        .groupBy(*series_months.columns)
        .agg(F.expr(f"{totals_sql} AS totals"))
    )
    for name, sql in _INTERMEDIATE_EXPRS.items():
        history = history.withColumn(name, F.expr(sql))
    features = (F.expr(sql).alias(name) for name, sql in _FEATURE_EXPRS.items())
    return history.select(
        *series_months.columns, F.expr("array_max(totals) > 0 AS has_issues"), *features
    )


def fit(examples: DataFrame) -> Column:
    """Train on the output of :func:`with_features` and return a probability column expression.

    Rows whose series has had no issues yet carry no signal and are excluded from training. Unless
    both classes are present, the Laplace-smoothed incident rate is returned instead.
    """
    training = examples.filter("has_issues").withColumn(
        "label", F.expr("double(is_incident)")
    )
    row_count, incident_count = training.selectExpr(
        "count(*)", "count_if(is_incident)"
    ).first()
    if incident_count in (0, row_count):
        return F.lit((incident_count + 1) / (row_count + 2))
    assembled = VectorAssembler(
        inputCols=list(_FEATURE_EXPRS), outputCol="features"
    ).transform(training)
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        assembled
    )
    # Round off floating-point noise from summation order so that reruns give the same predictions.
    terms = [
        f"{weight:.6f}D * {name}"
        for name, weight in zip(_FEATURE_EXPRS, model.coefficients)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
