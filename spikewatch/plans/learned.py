"""Machine learning queries: base rates, forecasts, incident probabilities and clusters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import month_index, month_start, trailing_months
from spikewatch.learning import base_rates, forecast, incidents, shapes
from spikewatch.plans.defaults import AS_OF, MID_MONTH
from spikewatch.settings import DEFAULT_SETTINGS
from spikewatch.sources.tables import read_daily, read_table

HELD_OUT_MONTHS = 3


def base_rate_fit(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fit daily rates over the baseline months as a product effect times an issue-type effect."""
    start_date = month_start(month_index(as_of) - DEFAULT_SETTINGS.history_months)
    end_date = as_of.replace(day=1) - timedelta(1)
    return base_rates.fit_base_rates(read_daily(spark, sf_dir), start_date, end_date)


def month_end_forecast(
    spark: SparkSession, sf_dir: str, as_of: date = MID_MONTH
) -> DataFrame:
    """Forecast each series' month-end total from its first 14 days, alongside the actual total."""
    return forecast.forecast_month_end(read_daily(spark, sf_dir), as_of)


def incident_classifier(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict incident probabilities for the labelled rows of the last three months.

    The classifier is trained on the labels of earlier months.
    """
    reviews = read_table(spark, sf_dir, "spike_reviews")
    holdout_months = trailing_months(as_of, HELD_OUT_MONTHS)
    return incidents.predict_incident_probabilities(
        read_daily(spark, sf_dir), reviews, holdout_months
    )


def month_shape_clusters(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster series by their within-month issue distribution, to help assess early windows."""
    months = trailing_months(as_of, DEFAULT_SETTINGS.history_months + 1)[:-1]
    return shapes.cluster_shapes(
        shapes.weekly_shares(read_daily(spark, sf_dir), months)
    )
