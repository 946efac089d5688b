"""Queries that backtest and tune the monitor's settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import trailing_months
from spikewatch.operators import calibration
from spikewatch.plans.defaults import AS_OF, REVIEW_MONTHS
from spikewatch.sources.tables import read_daily, read_table


def threshold_sweep(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the alerts that each history length and threshold would have raised in the past year."""
    months = trailing_months(as_of, REVIEW_MONTHS)
    return calibration.threshold_sweep(read_daily(spark, sf_dir), months)


def planted_spike_backtest(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Inject synthetic spikes into the past year's actual counts and report which are detected."""
    rules = read_table(spark, sf_dir, "spike_rules")
    months = trailing_months(as_of, REVIEW_MONTHS)
    return calibration.backtest_injected_spikes(
        read_daily(spark, sf_dir), rules, months
    )


def line_threshold_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the threshold with the best F1 score against analyst labels for each product line."""
    products = read_table(spark, sf_dir, "products")
    reviews = read_table(spark, sf_dir, "spike_reviews")
    return calibration.tune_line_thresholds(
        read_daily(spark, sf_dir), products, reviews
    )
