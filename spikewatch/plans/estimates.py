"""Approximate aggregate queries over the whole product catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import month_index, month_start, trailing_months
from spikewatch.operators import sketches
from spikewatch.plans.defaults import AS_OF, REVIEW_MONTHS
from spikewatch.settings import DEFAULT_SETTINGS
from spikewatch.sources.tables import read_daily


def approx_affected_products(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct affected products per issue type, for each month and the 18 before it."""
    months = trailing_months(as_of, REVIEW_MONTHS)
    return sketches.estimate_affected_products(
        read_daily(spark, sf_dir), months, DEFAULT_SETTINGS.history_months
    )


def approx_z_quantiles(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the past year's z-score quantiles per issue type, to map thresholds to alert rates."""
    return sketches.estimate_z_quantiles(
        read_daily(spark, sf_dir), trailing_months(as_of, REVIEW_MONTHS)
    )


def approx_heavy_series(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the series with at least 0.1% of all issues in the baseline and current months."""
    start_date = month_start(month_index(as_of) - DEFAULT_SETTINGS.history_months)
    return sketches.find_heavy_hitters(read_daily(spark, sf_dir), start_date, as_of)
