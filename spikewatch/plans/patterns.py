"""Detect historical patterns that a single z-score doesn't show."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import trailing_months
from spikewatch.operators import clipping, co_spikes, segmentation
from spikewatch.plans.defaults import AS_OF, REVIEW_MONTHS
from spikewatch.sources.tables import read_daily, read_table

LEVEL_MONTHS = 30


def clipped_baseline_scores(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rescore with past spikes excluded from the baseline, so they can't mask a new one."""
    return clipping.clipped_baseline_scores(read_daily(spark, sf_dir), as_of)


def co_spike_groups(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Group the series of a product line that spiked together in the past year.

    Series in the same group may share a root cause.
    """
    products = read_table(spark, sf_dir, "products")
    months = trailing_months(as_of, REVIEW_MONTHS)
    return co_spikes.co_spike_groups(read_daily(spark, sf_dir), products, months)


def level_shifts(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find the months in which a series had a sustained level shift, making its baseline stale."""
    months = trailing_months(as_of, LEVEL_MONTHS)
    return segmentation.level_shifts(read_daily(spark, sf_dir), months)
