"""Data profiling and quality checks for the daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.months import MONTH_KEY, month_index, month_start
from spikewatch.jobs.ingest import repair_names
from spikewatch.operators import daily, quality
from spikewatch.operators.name_repair import name_repairs
from spikewatch.plans.defaults import AS_OF
from spikewatch.settings import DEFAULT_SETTINGS
from spikewatch.sources.schemas import DAILY_COLUMNS
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import read_accepted_values, read_daily


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row, product, issue type and series counts, and the date range."""
    return daily.profile(read_daily(spark, sf_dir))


def series_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every series with its row count and date range.

    Passing this list to the monitor lets it skip scanning old data.
    """
    return daily.distinct_series(read_daily(spark, sf_dir))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first twelve rows in date order."""
    return daily.preview(read_daily(spark, sf_dir))


def not_null_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows with a null date, key or count, so they can be fixed upstream."""
    return quality.check_not_null(read_daily(spark, sf_dir), DAILY_COLUMNS)


def accepted_value_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products and issue types in the data that aren't accepted values."""
    accepted_values = read_accepted_values(spark, sf_dir)
    return quality.check_accepted_values(read_daily(spark, sf_dir), accepted_values)


def misspelt_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each unknown product and issue type to its matching accepted value, if any."""
    return name_repairs(read_daily(spark, sf_dir), read_accepted_values(spark, sf_dir))


def misspelt_name_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily rows with misspelt names corrected, merging series split by spelling."""
    accepted_values = read_accepted_values(spark, sf_dir)
    output_path = new_scratch_path(spark, "name-repair")
    return repair_names(read_daily(spark, sf_dir), accepted_values, output_path).drop(
        MONTH_KEY
    )


def grain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dates with multiple rows for a series, and the overcount from exact duplicates."""
    return quality.grain_violations(read_daily(spark, sf_dir))


def feed_gaps(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find gaps of a week or more in each product's feed during the scored months.

    Baselines treat the missing days as zeros.
    """
    start_date = month_start(month_index(as_of) - DEFAULT_SETTINGS.history_months)
    return quality.feed_gaps(read_daily(spark, sf_dir), start_date, as_of)
