"""Compare daily counts with planned base rates and apply what-if rules."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators import planning
from spikewatch.plans.defaults import AS_OF, PLAN_DAYS
from spikewatch.sources.tables import read_daily, read_table


def dense_daily_grid(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a zero-filled count for every date, accepted product and accepted issue type."""
    series = planning.catalogue_series(
        read_table(spark, sf_dir, "products"), read_table(spark, sf_dir, "issue_types")
    )
    return planning.densify_calendar(
        read_daily(spark, sf_dir), series, _get_plan_start_date(as_of), as_of
    )


def daily_base_rates(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Join each daily row to its base rate. Flag missing rates, or fail on them if ``strict``."""
    daily = read_daily(spark, sf_dir).drop("loaded_at")
    return planning.attach_base_rates(
        daily, read_table(spark, sf_dir, "base_rates"), strict, whole_table=True
    )


def rule_adjusted_counts(
    spark: SparkSession, sf_dir: str, screen: bool | None = None
) -> DataFrame:
    """Scale each daily count by the first what-if rule matching its series and month.

    ``screen`` controls whether rows without a matching rule skip the shuffle. If it is None, the
    choice depends on the number of rules.
    """
    daily = read_daily(spark, sf_dir).drop("loaded_at")
    return planning.apply_multipliers(
        daily, read_table(spark, sf_dir, "spike_rules"), screen
    )


def rule_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each what-if rule's effect on the counts, including rules with no effect."""
    rules = read_table(spark, sf_dir, "spike_rules")
    return planning.rule_effects(read_daily(spark, sf_dir), rules)


def expected_vs_actual(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each series' monthly issues with planned volume, with and without what-if rules."""
    rates = read_table(spark, sf_dir, "base_rates")
    rules = read_table(spark, sf_dir, "spike_rules")
    daily = read_daily(spark, sf_dir)
    return planning.expected_vs_actual(
        daily, rates, rules, _get_plan_start_date(as_of), as_of
    )


def _get_plan_start_date(as_of: date) -> date:
    return as_of - timedelta(PLAN_DAYS - 1)
