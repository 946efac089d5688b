"""Compare daily counts with the plan: calendar densification, base rates and what-if rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import first_day, month_index, month_no
from spikewatch.operators.joins import (
    lookup_join,
    bloom_filter_fits_broadcast,
    screened_join,
)
from spikewatch.operators.periods import filter_period
from spikewatch.operators.scoring import drop_null_keys
from spikewatch.session import get_shuffle_partitions
from spikewatch.settings import SERIES_KEYS

_RULE_KEYS = (*SERIES_KEYS, "month_no")
_BLOCK_DAYS = 32
_LANES_PER_TASK = 16


def catalogue_series(products: DataFrame, issue_types: DataFrame) -> DataFrame:
    """Return the Cartesian product of the accepted products and issue types.

    The product list is small enough to be a single input split, so it is salted to parallelize the
    join. Issue types are replicated for each salt (``lane``); nothing is collected or broadcast.
    """
    num_partitions = get_shuffle_partitions(products.sparkSession)
    num_salts = num_partitions * _LANES_PER_TASK
    salted_df = products.selectExpr(
        "product", f"pmod(hash(product), {num_salts}) AS lane"
    )
    replicated_df = issue_types.selectExpr(
        "issue_type", f"explode(sequence(0, {num_salts - 1})) AS lane"
    )
    salted_df, replicated_df = (
        df.repartition(num_partitions, "lane") for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df.hint("merge"), "lane").drop("lane")


def densify_calendar(
    daily: DataFrame, series: DataFrame, first: date, last: date
) -> DataFrame:
    """Return one ``issue_count`` per listed series and day of a period, filling gaps with 0.

    The single shuffle moves one row per block of days, and blocks are exploded into days only
    afterwards. Each listed series adds a placeholder row for every block, so no join is needed.
    """
    keys = series.columns
    num_days = (last - first).days + 1
    placeholders_df = series.selectExpr(
        "*",
        f"explode(sequence(0, {num_days - 1}, {_BLOCK_DAYS})) AS offset",
        "true AS is_listed",
    )
    counts_df = (
        drop_null_keys(daily, keys)
        .transform(filter_period, first, last)
        .select(
            *keys,
            F.expr(f"datediff(issue_date, DATE '{first}') AS offset"),
            "issue_count",
        )
    )
    day_totals_sql = ", ".join(
        f"sum(issue_count) FILTER (WHERE offset % {_BLOCK_DAYS} = {day})"
        for day in range(_BLOCK_DAYS)
    )
    return (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(*keys, F.expr(f"offset - offset % {_BLOCK_DAYS} AS block"))
        .agg(
            F.expr("bool_or(is_listed) AS is_listed"),
            F.expr(f"array({day_totals_sql}) AS totals"),
        )
        .filter("is_listed")
        .selectExpr("*", "posexplode(totals) AS (day, total)")
        .filter(f"block + day < {num_days}")
        .select(
            F.expr(f"date_add(DATE '{first}', block + day) AS issue_date"),
            *keys,
            F.expr("coalesce(total, 0) AS issue_count"),
        )
    )


def attach_base_rates(
    daily: DataFrame, rates: DataFrame, strict: bool = False, whole_table: bool = False
) -> DataFrame:
    """Add each row's planned ``base_rate``, and a ``status`` of ``ok`` or ``unknown_series``.

    With ``strict``, any action on the result fails with an error naming the first unknown series.
    Set ``whole_table`` if ``daily`` is a stored, unfiltered table, so the join can avoid sorting it.
    """
    joined_df = lookup_join(daily, rates, SERIES_KEYS, whole_table=whole_table)
    if strict:
        message_sql = (
            "format_string('no base rate for series (%s, %s)', product, issue_type)"
        )
        joined_df = joined_df.filter(
            f"assert_true(base_rate IS NOT NULL, {message_sql}) IS NULL"
        )
    status = F.expr("IF(base_rate IS NULL, 'unknown_series', 'ok') AS status")
    return joined_df.select(*daily.columns, "base_rate", status)


def select_top_priority_rules(rules: DataFrame) -> DataFrame:
    """Return the rule with the lowest ``rule_order`` for each series and ``month_no``."""
    return rules.groupBy(
        *SERIES_KEYS, F.expr("rule_year * 12 + rule_month - 1 AS month_no")
    ).agg(
        F.expr("min(rule_order) AS rule_order"),
        F.expr("min_by(multiplier, rule_order) AS multiplier"),
    )


def apply_multipliers(
    daily: DataFrame, rules: DataFrame, screen: bool | None = False
) -> DataFrame:
    """Add ``adjusted_count``, each count scaled by its month's top-priority rule (1 if none).

    If the rules are too large to broadcast, all rows are shuffled. With ``screen``, a Bloom filter
    limits the shuffle to rows that may match a rule, but ``daily`` is read twice, so use it when
    that is a stored table. With None, the filter is used if it fits the broadcast threshold.
    """
    if screen is None:
        screen = bloom_filter_fits_broadcast(rules)
    with_month_df = daily.withColumn("month_no", month_no("issue_date"))
    return (
        (screened_join if screen else lookup_join)(
            with_month_df, select_top_priority_rules(rules), _RULE_KEYS
        )
        .select(
            *daily.columns,
            "rule_order",
            F.expr("coalesce(multiplier, 1D) AS multiplier"),
        )
        .withColumn("adjusted_count", F.expr("issue_count * multiplier"))
    )


def rule_effects(daily: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with its ``outcome``, the rows and issues it scales, and the issues it adds.

    A rule is ``applied``, ``overruled`` by an earlier one, or ``unmatched`` by any row. The daily
    rows are read once, and those without a rule are not shuffled. The totals grow with the number
    of rules, so they are never broadcast.
    """
    top_rules_df = select_top_priority_rules(rules)
    with_month_df = daily.withColumn("month_no", month_no("issue_date"))
    matched_df = screened_join(
        with_month_df.select(*_RULE_KEYS, "issue_count"),
        top_rules_df,
        _RULE_KEYS,
        "inner",
    )
    totals_df = (
        matched_df.selectExpr("rule_order", "issue_count", "true AS is_row")
        .unionByName(top_rules_df.select("rule_order"), allowMissingColumns=True)
        .groupBy("rule_order")
        .agg(F.expr("count(is_row) AS row_count"), F.expr("sum(issue_count) AS issues"))
    )
    outcome_sql = (
        "CASE WHEN row_count > 0 THEN 'applied' WHEN row_count = 0 THEN 'unmatched' END"
    )
    return (
        rules.join(totals_df.hint("merge"), "rule_order", "left")
        .withColumn("outcome", F.expr(outcome_sql))
        .fillna({"outcome": "overruled", "row_count": 0, "issues": 0})
        .select(*rules.columns, "outcome", "row_count", "issues")
        .withColumn("added_issues", F.expr("issues * multiplier - issues"))
    )


def expected_vs_actual(
    daily: DataFrame, rates: DataFrame, rules: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the expected, what-if and actual issues per planned series and month of a period."""
    join_keys = [*SERIES_KEYS, "month_no"]
    actuals_df = (
        filter_period(daily, first, last)
        .groupBy(*SERIES_KEYS, month_no("issue_date").alias("month_no"))
        .agg(F.expr("sum(issue_count) AS month_total"))
    )
    months_sql = (
        f"explode(sequence({month_index(first)}, {month_index(last)})) AS month_no"
    )
    day_count_sql = f"""datediff(least(last_day(plan_month), DATE '{last}'),
                        greatest(plan_month, DATE '{first}')) + 1L"""
    plan_df = (
        rates.selectExpr("*", months_sql)
        .withColumn("plan_month", first_day("month_no"))
        .withColumn("day_total", F.expr(day_count_sql))
        .withColumn("expected_issues", F.expr("base_rate * day_total"))
    )
    return (
        plan_df.join(actuals_df, join_keys, "left")
        .join(select_top_priority_rules(rules), join_keys, "left")
        .selectExpr(
            *SERIES_KEYS,
            "plan_month",
            "day_total",
            "expected_issues",
            "expected_issues * coalesce(multiplier, 1D) AS scenario_issues",
            "coalesce(month_total, 0) AS actual_issues",
            "try_divide(coalesce(month_total, 0), expected_issues) AS actual_ratio",
        )
    )
