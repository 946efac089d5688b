"""Attribute group-level spikes to the products that contribute to them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import trailing_months
from spikewatch.operators import scoring
from spikewatch.operators.joins import lookup_join
from spikewatch.operators.ordering import number_rows
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.scratch import scratch_tables

# A struct join key is null-safe in its fields, so the group with a null product line still matches.
_ROLLUP_GROUPS_SQL = """explode(array(
    named_struct('rollup_level', 'issue_type', 'group_name', issue_type),
    named_struct('rollup_level', 'product_line', 'group_name', product_line),
    named_struct('rollup_level', 'all', 'group_name', NULL))) AS grouped"""
_SPIKE_KEYS = ["grouped", "window_days"]


def spike_attribution(
    daily: DataFrame,
    products: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each product's contribution to every issue-type, product-line or company-wide spike.

    ``excess`` is the product's count minus its historical mean, and ``excess_share`` is its share
    of the group's excess. ``driver_rank`` ranks products by exact excess. ``daily`` is scanned
    once. Ranking uses a range-partitioned sort because one group contains every product.
    """
    history_months = settings.history_months
    windows = settings.active_windows(as_of)
    months = trailing_months(as_of, history_months + 1)
    series_sums = scoring.window_sums(
        scoring.drop_null_keys(daily, SERIES_KEYS), SERIES_KEYS, months, windows
    )
    scaled_excess_sql = f"{history_months} * current_count - hist_total"

    with scratch_tables(daily.sparkSession, "attribution") as materialize:
        sums = materialize(series_sums.join(products, "product", "left")).selectExpr(
            "*", _ROLLUP_GROUPS_SQL
        )
        totals = scoring.roll_up_sums(sums, ["grouped"], windows)
        spikes = materialize(
            scoring.score_sums(
                totals, months[-1], windows, replace(settings, keys=("grouped",))
            )
            .filter("is_spike")
            .selectExpr(*_SPIKE_KEYS, f"{scaled_excess_sql} AS group_excess")
        )
        contributions = (
            scoring.unpivot_window_sums(sums, windows)
            .groupBy(*_SPIKE_KEYS, "product")
            .agg(
                F.expr(f"sum(IF(month_no = {months[-1]}, count, 0)) AS current_count"),
                F.expr(f"sum(IF(month_no < {months[-1]}, count, 0)) AS hist_total"),
            )
            .withColumn("whole_excess", F.expr(scaled_excess_sql))
        )
        sort_cols = [*_SPIKE_KEYS, F.desc("whole_excess"), "product"]
        numbered = number_rows(
            lookup_join(contributions, spikes, _SPIKE_KEYS, "inner"),
            sort_cols,
            "row_no",
        )

    group_stats = numbered.groupBy(*_SPIKE_KEYS).agg(
        F.expr("min(row_no) AS first_no"), F.expr("count(*) AS row_count")
    )
    return lookup_join(
        numbered, group_stats, _SPIKE_KEYS, "inner", key_counts=group_stats
    ).selectExpr(
        "grouped.*",
        "window_days",
        "product",
        "current_count",
        f"hist_total / {history_months} AS hist_mean",
        f"whole_excess / {history_months} AS excess",
        "whole_excess / group_excess AS excess_share",
        "row_no - first_no + 1 AS driver_rank",
    )
