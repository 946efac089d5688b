"""Grouping the series of a product line that repeatedly spike in the same months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.joins import lookup_join
from spikewatch.operators.replay import monthly_spikes
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.scratch import materialize

# Computes a product line's connected components by merging each bundle with every existing
# component that shares a link with it.
_MERGE_COMPONENTS_SQL = """aggregate(
    bundles,
    slice(bundles, 1, 0),
    (groups, bundle) -> array_append(
        filter(groups, other -> NOT arrays_overlap(other.links, bundle.links)),
        aggregate(
            filter(groups, other -> arrays_overlap(other.links, bundle.links)),
            bundle,
            (merged, other) -> struct(
                array_union(merged.links, other.links),
                least(merged.leader, other.leader),
                merged.members + other.members))))"""


def co_spike_groups(
    daily: DataFrame,
    products: DataFrame,
    months: range,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each linked series with its group's minimum series key and size.

    Two series in a product line are linked if they spike together in two months, and a group is a
    connected component. No pairwise self-join is needed: a link is a pair of months, of which a
    year has 66, so a product line of any size reduces to at most 66 ``bundles`` (sets of series
    with the same first link). These are few enough to merge within a single row.
    """
    links_sql = f"""flatten(transform(spiked, (month, i) ->
        transform(slice(spiked, i + 2, size(spiked)), later -> month * {len(months)} + later)))"""
    candidates = materialize(
        monthly_spikes(daily, months, settings)
        .groupBy(*SERIES_KEYS)
        .agg(F.expr(f"sort_array(collect_list(month_no - {months[0]})) AS spiked"))
        .filter("size(spiked) >= 2")
        .join(products.filter("product_line IS NOT NULL"), "product")
        .selectExpr(*SERIES_KEYS, "product_line", f"{links_sql} AS links")
        .withColumn("link", F.expr("links[0]")),
        "co-spikes",
    )
    group_lookup = (
        candidates.selectExpr("*", "explode(links) AS held")
        .groupBy("product_line", "link")
        .agg(
            F.expr("collect_set(held) AS links"),
            F.expr("min(struct(product, issue_type)) AS leader"),
            F.expr("count_if(held = link) AS members"),
        )
        .groupBy("product_line")
        .agg(F.expr("collect_list(struct(links, leader, members)) AS bundles"))
        .selectExpr("product_line", f"inline({_MERGE_COMPONENTS_SQL})")
        .filter("members > 1")
        .selectExpr(
            "product_line",
            "explode(links) AS link",
            "leader.product AS group_product",
            "leader.issue_type AS group_issue_type",
            "members AS group_size",
        )
    )
    join_keys = ["product_line", "link"]
    key_counts = candidates.groupBy(*join_keys).agg(F.expr("count(*) AS row_count"))
    return lookup_join(
        candidates.drop("links"), group_lookup, join_keys, "inner", key_counts
    ).select(
        *SERIES_KEYS, "product_line", "group_product", "group_issue_type", "group_size"
    )
