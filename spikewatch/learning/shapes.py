"""Cluster series by the distribution of their issues across the weeks of a month."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import in_months
from spikewatch.operators.scoring import drop_null_keys
from spikewatch.settings import SERIES_KEYS, STANDARD_WINDOWS
from spikewatch.sources.scratch import materialize

_WEEK_DAY_RANGES = {
    f"share_{n}": days
    for n, days in enumerate(pairwise((0, *STANDARD_WINDOWS)), start=1)
}


def weekly_shares(
    daily_counts: DataFrame,
    months: range,
    min_issues: int = 50,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' share of issues on days 1-7, 8-14, 15-21 and 22-28.

    Series with fewer than ``min_issues`` issues on those days are dropped.
    """
    sum_exprs = [
        F.expr(
            f"sum(IF(day_no > {lower} AND day_no <= {upper}, issue_count, 0)) AS {name}"
        )
        for name, (lower, upper) in _WEEK_DAY_RANGES.items()
    ]
    return (
        drop_null_keys(daily_counts, [*keys, "issue_count"])
        .filter(in_months("issue_date", months))
        .withColumn("day_no", F.dayofmonth("issue_date"))
        .groupBy(*keys)
        .agg(*sum_exprs)
        .withColumn("issues", F.expr(" + ".join(_WEEK_DAY_RANGES)))
        .filter(f"issues >= {max(min_issues, 1)}")
        .select(
            *keys, *(F.expr(f"{name} / issues AS {name}") for name in _WEEK_DAY_RANGES)
        )
    )


def cluster_shapes(
    shares: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` to :func:`weekly_shares` output, or 0 if all shares are identical."""
    materialized = materialize(shares, "weekly-shares")
    has_variance_sql = " OR ".join(
        f"min({name}) < max({name})" for name in _WEEK_DAY_RANGES
    )
    if not materialized.selectExpr(has_variance_sql).first()[0]:
        return materialized.withColumn("cluster_id", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(_WEEK_DAY_RANGES), outputCol="features"
    ).transform(materialized)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
    ).fit(assembled)
    return model.transform(assembled).drop("features")
