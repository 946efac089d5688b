"""Per-series state tables whose I/O scales with the number of series in a micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.keys import null_safe_join_condition
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources.logged_table import LoggedTable
from spikewatch.sources.merge_table import MergeTable

SERIES_BUCKETS = 16

_MAX_PUSHDOWN_PRODUCTS = 1000

Transformation = Callable[[DataFrame], DataFrame]


def create_series_table(
    spark: SparkSession, path: str, schema: str, reduce_fn: Transformation
) -> LoggedTable:
    """Create a table bucketed and sorted by product.

    ``reduce_fn`` reduces rows from any number of loads to one row per key.
    """
    bucket = F.pmod(F.hash("product"), SERIES_BUCKETS)

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return reduce_fn(existing_df.unionByName(updates_df))

    return LoggedTable(
        MergeTable(spark, path, schema, "bucket", bucket, combine, ["product"])
    )


def filter_by_series(keys_df: DataFrame) -> Transformation:
    """Return a transformation that keeps only rows whose series appears in ``keys_df``.

    If there are few distinct products, they are also pushed down as a filter so Parquet can skip pages.
    """
    series_df = keys_df.select(*SERIES_KEYS).distinct().alias("series")
    product_rows = (
        series_df.select("product")
        .distinct()
        .limit(_MAX_PUSHDOWN_PRODUCTS + 1)
        .collect()
    )
    product_filter = F.isnull("product") | F.col("product").isin(
        [product for (product,) in product_rows if product is not None]
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        pruned_df = (
            df
            if len(product_rows) > _MAX_PUSHDOWN_PRODUCTS
            else df.filter(product_filter)
        )
        return pruned_df.alias("rows").join(
            series_df,
            null_safe_join_condition("rows", "series", SERIES_KEYS),
            "left_semi",
        )

    return apply_filter


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "batch_id").alias("newest")
    )
    return latest_df.select(*keys, "newest.*")
