"""The daily counts table, partitioned by month so that jobs scan only the months they need.

DataFrames read from the table include the partition column ``month_key``, which the filters in
:mod:`spikewatch.operators.periods` use for partition pruning. Each file is sorted by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.keys import quoted
from spikewatch.functions.months import MONTH_KEY, month_partition
from spikewatch.sources import folders
from spikewatch.sources.releases import current
from spikewatch.sources.tables import (
    read_committed_table,
    read_table_metadata,
    write_new_table,
    write_table_metadata,
)

SERIES_FOLDER = "_inventory/series"


def rebalance_by_month(daily_df: DataFrame) -> DataFrame:
    """Rebalance rows by month, keeping a small month in one task and splitting a large one."""
    rebalanced_df = daily_df.withColumn(MONTH_KEY, month_partition("issue_date")).hint(
        "rebalance", MONTH_KEY
    )
    return rebalanced_df.select(*map(quoted, daily_df.columns))


def write_daily_table(
    daily_df: DataFrame, path: str, is_rebalanced: bool = False
) -> None:
    """Write daily rows, with all their columns, to a new table partitioned by month.

    Applies :func:`rebalance_by_month` first, unless ``is_rebalanced`` is set.
    """
    rebalanced_df = daily_df if is_rebalanced else rebalance_by_month(daily_df)
    output_df = rebalanced_df.withColumn(MONTH_KEY, month_partition("issue_date"))
    write_new_table(
        output_df.sortWithinPartitions(MONTH_KEY, "issue_date"), path, [MONTH_KEY]
    )
    write_table_metadata(
        daily_df.sparkSession, path, schema=output_df.schema.toNullable().toDDL()
    )


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily table, including ``month_key``, which is 0 for rows with a null date."""
    return read_committed_table(spark, path, read_table_metadata(spark, path)["schema"])


def read_series_inventory(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the series inventory stored with a daily table, or return None if there is none."""
    inventory_path = folders.join_path(current(spark, path), SERIES_FOLDER)
    return (
        spark.read.parquet(inventory_path)
        if folders.is_complete(spark, inventory_path)
        else None
    )
