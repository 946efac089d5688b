"""Partitioning daily rows so that one shuffle serves both the daily aggregation and the write.

Most series have one row per day, so map-side aggregation saves almost nothing. A regular groupBy
would also scatter each month across all tasks, requiring a second shuffle before the write.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import month_partition
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources.tables import create_literal_df

ROWS_PER_TASK = range(10_000, 1_000_000)
DAY_KEYS = (*SERIES_KEYS, "issue_date", "day_range")


def partition_by_day_range(daily: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a ``day_range`` column and repartition into ranges of adjacent days that fit in memory.

    Aggregations and windows over :data:`DAY_KEYS` need no further shuffle. A large month, day or
    product is split across partitions; only rows with the same series and day are always co-located.

    With ``row_count``, Spark samples the rows to range-partition them by month and series.
    Without it, one scan of the date column determines both the partition count and the boundaries.
    """
    if row_count is None:
        return _partition_by_daily_counts(daily)
    with_month = daily.withColumn("day_range", month_partition("issue_date"))
    return with_month.repartitionByRange(
        _num_partitions(daily, row_count), "day_range", *SERIES_KEYS, "issue_date"
    )


def _partition_by_daily_counts(daily: DataFrame) -> DataFrame:
    """Split rows into evenly sized, date-ordered partitions using cumulative daily row counts.

    A row's offset within its day comes from a hash of its series keys and day. One count per date
    is collected to the driver.
    """
    with_day_no = daily.withColumn(
        "day_no", F.expr("coalesce(unix_date(issue_date), 0)")
    )
    day_offsets, row_count = [], 0
    for day_no, day_rows in sorted(with_day_no.groupBy("day_no").count().collect()):
        day_offsets.append((day_no, row_count, day_rows))
        row_count += day_rows
    offsets_df = create_literal_df(
        daily.sparkSession, day_offsets, "day_no INT, day_start BIGINT, day_rows BIGINT"
    )
    row_offset = (
        f"day_start + pmod(xxhash64({', '.join(SERIES_KEYS)}, day_no), day_rows)"
    )
    num_partitions = _num_partitions(daily, row_count)
    return (
        with_day_no.join(F.broadcast(offsets_df), "day_no", "left")
        .withColumn(
            "day_range",
            F.expr(f"int(({row_offset}) DIV {row_count // num_partitions + 1})"),
        )
        .drop(*offsets_df.columns)
        .repartitionById(num_partitions, "day_range")
    )


def _num_partitions(daily: DataFrame, row_count: int) -> int:
    cores = daily.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, row_count // ROWS_PER_TASK.start)
    return max(math.ceil(row_count / ROWS_PER_TASK.stop), usable_cores, 1)
