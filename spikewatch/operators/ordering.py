"""Row numbers and running totals that avoid moving a whole table or a hot key into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.positions import extract_partition_id, position_in_partition
from spikewatch.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, starting at 1 and sorted by ``order_by``.

    The rows are range-sorted and materialized with their position within their partition. Only one
    count per partition is collected, to convert those positions into global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        "numbering",
    )
    partition_sizes = dict(
        sorted_df.groupBy(extract_partition_id(output_col)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(pid, 0) for pid in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_array = F.expr(f"array({', '.join(map(str, offsets))})")
    return sorted_df.withColumn(
        output_col,
        offset_array[extract_partition_id(output_col)]
        + position_in_partition(output_col),
    )


def running_total(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` per key, including the current row.

    ``df`` must have one row per non-null key and timestamp. Values are summed within one-minute
    buckets and offset by the total of earlier buckets, so a hot key is split across tasks by minute.
    """
    minute_sql = f"unix_date(date({time_col})) * 1440L + hour({time_col}) * 60 + minute({time_col})"
    bucketed_df = df.withColumn("minute_no", F.expr(minute_sql))
    minute_window = Window.partitionBy(*keys, "minute_no").orderBy(time_col)
    key_window = Window.partitionBy(*keys).orderBy("minute_no")

    offsets_df = (
        bucketed_df.groupBy(*keys, "minute_no")
        .agg(F.sum(value_col).alias("minute_total"))
        .withColumn(
            "carried", F.sum("minute_total").over(key_window) - F.col("minute_total")
        )
    )
    return (
        bucketed_df.withColumn(output_col, F.sum(value_col).over(minute_window))
        .join(offsets_df, [*keys, "minute_no"])
        .withColumn(output_col, F.expr(f"carried + {output_col}"))
        .select(*df.columns, output_col)
    )
