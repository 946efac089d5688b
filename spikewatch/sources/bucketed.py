"""Parquet datasets bucketed by key, so aggregations and joins on that key avoid a shuffle.

Spark keeps bucketing metadata only in its catalog, so each dataset is registered as a uniquely
named external table just long enough to write or open it. Other readers see plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.keys import quoted
from spikewatch.sources.folders import qualify_path


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new folder as bucketed Parquet.

    Call ``repartition(num_buckets, *keys)`` first to get one file per bucket.
    """
    spark = df.sparkSession
    writer = df.write.format("parquet").bucketBy(num_buckets, *keys)
    with _temp_catalog_table(spark) as table_name:
        writer.option("path", qualify_path(spark, path)).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_bucketed` with the same ``keys`` and ``num_buckets``."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({", ".join(map(quoted, keys))}) INTO {num_buckets} BUCKETS
                LOCATION '{location}'""")
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spikewatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete the data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
