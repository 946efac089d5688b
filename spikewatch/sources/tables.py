"""Read and write Parquet tables and register temporary views."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spikewatch.functions.keys import quoted
from spikewatch.functions.months import MONTH_KEY
from spikewatch.sources import folders
from spikewatch.sources.folders import join_path, exists
from spikewatch.sources.releases import current, replacement
from spikewatch.sources.schemas import TABLE_SCHEMAS

_NOTES = "_notes.json"


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).drop(MONTH_KEY)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder``."""
    return read_as(spark, get_table_path(folder, name), name)


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily issue counts from ``folder``."""
    return read_table(spark, folder, "daily_issues")


def read_accepted_values(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the lookup table of accepted values for each series key."""
    return {
        "product": read_table(spark, folder, "products"),
        "issue_type": read_table(spark, folder, "issue_types"),
    }


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job-maintained table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema and column order of ``rows``."""
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns))


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest committed version, or raise if there is none."""
    committed_path = current(spark, path)
    if not folders.is_complete(spark, committed_path):
        raise FileNotFoundError(f"the table {path} has never been built completely")
    return committed_path


def read_committed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table version returned by :func:`resolve_committed_path`.

    A missing or partially written table raises an error instead of being mistaken for an empty one.
    """
    struct_type = StructType.fromDDL(schema)
    stored_df = spark.read.schema(struct_type).parquet(
        resolve_committed_path(spark, path)
    )
    return stored_df.select(*map(quoted, struct_type.names))


def write_new_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a table to a path that doesn't exist yet, such as one in a release's draft folder."""
    rows.write.partitionBy(*partition_by).parquet(path)
    folders.mark_complete(rows.sparkSession, path)


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the entire table at ``path`` with ``rows``, which may be derived from that table.

    The new table is staged next to the old one and then swapped in, so a failed write leaves the
    old one intact. See :mod:`spikewatch.sources.releases`.
    """
    with replacement(rows.sparkSession, path) as draft_path:
        write_new_table(rows, draft_path, partition_by)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` with :func:`replace_table` and return a DataFrame that reads them back."""
    replace_table(rows, path, partition_by)
    return read_with_schema_of(rows, path)


def overwrite_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` in place with ``rows`` and return a DataFrame that reads them back.

    A failed write also loses the existing data. Use this for intermediate data, and for parts of a
    table that only take effect once their job commits them.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_with_schema_of(rows, path)


def write_table_metadata(spark: SparkSession, path: str, **notes: object) -> None:
    """Write JSON metadata inside a new table's folder, so that it is swapped in with the data."""
    folders.write_text(spark, join_path(path, _NOTES), json.dumps(notes, indent=2))


def read_table_metadata(spark: SparkSession, path: str) -> dict:
    """Return the metadata of the latest committed version, or an empty dict if it has none."""
    metadata_path = join_path(resolve_committed_path(spark, path), _NOTES)
    return (
        json.loads(folders.read_text(spark, metadata_path))
        if exists(spark, metadata_path)
        else {}
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as a temporary view for SQL queries and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_list = list(rows)
    columns = {
        name: [row[index] for row in row_list]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from joins and unions."""
    return create_literal_df(spark, [], schema)
