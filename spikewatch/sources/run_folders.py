"""Read and write folders with one subfolder per run date, handling many dates in a single job."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spikewatch.sources import folders
from spikewatch.sources.folders import join_path
from spikewatch.sources.releases import release

_RUN_DATE_PATTERN = r"/(\d{4}-\d\d-\d\d)(/[^/]*)?$"


def get_run_folder(folder: str, run_date: date) -> str:
    """Return the subfolder path for ``run_date``."""
    return join_path(folder, run_date.isoformat())


def replace_runs(
    df: DataFrame,
    folder: str,
    dates: Collection[date],
    write_fn: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Atomically replace the subfolders for ``dates`` with the rows of each ``run_date``.

    A date with no rows gets an empty table, so that a rerun leaves no stale rows behind. Rows for
    other dates are not written.
    """
    spark = df.sparkSession
    with release(spark, folder) as draft_dir:
        partitioned_dir = join_path(draft_dir, "dealt")
        empty_dir = join_path(draft_dir, "empty")
        write_fn(
            df.filter(F.col("run_date").isin(*dates)).write.partitionBy("run_date"),
            partitioned_dir,
        )
        entry_names = folders.list_entry_names(spark, partitioned_dir)
        if len(entry_names) - entry_names.count("_SUCCESS") < len(set(dates)):
            write_fn(df.drop("run_date").limit(0).write, empty_dir)
        for run_date in set(dates):
            if f"run_date={run_date}" in entry_names:
                folders.move(
                    spark,
                    join_path(partitioned_dir, f"run_date={run_date}"),
                    get_run_folder(draft_dir, run_date),
                )
            else:
                folders.copy(spark, empty_dir, get_run_folder(draft_dir, run_date))
            folders.mark_complete(spark, get_run_folder(draft_dir, run_date))
        for temp_dir in (partitioned_dir, empty_dir):
            folders.delete(spark, temp_dir)


def write_runs(df: DataFrame, folder: str, dates: Collection[date]) -> DataFrame:
    """Write Parquet tables with :func:`replace_runs` and return a DataFrame that reads them."""
    if not dates:
        return df.limit(0)
    replace_runs(df, folder, dates)
    reader = df.sparkSession.read.schema(df.drop("run_date").schema)
    stored_df = reader.parquet(
        *(get_run_folder(folder, run_date) for run_date in set(dates))
    )
    return with_run_date(stored_df).select(*df.columns)


def with_run_date(df: DataFrame) -> DataFrame:
    """Add ``run_date`` from each row's folder name. ``df`` must come directly from a reader."""
    return df.withColumn(
        "run_date",
        F.regexp_extract("_metadata.file_path", _RUN_DATE_PATTERN, 1).cast("date"),
    )
