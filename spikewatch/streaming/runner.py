"""Helpers for reading tables as streams and running ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spikewatch.sources import folders
from spikewatch.sources.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, with the declared schema of ``table``.

    If ``files_per_batch`` is ``None``, each micro-batch reads all available files.
    """
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def get_stream_folder(output: str, *path_parts: str) -> str:
    """Return the dedicated output folder of a streaming job."""
    return folders.join_path(output, "streams", *path_parts)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as the last may be retried."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = folders.join_path(folder, "_checkpoint")
    writer.trigger(**trigger).option(
        "checkpointLocation", checkpoint_path
    ).start().awaitTermination()


def load_id(batch_id: int) -> str:
    """Return the load ID used to merge a micro-batch."""
    return f"batch-{batch_id}"


def get_batch_folder(table_path: str, batch_id: int) -> str:
    """Return a micro-batch's partition path in an append-only table; a retry overwrites it."""
    return folders.join_path(table_path, f"batch_id={batch_id}")
