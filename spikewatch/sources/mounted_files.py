"""Read and write small files directly from tasks, on a file system mounted on every node.

On such a mount, Hadoop without its native libraries spawns a process for each file and folder it
creates. Spark's readers also keep per-file metadata on the driver, regardless of the storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spikewatch.session import add_package_to_worker_path
from spikewatch.sources import folders
from spikewatch.sources.folders import Entry
from spikewatch.sources.tables import create_literal_df

_BATCH_BYTES = 2**22
_FOLDERS_PER_TASK = 8
_PLAIN_IN_URIS = "/=@:,;$&+!'()*"


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it is on other storage."""
    scheme, _, local_path = folders.qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``folder`` and return the file count.

    ``folder`` must be a new local path, as returned by :func:`get_local_path`.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_count = 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                target_path = f"{folder}/{path}"
                os.makedirs(os.path.dirname(target_path), exist_ok=True)
                # Omit O_TRUNC: a retried task writes the same bytes and must never truncate a file.
                with open(
                    os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
                ) as file:
                    file.write(content)
            file_count += batch.num_rows
        yield pa.record_batch({"written": [file_count]})

    return sum(
        row.written
        for row in files.mapInArrow(write_partition, "written BIGINT").collect()
    )


def read_files(
    spark: SparkSession, places: Sequence[Entry], skips: Callable[[str], bool]
) -> DataFrame:
    """Recursively read the folders in ``places``, returning each file's ``path`` (URI) and ``content``.

    Empty files are excluded, as are files and folders whose name matches the ``skips`` predicate.
    """
    add_package_to_worker_path(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_types = (
        (pa.large_string(), pa.large_binary())
        if use_large_types
        else (pa.string(), pa.binary())
    )
    arrow_schema = pa.schema(zip(("path", "content"), arrow_types))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for folder_row in (row for batch in batches for row in batch.to_pylist()):
            for uri, content in _below(folder_row["folder"], folder_row["uri"], skips):
                records.append({"path": uri, "content": content})
                if (
                    batch_bytes := batch_bytes + len(uri) + len(content)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    folder_rows = [(entry.path.removeprefix("file:"), entry.uri) for entry in places]
    min_partitions = min(len(folder_rows), spark.sparkContext.defaultParallelism)
    num_partitions = max(len(folder_rows) // _FOLDERS_PER_TASK, min_partitions, 1)
    folders_df = create_literal_df(
        spark, folder_rows, "folder STRING, uri STRING"
    ).repartition(num_partitions)
    # Hint a sort-merge join: Spark estimates the result size from the small folder list and would
    # otherwise broadcast the file contents.
    return folders_df.mapInArrow(read_partition, "path STRING, content BINARY").hint(
        "merge"
    )


def _below(
    folder: str, uri: str, skips: Callable[[str], bool]
) -> Iterator[tuple[str, bytes]]:
    with os.scandir(folder) as entries:
        for entry in (entry for entry in entries if not skips(entry.name)):
            entry_uri = f"{uri}/{quote(os.fsencode(entry.name), _PLAIN_IN_URIS)}"
            if entry.is_dir():
                yield from _below(entry.path, entry_uri, skips)
            elif entry.is_file():
                with open(entry.path, "rb", buffering=0) as file:
                    content = file.read()
                if content:
                    yield entry_uri, content
