"""Exactly-once merges into a plain partitioned Parquet table."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from spikewatch.session import setting
from spikewatch.sources import folders
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import (
    create_empty_df,
    overwrite_folder,
    replace_partitions,
)

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_MAX_OPEN_FILES = 32

# Internal folders under the table path, ignored by Parquet readers. The last three hold one empty
# marker file per load. The staged marker is inside the staging folder, so staging the next load
# clears both the data and the marker.
_STAGING_DIR = "_merge/rows"
_STAGED_MARKER = f"{_STAGING_DIR}/_staged"
_OPENED_PATH = "_merge/opened"
_APPLIED_PATH = "_merge/applied"


def validate_load_id(load_id: str) -> None:
    """Raise ``ValueError`` if ``load_id`` is not safe to use as a file name."""
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"a load id consists of letters, digits, '-' and '_': {load_id!r}"
        )


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A table that merges loads idempotently by ID, rewriting only the affected partitions.

    The initial load is written directly. Overwriting multiple partitions is not atomic, so later
    merges first write the new partitions to a staging folder and mark the load as staged, then
    copy them into place and mark it as applied. A failure before the staged marker is written
    leaves the table unchanged; after that, the next merge retries the copy. Concurrent writers
    are not supported.

    Attributes:
        schema: The table schema as DDL, excluding the partition column.
        partition_name: The name of the partition column.
        partition: A non-null integer expression of the row key, with bounded cardinality.
        combine: Merges the affected partitions' existing rows with a load, returning their new rows.
        sort_by: Columns to sort each file by, so that filters on them can skip Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_name: str
    partition: Column
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current rows, including all of any load that is staged but not yet applied."""
        partition_paths = self._partitions(self.path) if self.is_open() else {}
        if self._pending():
            partition_paths |= self._partitions(self._inside(_STAGING_DIR))
        return self._rows_in(list(partition_paths.values()))

    def is_open(self) -> bool:
        """Return whether the initial load has been committed."""
        return self._marked(_OPENED_PATH) is not None

    def has_load(self, load_id: str) -> bool:
        """Return whether the given load is visible to :meth:`read`."""
        return any(
            self._is_marked(marker_dir, load_id)
            for marker_dir in (_OPENED_PATH, _STAGED_MARKER, _APPLIED_PATH)
        )

    def merge(
        self, load_id: str, changes_df: DataFrame, clustered: bool = False
    ) -> None:
        """Merge ``changes_df`` (one row per key), unless ``load_id`` is already committed.

        Set ``clustered`` if each task holds long, sorted runs of rows from only a few partitions.
        A clustered initial load is written without a shuffle.
        """
        validate_load_id(load_id)
        if pending_load_id := self._pending():
            self._publish(pending_load_id)
        if self.has_load(load_id):
            return
        if not self.is_open():
            (self._write_in_place if clustered else self._write)(changes_df, self.path)
            self._mark(_OPENED_PATH, load_id)
            return
        with cached(changes_df):
            self._write(
                self.combine(self._touched_by(changes_df), changes_df),
                self._inside(_STAGING_DIR),
            )
        self._mark(_STAGED_MARKER, load_id)
        self._publish(load_id)

    def _touched_by(self, changes_df: DataFrame) -> DataFrame:
        partition_paths = self._partitions(self.path)
        affected_partitions = changes_df.select(self.partition).distinct().collect()
        return self._rows_in(
            [
                partition_paths[value]
                for (value,) in affected_partitions
                if value in partition_paths
            ]
        )

    def _write(self, df: DataFrame, path: str) -> None:
        """Rebalance and write, producing few, evenly sized files and splitting skewed partitions."""
        partition_col = self.partition_name
        rebalanced_df = df.withColumn(partition_col, self.partition).hint(
            "rebalance", partition_col
        )
        overwrite_folder(
            rebalanced_df.sortWithinPartitions(partition_col, *self.sort_by),
            path,
            [partition_col],
        )

    def _write_in_place(self, df: DataFrame, path: str) -> None:
        """Write without a shuffle, using concurrent file writers to avoid a sort by partition."""
        partition_col = self.partition_name
        with setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        ):
            overwrite_folder(
                df.withColumn(partition_col, self.partition), path, [partition_col]
            )

    def _publish(self, load_id: str) -> None:
        reader = self.spark.read.schema(f"{self.schema}, {self.partition_name} INT")
        staged_df = reader.parquet(self._inside(_STAGING_DIR))
        partition_col = self.partition_name
        replace_partitions(
            staged_df.sortWithinPartitions(partition_col, *self.sort_by),
            self.path,
            partition_col,
        )
        self._mark(_APPLIED_PATH, load_id)

    def _partitions(self, folder: str) -> dict[int, str]:
        prefix = f"{self.partition_name}="
        return {
            int(name.removeprefix(prefix)): folders.join_path(folder, name)
            for name in folders.list_entry_names(self.spark, folder)
            if name.startswith(prefix)
        }

    def _rows_in(self, partition_paths: list[str]) -> DataFrame:
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def _pending(self) -> str | None:
        staged_load_id = self._marked(_STAGED_MARKER)
        return (
            staged_load_id
            if staged_load_id and not self._is_marked(_APPLIED_PATH, staged_load_id)
            else None
        )

    def _marked(self, marker_dir: str) -> str | None:
        """Return the load ID, if any, from a marker folder that holds at most one marker."""
        names = folders.list_entry_names(self.spark, self._inside(marker_dir))
        return next(filter(_LOAD_ID_PATTERN.fullmatch, names), None)

    def _is_marked(self, marker_dir: str, load_id: str) -> bool:
        return folders.exists(self.spark, self._inside(marker_dir, load_id))

    def _mark(self, marker_dir: str, load_id: str) -> None:
        folders.touch(self.spark, self._inside(marker_dir, load_id))

    def _inside(self, *parts: str) -> str:
        return folders.join_path(self.path, *parts)
