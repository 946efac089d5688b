"""A merge-on-read table whose write cost is proportional to the size of each load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spikewatch.sources import folders
from spikewatch.sources.merge_table import MergeTable, validate_load_id
from spikewatch.sources.tables import overwrite_folder

LOADS_PER_COMPACTION = 32


@dataclass(frozen=True, eq=False)
class LoggedTable:
    """A :class:`MergeTable` wrapper that appends each load to a log and compacts it periodically.

    Use it when even a small load touches most partitions. Only :meth:`read` includes the logged
    loads; a plain Parquet reader sees the table as of its last compaction. ``base.combine`` must
    accept rows from multiple loads at once.

    A load is committed once its marker is written. A compaction is a single merge into ``base``
    with a load ID derived from the log generation, so it is also applied exactly once. Compacted
    generations are never read again, and their cleanup is left to a retention policy.
    """

    base: MergeTable

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, applying ``key_filter`` to the base and log before merging them."""
        base_df = key_filter(self.base.read())
        load_paths = self._logged(self._generation())
        if not load_paths:
            return base_df
        return self.base.combine(base_df, key_filter(self._rows_in(load_paths))).select(
            base_df.columns
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether the given load is visible to :meth:`read`."""
        return self.base.has_load(load_id) or folders.exists(
            self.base.spark, self._marker(load_id)
        )

    def merge(self, load_id: str, changes: DataFrame, clustered: bool = False) -> None:
        """Append ``changes`` (one row per key), unless ``load_id`` is already committed.

        See :meth:`MergeTable.merge` for ``clustered``.
        """
        validate_load_id(load_id)
        if not self.base.is_open():
            self.base.merge(load_id, changes, clustered)
        generation = self._generation()
        if not self.has_load(load_id):
            overwrite_folder(changes, self._inside("loads", str(generation), load_id))
            folders.touch(self.base.spark, self._marker(load_id))
        if len(self._logged(generation)) >= LOADS_PER_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Merge the log into the base table so that plain Parquet readers see every load."""
        generation = self._generation()
        if load_paths := self._logged(generation):
            self.base.merge(_compaction_load_id(generation), self._rows_in(load_paths))

    def _generation(self) -> int:
        generation_names = folders.list_entry_names(
            self.base.spark, self._inside("loads")
        )
        generation = max(map(int, generation_names), default=0)
        while self.base.has_load(_compaction_load_id(generation)):
            generation += 1
        return generation

    def _logged(self, generation: int) -> list[str]:
        generation_path = self._inside("loads", str(generation))
        committed_ids = filter(
            self.has_load, folders.list_entry_names(self.base.spark, generation_path)
        )
        return [
            folders.join_path(generation_path, load_id) for load_id in committed_ids
        ]

    def _rows_in(self, load_paths: list[str]) -> DataFrame:
        return self.base.spark.read.schema(self.base.schema).parquet(*load_paths)

    def _marker(self, load_id: str) -> str:
        return self._inside("logged", load_id)

    def _inside(self, *parts: str) -> str:
        return folders.join_path(self.base.path, "_log", *parts)


def _compaction_load_id(generation: int) -> str:
    return f"compaction-{generation}"
