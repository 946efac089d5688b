"""Limit the memory use of Python workers, which persist across tasks alongside the executor heap."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from spikewatch.llm.ragged import batch_slices

CHUNK_BYTES = 2**22

_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRIM_HEAP = sys.platform == "linux" and getattr(ctypes.CDLL(None), "malloc_trim", None)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about one chunk, unless the session already configures a size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, CHUNK_BYTES * 7 // 8)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes to bound working memory. A longer text gets its own slice.

    Freed memory is released to the OS before each slice. Arrow and NumPy have separate allocators,
    and would otherwise each retain their peak allocation.
    """
    for chunk in batch_slices(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, CHUNK_BYTES
    ):
        pa.default_memory_pool().release_unused()
        if _TRIM_HEAP:
            _TRIM_HEAP(0)
        yield chunk
