"""Store token ids as one ordered stream of documents in patched frame-of-reference (PFOR) blocks.

The stream is split into parts, one per task, and each part into segments of whole documents. Each
segment is one :mod:`~spikewatch.llm.pfor` stream. Segments are stored as rows of uncompressed
Parquet files, so Spark commits them atomically on any storage and readers can skip to the ids they
need::

    <path>/segments/   part, start and stop (token offsets within the part), first_doc, last_doc,
                       doc_ids, lengths, blocks
    <path>/parts/      part, part_start (token count of all earlier parts); written last
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import frames, pfor, ragged
from spikewatch.llm.tokenizing import TextEncoder, WordEncoder
from spikewatch.sources.folders import join_path
from spikewatch.sources.tables import create_literal_df

TOKENS_PER_SEGMENT = 2**17

_SEGMENT_SCHEMA = (
    "part INT, start BIGINT, stop BIGINT, first_doc BIGINT, last_doc BIGINT,"
    " doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, blocks BINARY"
)
_PART_SCHEMA = "part INT, part_start BIGINT"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    percentile: float = pfor.PERCENTILE,
    order: Column | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to the new directory ``path``.

    Rows are sorted ascending by ``order`` (default ``doc_id``), with nulls last and ties broken by
    text. ``by_word`` selects the faster ``WordEncoder``. A null or empty text encodes to just
    ``end_id``, duplicate rows are all written, and other columns are ignored. Long texts are not
    truncated. Empty input produces files with no documents.
    """
    spark = docs.sparkSession
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = spark.sparkContext.broadcast(
        (WordEncoder if by_word else TextEncoder)(tokenizer_definition)
    )
    sort_key = F.col("doc_id") if order is None else order
    sort_order = F.asc_nulls_last("place")
    sorted_docs = (
        docs.select(
            sort_key.alias("place"), "doc_id", frames.whole_text().alias("text")
        )
        .repartitionByRange(sort_order)
        .sortWithinPartitions(sort_order, "text")
        .select(F.col("doc_id").cast("long"), "text")
    )
    encode = partial(_encode_segments, encoder, end_id, percentile)
    writer = frames.map_batches(sorted_docs, encode, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    )
    writer.parquet(join_path(path, "segments"))

    part_sizes = dict(
        sorted(_read_segments(spark, path).groupBy("part").max("stop").collect())
    )
    part_starts = zip(part_sizes, accumulate(part_sizes.values(), initial=0))
    create_literal_df(spark, part_starts, _PART_SCHEMA).coalesce(1).write.parquet(
        join_path(path, "parts")
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    column_ddl: str = "ids ARRAY<BIGINT>",
    convert: Callable[[np.ndarray], object] = np.int64,
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and its token ids.

    ``start`` is the document's token offset in the stream. To return a value derived from the ids
    instead, without transferring them out of Python, pass ``convert`` and define its output column
    in ``column_ddl``. ``convert`` receives each document's ids as a little-endian uint32 array.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns):
                offsets = ragged.lengths_to_offsets(lengths.values.to_numpy())
                ids_per_doc = np.split(pfor.decode(blocks.as_py()), offsets[1:-1])
                starts = start.as_py() + offsets[:-1]
                yield [
                    doc_ids.values,
                    starts,
                    lengths.values,
                    list(map(convert, ids_per_doc)),
                ]

    joined = _read_segments(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    segments = joined.selectExpr(
        "part_start + start AS start", "doc_ids", "lengths", "blocks"
    )
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {column_ddl}"
    return frames.map_batches(segments, decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per segment.

    Predicate pushdown skips the other segments, and the block index is used to decode only the
    blocks that overlap the range. Offsets outside the stream are ignored.
    """
    parts = _read_parts(spark, path)
    part_starts = sorted(parts.collect()) or [(0, 0)]

    def locate_offset(offset: int) -> tuple[int, int]:
        part, part_start = part_starts[
            max(bisect_right(part_starts, offset, key=itemgetter(1)) - 1, 0)
        ]
        return part, offset - part_start

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for batch in batches:
            for segment_start, blocks in zip(
                batch["start"].to_pylist(), batch["blocks"]
            ):
                if len(
                    ids := pfor.decode(
                        blocks.as_py(),
                        max(start - segment_start, 0),
                        stop - segment_start,
                    )
                ):
                    yield [[max(start, segment_start)], [np.int64(ids)]]

    (first_part, local_start), (last_part, local_stop) = locate_offset(
        start
    ), locate_offset(stop)
    segments = (
        _read_segments(spark, path)
        .filter(f"part > {first_part} OR part = {first_part} AND stop > {local_start}")
        .filter(f"part < {last_part} OR part = {last_part} AND start < {local_stop}")
        .join(F.broadcast(parts), "part")
        .selectExpr("part_start + start AS start", "blocks")
    )
    return frames.map_batches(segments, decode_range, "start BIGINT, ids ARRAY<BIGINT>")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the part offsets table, which has one 12-byte row per task that wrote data."""
    return spark.read.schema(_PART_SCHEMA).parquet(join_path(path, "parts"))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(join_path(path, "segments"))


def _encode_segments(
    encoder: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[frames.Columns]:
    part = TaskContext.get().partitionId()
    tokens_written = 0
    for chunk in frames.iter_text_chunks(batches):
        ids, lengths = encoder.value.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        lengths = lengths + 1
        offsets = ragged.lengths_to_offsets(lengths)
        segments = []
        for rows in ragged.batch_slices(lengths, TOKENS_PER_SEGMENT):
            doc_ids = chunk["doc_id"][rows]
            start = offsets[rows.start]
            stop = offsets[rows.stop]
            blocks = pfor.encode(ids[start:stop], percentile)
            doc_id_range = pc.min_max(doc_ids).as_py().values()
            doc_index = (doc_ids.to_pylist(), lengths[rows])
            segments.append(
                (
                    part,
                    tokens_written + start,
                    tokens_written + stop,
                    *doc_id_range,
                    *doc_index,
                    blocks,
                )
            )
        tokens_written += len(ids)
        yield list(zip(*segments))
