"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word 5-grams, so equal windows have equal
minimisers. Consecutive windows with the same minimiser form a super-k-mer, which is shuffled to the
minimiser's bucket as a single string. This shuffles about three times the input text, rather than
one copy per window. Each bucket sorts its windows by hash and compares the bytes of those with
equal hashes, so the result is exact.

Two rules limit bucket skew. A super-k-mer that repeats within an input chunk is resolved map-side
and shuffled only once. Windows with a hot minimiser, such as that of a boilerplate line appearing
in many different contexts, are partitioned by their own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames, ragged
from spikewatch.llm.words import Words, sequence_hashes

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
# Target amount of input text per bucket.
BUCKET_BYTES = 6 * 2**20
# Hot minimisers are broadcast, at eight bytes each. Any over this limit are partitioned normally.
MAX_HOT_MINIMISERS = 2**20

_COMPRESSION_LEVEL = 6
_HASH_CHUNK_BYTES = 2**20
_WINDOW_COMPARISON_BATCH_SIZE = 20_000
_ROUTING_SAMPLE_FRACTION = 1 / 16
_HOT_SAMPLE_THRESHOLD = 8
_SHUFFLE_BLOCK_SCHEMA = "bucket INT, strings BINARY, origins BINARY"
_SPAN_SCHEMA = "doc BIGINT, version BIGINT, first INT, end INT"
_ORIGIN_DTYPE = np.dtype(
    [("doc", "<i8"), ("version", "<i8"), ("first", "<i4"), ("end", "<i4")]
)
_RESULT_SCHEMA = "n_words BIGINT, n_removed BIGINT, kept_text STRING"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the text with repeated passages removed.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of ``window`` words that also occurs at another position, in the same row
    or any other. All copies are removed. Remaining words keep their trailing whitespace, or are
    joined with single spaces if ``keep_spacing`` is false.

    Texts shorter than ``window`` lose no words, and a null text becomes an empty string. Duplicate
    rows count as repeats of each other, and ids may be null. Long texts are not truncated, and
    empty input returns no rows. Input columns with the same names as the new ones are replaced.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1: {window}")
    spark = docs.sparkSession
    packed_docs = frames.pack_row(docs, **frames.document_key_columns())
    texts = packed_docs.select(
        "doc", "version", frames.whole_text("row.text").alias("text")
    )
    buckets = frames.bucket_count(spark, frames.total_text_bytes(docs), bucket_bytes)
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(texts, window, buckets)
    )

    # Map-side deduplication depends on chunk contents, so sort to make task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc", "version")
    blocks = frames.map_batches(
        sorted_texts,
        partial(_partition_super_kmers, window, buckets, hot_minimisers),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    spans = frames.stream_groups(
        blocks, "bucket", partial(_find_repeated_spans, window), _SPAN_SCHEMA
    )
    spans_by_doc = spans.groupBy("doc", "version").agg(
        F.expr("collect_set(struct(first, end)) AS cuts")
    )

    docs_with_spans = packed_docs.join(
        spans_by_doc.hint("shuffle_hash"), ["doc", "version"], "left"
    )
    results = frames.with_text_results(
        docs_with_spans, partial(_remove_spans, keep_spacing), _RESULT_SCHEMA, "cuts"
    )
    return frames.unpack_row(results, *results.columns[1:])


def _super_kmers(
    words: Words, hashes: np.ndarray, window: int, hot: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end word indices, and partition key of each super-k-mer."""
    text_indices, word_starts = words.windows(window)
    ngram_size = min(MINIMISER_WORDS, window)
    minima = sequence_hashes(
        hashes, np.arange(len(hashes) - ngram_size + 1), ngram_size
    )
    ngrams_per_window = window - ngram_size + 1
    num_covered = 1
    while num_covered < ngrams_per_window:
        step = min(num_covered, ngrams_per_window - num_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        num_covered = num_covered + step
    partition_keys = minima[word_starts]

    starts, lengths = ragged.runs(partition_keys, text_indices)
    if len(hot):
        is_hot = np.repeat(np.isin(partition_keys[starts], hot), lengths)
        partition_keys[is_hot] = sequence_hashes(hashes, word_starts[is_hot], window)
        starts, lengths = ragged.runs(partition_keys, text_indices)
    return (
        text_indices[starts],
        word_starts[starts],
        word_starts[starts] + lengths + window - 1,
        partition_keys[starts],
    )


def _find_hot_minimisers(texts: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Find the minimisers with enough distinct super-k-mers to fill a bucket.

    The estimate is based on a sample. It affects only partitioning; every window is still counted.
    """

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.Columns]:
        for chunk in frames.iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            hashes = words.hashes()
            _, starts, ends, minimisers = _super_kmers(
                words, hashes, window, np.empty(0)
            )
            content_hashes = sequence_hashes(hashes, starts, ends - starts)
            yield [minimisers.view(np.int64), content_hashes.view(np.int64)]

    sample = texts.select("text").sample(_ROUTING_SAMPLE_FRACTION, seed=0)
    distinct_kmers = frames.map_batches(
        sample, extract_minimisers, "minimiser BIGINT, content BIGINT"
    ).distinct()
    # The rollup's grand total sorts first.
    kmer_counts = (
        distinct_kmers.rollup("minimiser").count().orderBy(F.desc("count"), "minimiser")
    )
    top_minimisers = (
        kmer_counts.filter(F.col("count") >= _HOT_SAMPLE_THRESHOLD)
        .limit(MAX_HOT_MINIMISERS + 1)
        .toArrow()
    )
    counts = top_minimisers["count"].to_numpy()
    candidates = top_minimisers["minimiser"][1:].to_numpy()
    return candidates[counts[1:] * buckets > counts[:1]].view(np.uint64)


def _partition_super_kmers(
    window: int, buckets: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Pack each chunk's super-k-mers into one shuffle block per bucket.

    A string that repeats within the chunk is sent once, with an empty origin span. The spans of
    these local duplicates are sent in a separate block.
    """
    compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
    for chunk in frames.iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        text_indices, starts, ends, partition_keys = _super_kmers(
            words, words.hashes(), window, hot.value
        )
        normalized, offsets = words.spaced()
        strings = _slice_bytes(normalized, offsets[starts], offsets[ends] - 1)
        string_ids, counts = _factorize_strings(strings)
        is_duplicate = counts[string_ids] > 1
        origins = _build_origins(
            chunk, words, text_indices, starts, np.where(is_duplicate, starts, ends)
        )

        blocks = []
        unique_indices = np.unique(string_ids, return_index=True)[1]
        for bucket, members in ragged.groups(partition_keys[unique_indices] % buckets):
            indices = unique_indices[members]
            compressed = compress(
                b"\n".join([strings[index] for index in indices.tolist()])
            )
            blocks.append((bucket, compressed, origins[indices].tobytes()))
        if is_duplicate.any():
            word_to_text = ragged.sequence_indices(words.counts)
            is_repeated = ragged.interval_mask(
                len(words), starts[is_duplicate], ends[is_duplicate]
            )
            starts, ends = ragged.find_true_runs(is_repeated, word_to_text)
            duplicate_spans = _build_origins(
                chunk, words, word_to_text[starts], starts, ends
            )
            blocks.append(
                (
                    hash(duplicate_spans[0].item()) % buckets,
                    None,
                    duplicate_spans.tobytes(),
                )
            )
        if blocks:
            yield list(zip(*blocks))


def _build_origins(
    chunk: pa.RecordBatch,
    words: Words,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    doc_keys = [chunk[column].to_numpy()[text_indices] for column in ("doc", "version")]
    base = words.bounds[text_indices]
    return np.rec.fromarrays(
        [*doc_keys, starts - base, ends - base], _ORIGIN_DTYPE
    ).view(np.ndarray)


def _find_repeated_spans(
    window: int, parcels: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Yield the spans covered by repeated windows in one bucket.

    Only the first copy of each string is kept in memory; later copies are emitted immediately.
    """
    string_to_id = {}
    duplicate_ids = set()
    first_origins = []
    for batch in parcels:
        yield _origins_to_spans(
            _unpack_origins(batch.filter(batch["strings"].is_null()))
        )
        string_blocks = batch.drop_null()
        num_seen = len(string_to_id)
        decompressed = map(zstandard.decompress, string_blocks["strings"].to_pylist())
        string_ids = _assign_string_ids(
            (string for block in decompressed for string in block.split(b"\n")),
            string_to_id,
        )
        is_first = (
            np.diff(np.maximum.accumulate(np.append(num_seen - 1, string_ids))) > 0
        )
        origins = _unpack_origins(string_blocks)
        first_origins.append(origins[is_first])
        duplicate_ids.update(string_ids[~is_first].tolist())
        yield _origins_to_spans(origins[~is_first])

    if string_to_id:
        window_to_string, word_offsets, is_repeated = _count_windows(
            list(string_to_id), window
        )
        starts, stops = ragged.find_true_runs(
            is_repeated | np.isin(window_to_string, list(duplicate_ids)),
            window_to_string,
        )
        spans = np.concatenate(first_origins)[window_to_string[starts]]
        spans["first"] += word_offsets[starts]
        spans["end"] = np.minimum(
            spans["end"], spans["first"] + stops - starts + window - 1
        )
        yield _origins_to_spans(spans)


def _unpack_origins(parcels: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(parcels["origins"].to_pylist()), _ORIGIN_DTYPE)


def _origins_to_spans(origins: np.ndarray) -> frames.Columns:
    is_nonempty = origins["first"] < origins["end"]
    return [origins[name][is_nonempty] for name in _ORIGIN_DTYPE.names]


def _count_windows(strings: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return each window's index into ``strings``, its word offset, and whether it is repeated."""
    chunks = []
    for batch_slice in ragged.batch_slices(
        [len(string) for string in strings], _HASH_CHUNK_BYTES
    ):
        words = Words.of(pa.array(strings[batch_slice], pa.large_binary()))
        string_indices, word_starts = words.windows(window)
        byte_spans = [
            words.starts[word_starts],
            words.ends[word_starts + window - 1],
        ] - words.offsets[string_indices]
        locations = [
            batch_slice.start + string_indices,
            word_starts - words.bounds[string_indices],
            *byte_spans,
        ]
        chunks.append(
            [sequence_hashes(words.hashes(), word_starts, window), *np.int32(locations)]
        )
    hashes, string_indices, word_offsets, starts, ends = map(
        np.concatenate, zip(*chunks)
    )

    sorted_hashes = np.sort(hashes)
    is_repeated = np.zeros(len(hashes), bool)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = np.flatnonzero(
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    for _, members in ragged.groups(
        hashes[candidates] % (len(candidates) // _WINDOW_COMPARISON_BATCH_SIZE + 1)
    ):
        batch_slice = candidates[members]
        locations = zip(
            string_indices[batch_slice].tolist(),
            starts[batch_slice].tolist(),
            ends[batch_slice].tolist(),
        )
        window_ids, counts = _factorize_strings(
            strings[index][start:end] for index, start, end in locations
        )
        is_repeated[batch_slice] = counts[window_ids] > 1
    return string_indices, word_offsets, is_repeated


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _factorize_strings(strings: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``strings``, returning the id of each string and the count of each id."""
    string_ids = _assign_string_ids(strings, {})
    return string_ids, np.bincount(string_ids)


def _assign_string_ids(
    strings: Iterable[bytes], string_to_id: dict[bytes, int]
) -> np.ndarray:
    return np.fromiter(
        (string_to_id.setdefault(string, len(string_to_id)) for string in strings), int
    )


def _remove_spans(
    keep_spacing: bool, texts: pa.Array, cuts: pa.Array
) -> frames.Columns:
    words, spans = Words.of(texts), cuts.flatten()
    base = np.repeat(words.bounds[:-1], ragged.list_lengths(cuts))
    starts, ends = (base + spans.field(name).to_numpy() for name in ("first", "end"))
    is_removed = ragged.interval_mask(len(words), starts, ends)
    word_to_text = ragged.sequence_indices(words.counts)

    starts, ends = ragged.find_true_runs(~is_removed, word_to_text)
    text_indices = word_to_text[starts]
    if keep_spacing:
        byte_starts = np.where(
            starts == words.bounds[text_indices],
            words.offsets[text_indices],
            words.starts[starts],
        )
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.offsets[text_indices + 1],
        )
        fragments = _slice_bytes(words.data, byte_starts, byte_ends)
        separator = ""
    else:
        normalized, offsets = words.spaced()
        fragments = _slice_bytes(normalized, offsets[starts], offsets[ends] - 1)
        separator = " "
    fragments_by_text = ragged.to_list_array(
        pa.array(fragments, pa.string()),
        np.bincount(text_indices, minlength=len(texts)),
    )
    n_removed = np.bincount(word_to_text[is_removed], minlength=len(texts))
    return [words.counts, n_removed, pc.binary_join(fragments_by_text, separator)]
