"""Shingle sets for prefix filtering, sorted by global frequency, with cost-based prefix lengths.

Distinct texts are shuffled once into blocks of a few megabytes. Each block emits its local document
frequency for each shingle and receives the global frequency of those that occur at least twice.
Even a shingle found in a third of all texts therefore takes only one entry per block, and its
posting list is never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames, parcels, ragged
from spikewatch.llm.memory import iter_chunk_slices
from spikewatch.llm.parcels import MessageBatch
from spikewatch.llm.words import Words, sequence_hashes

BLOCK_BYTES = 6 * 2**20
# Maximum prefix matches a text can require of a candidate. Does not affect which pairs are found.
MAX_MATCHES = 8

_MAX_CACHED_DIGESTS = 500_000
_SIGNATURE_BITS = 512
_SHINGLE_SET_SCHEMA = (
    "digest BINARY, n_shingles BIGINT, shared ARRAY<BIGINT>, base INT, matches INT,"
    " typical DOUBLE, signature BINARY"
)


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, width: int, percent: int
) -> DataFrame:
    """Return one shingle set per ``digest``. ``total_bytes`` is the size of the distinct texts.

    Columns:
        n_shingles: Number of distinct 64-bit shingle hashes in the text.
        shared: Hashes that may also occur in other texts, rarest first. Empty if there are too few
            to reach the similarity threshold ``percent``.
        base: Length of the minimal prefix of ``shared`` in which every similar text has a match.
        matches: Required number of prefix matches. The prefix length is ``base + matches - 1``.
        typical: Mean log frequency of the text's shingles.
        signature: Bitmap in which each shared shingle flips one bit. The Hamming distance between
            two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    spark = texts.sparkSession
    n_blocks = frames.bucket_count(spark, total_bytes, BLOCK_BYTES)
    buckets = frames.bucket_count(spark, total_bytes, 2 * BLOCK_BYTES)
    locally_deduped_df = frames.map_batches(
        texts, _deduplicate_within_task, "digest BINARY, text STRING"
    )
    blocks_df = (
        locally_deduped_df.withColumn(
            "block", F.pmod(F.hash("digest"), F.lit(n_blocks))
        )
        .repartition("block")
        .dropDuplicates(["block", "digest"])
    )
    send = partial(parcels.sent, span=parcels.balanced_fan_out(n_blocks))
    local_counts_df = send(
        blocks_df, "block", partial(_emit_shingle_counts, width, buckets)
    )
    frequencies_df = send(
        local_counts_df, "receiver", _aggregate_frequencies
    ).withColumnRenamed("receiver", "block")
    sort_shingles = partial(_order_by_frequency, width, buckets, percent)
    return frames.map_groups(
        [blocks_df, frequencies_df], ["block"], sort_shingles, _SHINGLE_SET_SCHEMA
    )


def required_matches(frequencies: np.ndarray, base: int) -> int:
    """Return the number of required prefix matches that minimises a text's estimated cost.

    Sets with enough overlap share ``m`` shingles within prefixes ``m - 1`` longer than the minimal
    ones. Each extra prefix shingle costs a scan of its posting list. In return, at most one in
    ``m`` scanned postings becomes a candidate, which takes a pass over the set to verify.
    """
    n_postings = np.cumsum(frequencies[: base + MAX_MATCHES - 1] - 1)[base - 1 :]
    n_candidates = np.minimum.accumulate(n_postings / np.arange(1, len(n_postings) + 1))
    return int(np.argmin(n_postings + n_candidates * len(frequencies))) + 1


def _deduplicate_within_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[frames.Columns]:
    """Deduplicate map-side so that a heavily duplicated text is shuffled about once per task."""
    seen = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_DIGESTS:
            seen.clear()
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        unseen_rows = pa.array(
            [row for digest, row in row_by_digest.items() if digest not in seen],
            pa.int64(),
        )
        seen.update(row_by_digest)
        yield batch.select(["digest", "text"]).take(unseen_rows).columns


def _shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    texts = block["text"].combine_chunks()
    shingle_sets = []
    for chunk in iter_chunk_slices(texts):
        words = Words.of(texts[chunk], lower=True)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        lengths = np.repeat(np.minimum(words.counts, width), counts)
        hashes = sequence_hashes(
            words.hashes(), ragged.concat_ranges(words.bounds[:-1], counts), lengths
        )
        for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
            shingles.sort()
        text_indices = ragged.sequence_indices(counts)
        distinct_indices, _ = ragged.runs(hashes, text_indices)
        shingle_sets += np.split(
            hashes[distinct_indices],
            np.searchsorted(distinct_indices, np.cumsum(counts)[:-1]),
        )
    return shingle_sets


def _counter_ids(shingle_sets: list[np.ndarray], buckets: int) -> np.ndarray:
    """Map each shingle to a counter id: bucket in the high 32 bits, counter in the low 32 bits.

    Counter collisions overestimate frequencies, but the global order stays consistent.
    """
    shingles = np.concatenate(shingle_sets)
    return (shingles >> 32) * buckets >> 32 << 32 | shingles & 0xFFFFFFFF


def _emit_shingle_counts(width: int, buckets: int, block: pa.Table) -> MessageBatch:
    sorted_ids = np.sort(_counter_ids(_shingle_sets(block, width), buckets))
    starts, counts = ragged.runs(sorted_ids)
    counter_ids = sorted_ids[starts]
    bucket_starts, sizes = ragged.runs(counter_ids >> 32)
    senders = np.full(len(sizes), block["block"][0].as_py())
    return MessageBatch(
        senders, counter_ids[bucket_starts] >> 32, sizes, counter_ids, counts
    )


def _aggregate_frequencies(rows: pa.Table) -> MessageBatch:
    block_ids, bucket_ids, sizes, counter_ids, counts = MessageBatch.of(rows)
    sorted_keys = np.sort(
        counter_ids << 32 | np.arange(len(counter_ids), dtype=np.uint64)
    )
    order, (starts, lengths) = (sorted_keys & 0xFFFFFFFF).view(np.int64), ragged.runs(
        sorted_keys >> 32
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts[order], starts), lengths)

    shared = np.flatnonzero(totals > 1)
    sizes = np.diff(np.searchsorted(shared, ragged.lengths_to_offsets(sizes)))
    non_empty = np.flatnonzero(sizes)
    responses = MessageBatch(
        bucket_ids[non_empty],
        block_ids[non_empty],
        sizes[non_empty],
        counter_ids[shared],
        totals[shared],
    )
    return responses.by_receiver()


def _order_by_frequency(
    width: int, buckets: int, percent: int, block: pa.Table, answers: pa.Table
) -> frames.Columns:
    digests = block["digest"].combine_chunks()
    shingle_sets = _shingle_sets(block, width)
    senders, _, sizes, counter_ids, totals = MessageBatch.of(answers)
    counter_ids |= np.repeat(senders.astype(np.uint64), sizes) << 32
    lookup_indices = pc.index_in(
        _counter_ids(shingle_sets, buckets), pa.array(counter_ids)
    ).fill_null(len(totals))
    n_shingles = np.array([len(shingles) for shingles in shingle_sets])
    frequencies = np.split(
        np.append(totals, 1)[lookup_indices.to_numpy()], np.cumsum(n_shingles)[:-1]
    )
    return [
        digests,
        n_shingles,
        *zip(*map(partial(_build_prefix, percent), shingle_sets, frequencies)),
    ]


def _build_prefix(percent: int, shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
    shared = np.flatnonzero(frequencies > 1)
    min_overlap = max(-(-len(shingles) * percent // 100), 1)
    base = len(shared) - min_overlap + 1
    if base < 1:
        return [], None, None, None, None
    order = shared[np.argsort(frequencies[shared], kind="stable")]
    matches = required_matches(frequencies[order], base)
    sorted_shingles = shingles[order].view(np.int64)
    bit_flips = np.bincount(
        sorted_shingles % _SIGNATURE_BITS, minlength=_SIGNATURE_BITS
    )
    return (
        sorted_shingles,
        base,
        matches,
        np.log(frequencies).mean(),
        np.packbits(bit_flips & 1).tobytes(),
    )
