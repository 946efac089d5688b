"""Sorted, compressed spill runs of per-document counts of id pairs.

A pair is encoded as one integer: a radix digit of its first id, the first id, and the second id.
Sorting therefore groups records by radix partition, and by first id within each partition.

A run's heads are its distinct pairs and their document counts, stored as a list of zstd frames.
Merging needs only the heads, and decodes one frame per run at a time. The postings, which list each
pair's documents and link counts, are stored in one additional frame.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard

from spikewatch.llm import ragged

ID_BITS = 24
MAX_RADIX_BITS = 63 - 2 * ID_BITS
FRAME_PAIRS = 2**14

_LEVEL = 1
_COLUMN = struct.Struct("<QB")

HeadFrames = list[bytes]


class PairCounts(NamedTuple):
    """Encoded pairs in ascending order, with the document count of each."""

    pairs: np.ndarray
    documents: np.ndarray


class PairRecords(NamedTuple):
    """Link counts per pair and document, sorted by pair and then by document slot."""

    pairs: np.ndarray
    slots: np.ndarray
    links: np.ndarray


def encode_pairs(
    first_ids: np.ndarray, second_ids: np.ndarray, radix_bits: int
) -> np.ndarray:
    """Encode each id pair as one integer.

    The radix digit comes from the low bits of the first id, because frequent ids are small.
    """
    return (
        (first_ids & (1 << radix_bits) - 1) << ID_BITS | first_ids
    ) << ID_BITS | second_ids


def decode_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second ids of pairs encoded by :func:`encode_pairs`."""
    mask = (1 << ID_BITS) - 1
    return pairs >> ID_BITS & mask, pairs & mask


def spill(records: PairRecords) -> Iterator[tuple[int, HeadFrames, bytes]]:
    """Yield the partition id, heads and postings of each non-empty radix partition."""
    pair_starts, doc_counts = ragged.runs(records.pairs)
    pairs = records.pairs[pair_starts]
    offsets = ragged.lengths_to_offsets(doc_counts)
    slot_deltas = np.diff(records.slots, prepend=0)
    slot_deltas[pair_starts] = records.slots[pair_starts]
    for start, size in zip(*ragged.runs(pairs >> 2 * ID_BITS)):
        stop = start + size
        frame_slices = (
            slice(i, min(i + FRAME_PAIRS, stop))
            for i in range(start, stop, FRAME_PAIRS)
        )
        heads = [
            _pack_head_frame(PairCounts(pairs[s], doc_counts[s])) for s in frame_slices
        ]
        rows = slice(offsets[start], offsets[stop])
        yield int(pairs[start] >> 2 * ID_BITS), heads, pack(
            slot_deltas[rows], records.links[rows]
        )


def merge(runs: Iterable[HeadFrames]) -> HeadFrames:
    """K-way merge the heads of several runs, summing the document counts of equal pairs.

    A heap yields frames in order of their first pair, so the counts of all smaller pairs are final
    when a frame is read. Pairs with the same first id are never split across output frames.
    """
    merged, pending, num_new_pairs = [], [], 0
    for frame in heapq.merge(
        *map(read_heads, runs), key=lambda counts: counts.pairs[0]
    ):
        if num_new_pairs >= FRAME_PAIRS:
            pairs, doc_counts = _merge_counts(pending)
            num_final = np.searchsorted(pairs, frame.pairs[0] >> ID_BITS << ID_BITS)
            if num_final:
                merged.append(
                    _pack_head_frame(
                        PairCounts(pairs[:num_final], doc_counts[:num_final])
                    )
                )
            # Amortize sorting: re-sort leftover pairs only after at least as many have been added.
            pending = [PairCounts(pairs[num_final:], doc_counts[num_final:])]
            num_new_pairs = num_final - len(pairs)
        pending.append(frame)
        num_new_pairs += len(frame.pairs)
    return [*merged, _pack_head_frame(_merge_counts(pending))] if pending else merged


def read_heads(heads: HeadFrames) -> Iterator[PairCounts]:
    """Decode a run's heads one frame at a time."""
    for first_pair, deltas, doc_counts in map(unpack, heads):
        yield PairCounts(first_pair + np.cumsum(deltas), doc_counts)


def flag_maxima(
    totals: HeadFrames,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a merged run's pairs, their counts, and a mask of the maximum counts per first id."""
    for pairs, doc_counts in read_heads(totals):
        starts, sizes = ragged.runs(pairs >> ID_BITS)
        max_counts = np.repeat(np.maximum.reduceat(doc_counts, starts), sizes)
        yield pairs, doc_counts, doc_counts == max_counts


def pack_run_contributions(
    totals: HeadFrames, runs: Iterable[tuple[HeadFrames, bytes]]
) -> Iterator[bytes]:
    """Yield one packed frame of per-document aggregates for each run.

    The columns are the document slot, its number of links whose pair has the maximum count for its
    first id, and the sum of the pairs' total document counts over all its links.
    """
    all_pairs, all_counts, is_max = map(np.concatenate, zip(*flag_maxima(totals)))
    for heads, postings in runs:
        pairs, doc_counts = map(np.concatenate, zip(*read_heads(heads)))
        slot_deltas, links = unpack(postings)
        slots = np.cumsum(slot_deltas)
        pair_starts = ragged.lengths_to_offsets(doc_counts)[:-1]
        slots -= np.repeat(slots[pair_starts] - slot_deltas[pair_starts], doc_counts)
        pair_indices = np.searchsorted(all_pairs, pairs)
        sums = np.zeros((2, slots.max() + 1), np.int64)
        for total, values in zip(sums, (is_max, all_counts)):
            np.add.at(total, slots, links * np.repeat(values[pair_indices], doc_counts))
        nonzero_slots = np.flatnonzero(sums[1])
        yield pack(nonzero_slots, *sums[:, nonzero_slots])


def pack(*columns: np.ndarray) -> bytes:
    """Compress non-negative integer columns into one zstd frame, splitting each into byte planes."""
    parts = []
    for column in columns:
        width = np.min_scalar_type(column.max(initial=0)).itemsize
        planes = column.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        parts += [
            _COLUMN.pack(len(column), width),
            *(plane.tobytes() for plane in planes),
        ]
    # Flush a separate block per plane so that each gets its own entropy coding.
    writer = zstandard.ZstdCompressor(_LEVEL).compressobj(sum(map(len, parts)))
    blocks = [
        writer.compress(p) + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in parts
    ]
    return b"".join([*blocks, writer.flush()])


def unpack(frame: bytes) -> list[np.ndarray]:
    """Decode a frame written by :func:`pack` into int64 columns."""
    data = zstandard.decompress(frame)
    offset = 0
    columns = []
    while offset < len(data):
        size, width = _COLUMN.unpack_from(data, offset)
        planes = np.frombuffer(
            data, np.uint8, size * width, offset + _COLUMN.size
        ).reshape(width, size)
        columns.append(
            np.stack(planes, axis=1).view(f"<u{width}").ravel().astype(np.int64)
        )
        offset += _COLUMN.size + size * width
    return columns


def _pack_head_frame(counts: PairCounts) -> bytes:
    first_pair = counts.pairs[:1]
    return pack(first_pair, np.diff(counts.pairs, prepend=first_pair), counts.documents)


def _merge_counts(frames: list[PairCounts]) -> PairCounts:
    pairs, doc_counts = map(np.concatenate, zip(*frames))
    order = np.argsort(pairs, kind="stable")
    starts, _ = ragged.runs(pairs[order])
    return PairCounts(pairs[order[starts]], np.add.reduceat(doc_counts[order], starts))
