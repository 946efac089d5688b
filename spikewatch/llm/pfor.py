"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Values are split into blocks of :data:`BLOCK_SIZE`; the last block is padded with its last value.
Each block stores its minimum and bit-packs the deltas from it at the width that fits a chosen
percentile of them. The high bits of the few deltas that don't fit go to the block's exception list.
All fields are little-endian::

    stream      header, index, blocks
    header      "PFOR", value count u32
    index       per block, its start offset in the stream, u32
    block       minimum u32, width u8, exception count u8, exception bytes u8, packed, exceptions
    packed      the low `width` bits of each delta, least significant bit first
    exception   position in the block u8, remaining bits in `exception bytes`
"""

from __future__ import annotations

import math
import struct

import numpy as np

from spikewatch.llm.ragged import lengths_to_offsets, sequence_indices, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90

_MAGIC = b"PFOR"
_STREAM_HEADER = struct.Struct("<4sI")
_BLOCK_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("extra", "u1")]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode ``values`` so that at least ``percentile`` percent of each block needs no patching."""
    if not 0 < percentile <= 100:
        raise ValueError(f"percentile must be above 0 and at most 100: {percentile}")
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype("<u4").reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    sorted_deltas = np.sort(blocks, axis=1)
    widths = _bit_lengths(
        sorted_deltas[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    exception_bytes = (_bit_lengths(sorted_deltas[:, -1]) - widths + 7) // 8
    block_ids, positions = np.nonzero(
        blocks > ((1 << widths) - 1).astype("<u4")[:, None]
    )
    exception_counts = np.bincount(block_ids, minlength=len(blocks))

    sizes = (
        _BLOCK_HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * widths
        + exception_counts * (1 + exception_bytes)
    )
    bounds = _STREAM_HEADER.size + 4 * len(blocks) + lengths_to_offsets(sizes)
    starts = bounds[:-1]
    stream = np.zeros(bounds[-1], np.uint8)
    header_and_index = (
        _STREAM_HEADER.pack(_MAGIC, len(values)) + starts.astype("<u4").tobytes()
    )
    stream[: len(header_and_index)] = np.frombuffer(header_and_index, np.uint8)
    block_headers = np.rec.fromarrays(
        [minima, widths, exception_counts, exception_bytes], _BLOCK_HEADER_DTYPE
    ).tobytes()
    stream[_expand_offsets(starts, _BLOCK_HEADER_DTYPE.itemsize).ravel()] = (
        np.frombuffer(block_headers, np.uint8)
    )

    packed_offsets = starts + _BLOCK_HEADER_DTYPE.itemsize
    for width in np.unique(widths[widths > 0]).tolist():
        same_width = np.flatnonzero(widths == width)
        stream[_expand_offsets(packed_offsets[same_width], _BYTES_PER_BIT * width)] = (
            _pack(blocks[same_width], width)
        )

    patch_offsets = _exception_offsets(
        packed_offsets, widths, exception_counts, exception_bytes
    )
    high_bits = blocks[block_ids, positions] >> widths[block_ids]
    stream[patch_offsets] = positions
    for byte in range(4):
        has_byte = exception_bytes[block_ids] > byte
        stream[patch_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return stream.tobytes()


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values ``[start:stop]``, using the index to read only their blocks."""
    magic, count = _STREAM_HEADER.unpack_from(encoded)
    if magic != _MAGIC:
        raise ValueError("not a patched frame-of-reference stream")
    start, stop, _ = slice(start, stop).indices(count)
    stream = np.frombuffer(encoded, np.uint8)
    index = np.frombuffer(encoded, "<u4", -(-count // BLOCK_SIZE), _STREAM_HEADER.size)
    starts = index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)].astype(np.int64)
    block_headers = np.frombuffer(
        stream[_expand_offsets(starts, _BLOCK_HEADER_DTYPE.itemsize)].tobytes(),
        _BLOCK_HEADER_DTYPE,
    )
    widths, exception_counts, exception_bytes = (
        block_headers[name].astype(np.int64) for name in _BLOCK_HEADER_DTYPE.names[1:]
    )

    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    packed_offsets = starts + _BLOCK_HEADER_DTYPE.itemsize
    for width in np.unique(widths[widths > 0]).tolist():
        same_width = np.flatnonzero(widths == width)
        blocks[same_width] = _unpack(
            stream[_expand_offsets(packed_offsets[same_width], _BYTES_PER_BIT * width)],
            width,
        )

    block_ids = sequence_indices(exception_counts)
    patch_offsets = _exception_offsets(
        packed_offsets, widths, exception_counts, exception_bytes
    )
    high_bits = np.zeros(len(block_ids), np.int64)
    for byte in range(4):
        has_byte = exception_bytes[block_ids] > byte
        high_bits[has_byte] |= (
            stream[patch_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    blocks[block_ids, stream[patch_offsets]] |= (high_bits << widths[block_ids]).astype(
        "<u4"
    )
    blocks += block_headers["minimum"][:, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(stop - start, 0)]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _expand_offsets(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def _exception_offsets(
    packed_offsets: np.ndarray,
    widths: np.ndarray,
    counts: np.ndarray,
    exception_bytes: np.ndarray,
) -> np.ndarray:
    list_offsets = packed_offsets + _BYTES_PER_BIT * widths
    return np.repeat(list_offsets, counts) + concat_ranges(0, counts) * np.repeat(
        1 + exception_bytes, counts
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight values into ``width`` bytes, assembled in 64-bit words."""
    groups = (
        (blocks & np.uint32(2**width - 1)).reshape(-1, 8).T.astype("<u8", order="C")
    )
    words = np.zeros((-(-width // 8), groups.shape[1]), "<u8")
    for position, values in enumerate(groups):
        word, shift = divmod(position * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return (
        np.ascontiguousarray(words.T).view(np.uint8)[:, :width].reshape(len(blocks), -1)
    )


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.pad(packed.reshape(-1, width), [(0, 0), (0, -width % 8)]).view("<u8").T
    groups = np.empty((words.shape[1], 8), "<u4")
    for position in range(8):
        word, shift = divmod(position * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << (64 - shift)
        groups[:, position] = values & (2**width - 1)
    return groups.reshape(-1, BLOCK_SIZE)
