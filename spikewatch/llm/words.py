"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spikewatch.llm.ragged import lengths_to_offsets, sequence_indices, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LONG_WORD_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated bytes of all texts.
        offsets: The start offset of each text in ``data``, followed by the total byte length.
        starts, ends: The start and exclusive end offset of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
        also_cut: Callable[[bytes], np.ndarray] | None = None,
    ) -> Words:
        """Split non-null ``texts`` at ASCII ``separators`` and at offsets returned by ``also_cut``.

        ``lower`` lowercases ASCII letters only.
        """
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = (
            data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
        )
        data = data.lower() if lower else data
        offsets = offsets - offsets[0]

        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = ~byte_mask(data, separators)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[offsets] = True
        if also_cut:
            is_boundary[also_cut(data)] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return sequence_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def strings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return gaps_and_words.take(np.arange(1, 2 * len(self), 2))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words joined with a space after each, and their offsets plus the end offset."""
        word_list = pa.LargeListArray.from_arrays([0, len(self)], self.strings())
        joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        return joined + b" ", lengths_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix64(hashes + lengths.view(np.uint64))


def byte_mask(data: bytes, charset: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``charset``."""
    return np.frombuffer(
        data.translate(bytes(byte in charset for byte in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes all their bits."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit rolling hash of each span of word ``hashes``, in constant time per span."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(hashes))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), size))
