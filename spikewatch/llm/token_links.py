"""Align two tokenizations of a block of texts into groups, and link the tokens within each group.

Both tokenizers split at word boundaries, so no group spans multiple words. Groups and links are
therefore computed once per distinct word in the block, and then mapped back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spikewatch.llm import ragged
from spikewatch.llm.byte_tokens import WordTokenCache
from spikewatch.llm.spill_runs import ID_BITS, PairRecords, encode_pairs

# "," separates ids from one tokenizer, "|" separates the two tokenizers, and ";" separates groups.
_DELIMITERS = ",|;"


class AlignedBlock:
    """Token alignment groups for a block of a few megabytes of non-null texts.

    A text's slot is its index in the block. Empty texts have no tokens, and neither do texts that
    either tokenizer fails to round-trip exactly.
    """

    def __init__(self, texts: pa.Array, token_cache: WordTokenCache) -> None:
        words, words_per_text = token_cache.split(texts)
        encoded_words = words.dictionary_encode()
        self._sides = token_cache.tokens(encoded_words.dictionary)
        self._vocabulary = max(
            len(tokenizer.spellings) for tokenizer in token_cache.tokenizers
        )

        word_ids = encoded_words.indices.to_numpy()
        slots = ragged.sequence_indices(words_per_text)
        has_tokens = pc.binary_length(texts).to_numpy() > 0
        has_tokens[slots[self._sides[0].counts[word_ids] == 0]] = False
        self._kinds = word_ids[has_tokens[slots]]
        self._slots = slots[has_tokens[slots]]
        self._text_bounds = ragged.lengths_to_offsets(words_per_text * has_tokens)

        # For each tokenizer, compute the token offset of every group, followed by the total count.
        byte_offsets = [
            ragged.lengths_to_offsets(t.widths[s.ids])
            for t, s in zip(token_cache.tokenizers, self._sides)
        ]
        boundary_counts = np.zeros(byte_offsets[0][-1] + 1, np.int8)
        for offsets in byte_offsets:
            boundary_counts[offsets] += 1
        self._group_bounds = [
            np.flatnonzero(boundary_counts[offsets] == 2) for offsets in byte_offsets
        ]
        word_token_offsets = ragged.lengths_to_offsets(self._sides[0].counts)
        self._first_groups = np.searchsorted(self._group_bounds[0], word_token_offsets)

    def sizes(self) -> list[np.ndarray]:
        """Return per-text counts of each tokenizer's tokens, of groups, and of links."""
        link_offsets = ragged.lengths_to_offsets(
            np.multiply(*map(np.diff, self._group_bounds))
        )[self._first_groups]
        counts_per_word = [
            *(s.counts for s in self._sides),
            np.diff(self._first_groups),
            np.diff(link_offsets),
        ]
        return [
            np.diff(ragged.lengths_to_offsets(n[self._kinds])[self._text_bounds])
            for n in counts_per_word
        ]

    def listings(self) -> Iterator[bytes]:
        """Serialize each text's groups in the format ``1,2|7;3|8,9``."""
        (first_bounds, second_bounds), ids = self._group_bounds, [
            side.ids for side in self._sides
        ]
        label_indices = np.empty(first_bounds[-1] + second_bounds[-1], np.int64)
        for delimiter_index, (bounds, other_offsets) in enumerate(
            ((first_bounds, second_bounds[:-1]), (second_bounds, first_bounds[1:])), 1
        ):
            positions = ragged.concat_ranges(
                bounds[:-1] + other_offsets, np.diff(bounds)
            )
            label_indices[positions] = ids[delimiter_index - 1] * len(_DELIMITERS)
            label_indices[bounds[1:] + other_offsets - 1] += delimiter_index
        labels = _token_labels(self._vocabulary).take(label_indices)
        words = _concat_by_offsets(
            labels, (first_bounds + second_bounds)[self._first_groups]
        ).take(self._kinds)
        data = memoryview(words.buffers()[2] or b"")
        offsets = _byte_offsets(words)[self._text_bounds]
        return (
            bytes(data[start:stop][:-1]) for start, stop in pairwise(offsets.tolist())
        )

    def records(self, radix_bits: int) -> PairRecords:
        """Count the links for each pair of token ids in each text."""
        pairs, links, word_bounds = self._word_links(radix_bits)
        # Dense ranks let pair, slot and link count fit in one key, which sorts several times faster.
        (pairs, pair_ranks), (links, link_ranks) = map(
            np.unique_inverse, (pairs, links)
        )
        slot_bits = len(self._text_bounds).bit_length()
        link_bits = len(links).bit_length()
        counts = np.diff(word_bounds)[self._kinds]
        keys = pair_ranks << slot_bits + link_bits | link_ranks
        keys = keys[ragged.concat_ranges(word_bounds[self._kinds], counts)]
        keys |= np.repeat(self._slots << link_bits, counts)
        keys.sort()
        cumulative_links = ragged.lengths_to_offsets(links[keys & (1 << link_bits) - 1])
        keys >>= link_bits
        starts, _ = ragged.runs(keys)
        keys = keys[starts]
        totals = np.diff(cumulative_links[starts], append=cumulative_links[-1])
        return PairRecords(
            pairs[keys >> slot_bits], keys & (1 << slot_bits) - 1, totals
        )

    def _word_links(self, radix_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's encoded pairs, their link counts, and each word's offset into them.

        Duplicate ids within a group are aggregated before the cross product, so long groups with
        few distinct ids stay cheap.
        """
        id_counts = []
        for side, bounds in zip(self._sides, self._group_bounds):
            keys, counts = np.unique_counts(
                ragged.sequence_indices(np.diff(bounds)) << ID_BITS | side.ids
            )
            id_counts.append((keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts))
        (first_groups, first_ids, first_counts), (
            second_groups,
            second_ids,
            second_counts,
        ) = id_counts
        second_bounds = ragged.lengths_to_offsets(np.bincount(second_groups))
        fanout = np.diff(second_bounds)[first_groups]
        first_indices = ragged.sequence_indices(fanout)
        second_indices = ragged.concat_ranges(second_bounds[first_groups], fanout)
        return (
            encode_pairs(
                first_ids[first_indices], second_ids[second_indices], radix_bits
            ),
            first_counts[first_indices] * second_counts[second_indices],
            np.searchsorted(first_groups[first_indices], self._first_groups),
        )


@cache
def _token_labels(vocabulary: int) -> pa.Array:
    labels = (
        f"{token_id}{delimiter}"
        for token_id in range(vocabulary)
        for delimiter in _DELIMITERS
    )
    return pa.array(labels, pa.large_binary())


def _byte_offsets(strings: pa.Array) -> np.ndarray:
    return ragged.lengths_to_offsets(pc.binary_length(strings).to_numpy())


def _concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between consecutive ``offsets`` without copying their data."""
    buffers = [
        None,
        pa.py_buffer(_byte_offsets(strings)[offsets]),
        strings.buffers()[2],
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
