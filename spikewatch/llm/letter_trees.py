"""Find word pairs at edit distance 1 within a tile, using a k-d tree over their letter counts.

Count vectors are unary-encoded: one bit for each letter's first, second, third... occurrence. A
bounding box's lower corner is thus the AND of its vectors and its upper corner their OR, and a
word's letter surplus and deficit relative to a whole box take just two population counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spikewatch.llm import ragged

_QUERIES_PER_WALK = 2048
_EDITS_PER_LOOKUP = 2**19
_LETTERS_PER_COMPARISON = 2**21

Pairs = tuple[np.ndarray, np.ndarray]


class CountTree:
    """A k-d tree over distinct count vectors, built level by level, with one vector per leaf.

    Each node is split on the letter and count that divide it most evenly.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        bits = np.unpackbits(vectors.view(np.uint8), axis=1, bitorder="little")
        members = np.arange(len(vectors))
        sizes = np.array([len(vectors)])
        n_nodes = 0
        levels = []
        while len(members):
            starts = ragged.lengths_to_offsets(sizes)[:-1]
            is_inner = sizes > 1
            n_nodes = n_nodes + len(sizes)
            levels.append(
                (
                    np.bitwise_and.reduceat(vectors[members], starts),
                    np.bitwise_or.reduceat(vectors[members], starts),
                    np.where(is_inner, n_nodes + 2 * (np.cumsum(is_inner) - 1), -1),
                    members[starts],
                )
            )
            bit_counts = np.add.reduceat(bits[members], starts, dtype=np.int32)
            split_bits = np.abs(
                2 * bit_counts - sizes[:, None].astype(np.int32)
            ).argmin(axis=1)
            node_idx = ragged.sequence_indices(sizes)
            child_idx = (2 * node_idx + bits[members, split_bits[node_idx]])[
                is_inner[node_idx]
            ]
            members = members[is_inner[node_idx]][np.argsort(child_idx, kind="stable")]
            sizes = np.unique_counts(child_idx).counts
        self._low, self._high, self._first_child, self._vector = map(
            np.concatenate, zip(*levels)
        )
        self.boxes_tested = 0

    def within(self, queries: np.ndarray, max_surplus: int, max_deficit: int) -> Pairs:
        """Return (query, vector) index pairs where the query's surplus and deficit are within limits."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        matches = [(query[:0], node[:0])]
        while len(query):
            self.boxes_tested += len(query)
            counts = queries[query]
            in_range = _count_letters(counts & ~self._high[node]) <= max_surplus
            in_range &= _count_letters(self._low[node] & ~counts) <= max_deficit
            query, node = query[in_range], node[in_range]
            child = self._first_child[node]
            is_leaf = child < 0
            matches.append((query[is_leaf], self._vector[node[is_leaf]]))
            query, child = query[~is_leaf], child[~is_leaf]
            query = np.concatenate([query, query])
            node = np.concatenate([child, child + 1])
        return tuple(map(np.concatenate, zip(*matches)))


def letter_matrix(words: list[str]) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


def count_vectors(*matrices: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each letter matrix's count vectors, in a shared bit layout, and the letter of each bit."""
    occurrences = list(map(_encode_letter_occurrences, matrices))
    layout = np.unique(np.concatenate([np.unique(encoded) for encoded in occurrences]))
    n_lanes, vectors = -(-len(layout) // 64), []
    for encoded in occurrences:
        bit = np.searchsorted(layout, encoded)
        packed = np.zeros(len(encoded) * n_lanes, "<u8")
        lane = np.arange(len(encoded))[:, None] * n_lanes + (bit >> 6)
        np.add.at(
            packed, lane.ravel(), np.uint64(1) << (bit.ravel() & 63).astype(np.uint64)
        )
        vectors.append(packed.reshape(-1, n_lanes))
    return vectors, (layout >> 32).astype(np.uint32)


def find_one_edit_pairs(queries: np.ndarray, indexed: np.ndarray) -> Iterator[Pairs]:
    """Yield the row index pairs of two letter matrices whose words are at edit distance 1.

    ``queries`` are one letter longer than ``indexed``, or the same length. In the latter case a pair
    is reported only when the query has the smaller letter, so searching both ways finds it once.
    """
    is_substitution = queries.shape[1] == indexed.shape[1]
    (query_vecs, index_vecs), bit_letters = count_vectors(queries, indexed)
    (query_vecs, anagram_class), (index_vecs, _) = _distinct_rows(
        query_vecs
    ), _distinct_rows(index_vecs)
    tree = CountTree(index_vecs)
    verifier = _LetterOrderVerifier(queries, anagram_class, indexed)
    for start in range(0, len(query_vecs), _QUERIES_PER_WALK):
        query, vector = tree.within(
            query_vecs[start : start + _QUERIES_PER_WALK], 1, int(is_substitution)
        )
        query += start
        extra = query_vecs[query] & ~index_vecs[vector]
        missing = index_vecs[vector] & ~query_vecs[query]
        removed = bit_letters[_set_bit_index(extra)]
        added = bit_letters[_set_bit_index(missing)]
        mask = removed < added if is_substitution else slice(None)
        yield from verifier.confirm(query[mask], removed[mask], added[mask])


class _LetterOrderVerifier:
    """Verifies that words with similar letter counts also match in letter order.

    Two count vectors determine which letter is removed and which is added. So instead of comparing
    two anagram classes pairwise, that edit is applied at each position of the letter, and the result
    is looked up by checksum and then compared letter by letter.
    """

    def __init__(
        self, queries: np.ndarray, anagram_class: np.ndarray, indexed: np.ndarray
    ) -> None:
        self._seekers, self._indexed = queries, indexed
        self._replaces = queries.shape[1] == indexed.shape[1]
        self._factors = np.random.default_rng(0).integers(
            0, 2**64, indexed.shape[1], np.uint64
        )
        checksums = (indexed * self._factors).sum(axis=1)
        self._by_sum = np.argsort(checksums)
        self._sums = checksums[self._by_sum]

        is_candidate = np.ones(queries.shape, bool)
        if self._replaces:
            terms = queries * self._factors
            self._sums_without = terms.sum(axis=1, keepdims=True) - terms
        else:
            # Deleting either of two adjacent equal letters gives the same word, so try only the first.
            is_candidate[:, 1:] = queries[:, 1:] != queries[:, :-1]
            self._sums_without = np.zeros(queries.shape, np.uint64)
            self._sums_without[:, 1:] = (queries[:, :-1] * self._factors).cumsum(axis=1)
            suffix_sums = (queries[:, 1:] * self._factors)[:, ::-1].cumsum(axis=1)[
                :, ::-1
            ]
            self._sums_without[:, :-1] += suffix_sums
        keys = (anagram_class[:, None] << 32 | queries)[is_candidate]
        key_order = np.argsort(keys)
        self._keys = keys[key_order]
        self._places = np.flatnonzero(is_candidate)[key_order]

    def confirm(
        self, anagram_class: np.ndarray, removed: np.ndarray, added: np.ndarray
    ) -> Iterator[Pairs]:
        """Apply each edit to its anagram class, and yield the matching (query, indexed) row pairs."""
        starts, counts = _equal_ranges(self._keys, anagram_class << 32 | removed)
        for batch in ragged.batch_slices(counts, _EDITS_PER_LOOKUP):
            flat_positions = self._places[
                ragged.concat_ranges(starts[batch], counts[batch])
            ]
            query, position = np.divmod(flat_positions, self._seekers.shape[1])
            letter = np.repeat(added[batch], counts[batch])
            checksums = self._sums_without[query, position]
            if self._replaces:
                checksums += letter * self._factors[position]
            offsets, n_hits = _equal_ranges(self._sums, checksums)
            word = self._by_sum[ragged.concat_ranges(offsets, n_hits)]
            edit = ragged.sequence_indices(n_hits)
            step = max(1, _LETTERS_PER_COMPARISON // self._seekers.shape[1])
            for start in range(0, len(edit), step):
                edits = edit[start : start + step]
                words = word[start : start + step]
                edited = self._edited(query[edits], position[edits], letter[edits])
                is_equal = (edited == self._indexed[words]).all(axis=1)
                yield query[edits][is_equal], words[is_equal]

    def _edited(
        self, query: np.ndarray, position: np.ndarray, letter: np.ndarray
    ) -> np.ndarray:
        words = self._seekers[query]
        columns = np.arange(self._indexed.shape[1])
        if self._replaces:
            return np.where(columns == position[:, None], letter[:, None], words)
        return np.where(columns < position[:, None], words[:, :-1], words[:, 1:])


def _encode_letter_occurrences(letters: np.ndarray) -> np.ndarray:
    """Pack each letter into the high bits, and its occurrence index in the word into the low bits."""
    sorted_letters = np.sort(letters, axis=1).astype(np.int64)
    columns = np.arange(letters.shape[1])
    is_run_start = np.diff(sorted_letters, axis=1, prepend=-1) != 0
    return sorted_letters << 32 | columns - np.maximum.accumulate(
        is_run_start * columns, axis=1
    )


def _distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort(vectors.T)
    inverse = np.empty(len(vectors), np.int64)
    is_run_start = np.ones(len(vectors), bool)
    is_run_start[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    inverse[order] = np.cumsum(is_run_start) - 1
    return vectors[order[is_run_start]], inverse


def _count_letters(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(vectors), dtype=np.int32)


def _set_bit_index(vectors: np.ndarray) -> np.ndarray:
    """Return the index of each vector's only set bit, or 0 if no bit is set."""
    lane = vectors.argmax(axis=1)
    bit = np.maximum(vectors[np.arange(len(vectors)), lane], 1)
    return 64 * lane + np.bitwise_count(bit - 1)


def _equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.searchsorted(sorted_values, targets)
    counts = np.zeros(len(targets), np.int64)
    present = np.flatnonzero(sorted_values.take(starts, mode="clip") == targets)
    counts[present] = (
        np.searchsorted(sorted_values, targets[present], "right") - starts[present]
    )
    return starts, counts
