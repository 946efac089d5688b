"""An array-backed Aho-Corasick automaton over word ids that matches all n-grams of a set of texts.

A text's sliding windows overlap, so a plain trie would store each word once per window offset.
Instead, a state is a span of the texts themselves: the ``position`` where its words first occur
and its length, or ``depth``. The edge that continues along the text is implicit, and each position
adds at most one explicit edge. A failure link drops the state's first word, so it points to the
next position or to the earlier one that it branches from. Memory use is about 35 bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spikewatch.llm import ragged

UNKNOWN_ID = -1

_LANE_WORDS = 128
_WORD_BITS = 26


class Automaton:
    """Match every n-gram of ``window_size`` words in the texts. Shorter texts are matched in full.

    Attributes:
        texts: The source text index of every window, sorted by accepting state.
    """

    def __init__(
        self, word_ids: np.ndarray, lengths: np.ndarray, window_size: int
    ) -> None:
        """Build the automaton from the texts' concatenated word ids and their lengths in words."""
        self._window = window_size = int(min(window_size, lengths.max(initial=1)))
        if (
            len(word_ids) >> _WORD_BITS
            or (2 * len(word_ids) * (window_size + 1)) >> 63 - _WORD_BITS
        ):
            raise ValueError(
                f"{len(word_ids)} words in windows of {window_size} are too many to number"
            )
        non_empty = np.flatnonzero(lengths)
        starts = ragged.lengths_to_offsets(lengths[non_empty] + 1)[:-1] + 1
        lengths = lengths[non_empty]
        # The root (position 0) and the separator after each text hold a sentinel that never matches.
        self._words = np.full(len(word_ids) + len(lengths) + 1, UNKNOWN_ID, np.int32)
        self._words[ragged.concat_ranges(starts, lengths)] = word_ids
        self._build_trie()

        widths = np.minimum(lengths, window_size)
        self._widths = np.unique(widths)
        window_counts = lengths - widths + 1
        depths = np.repeat(widths, window_counts)
        accepting = self._states(
            self._first(ragged.concat_ranges(starts, window_counts), depths), depths
        )
        order = np.argsort(accepting, kind="stable")
        self._accepting = accepting[order]
        self.texts = np.repeat(non_empty.astype(np.int32), window_counts)[order]

    def matches(
        self, word_ids: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start, end and accepting state of all matches that lie within one document.

        :data:`UNKNOWN_ID` always resets to the root, so the segments between unknown words are
        independent. They are scanned as vectorized lanes, and long segments are split into several
        lanes that overlap by one window.
        """
        starts, ends = ragged.find_true_runs(word_ids != UNKNOWN_ID, doc_indices)
        min_width = self._widths.min(initial=self._window)
        lane_counts = np.maximum(-((min_width - 1 - ends + starts) // _LANE_WORDS), 0)
        cursor = np.repeat(starts, lane_counts) + _LANE_WORDS * ragged.concat_ranges(
            0, lane_counts
        )
        stop = np.minimum(
            cursor + _LANE_WORDS + self._window - 1, np.repeat(ends, lane_counts)
        )
        position, depth = np.zeros((2, len(cursor)), np.int64)
        while len(cursor):
            self._advance(position, depth, word_ids[cursor])
            cursor += 1
            yield from self._outputs(cursor, position, depth, min_width)
            cursor, stop, position, depth = (
                array[cursor < stop] for array in (cursor, stop, position, depth)
            )

    def texts_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count in :attr:`texts` for each accepting state."""
        starts = np.searchsorted(self._accepting, states)
        return starts, np.searchsorted(self._accepting, states, "right") - starts

    def _build_trie(self) -> None:
        """Group positions by one more word per level until each diverges from all earlier ones."""
        self._parent = np.zeros(len(self._words), np.int32)
        self._shared = np.zeros(len(self._words), np.min_scalar_type(self._window))
        positions = np.flatnonzero(self._words != UNKNOWN_ID).astype(np.int32)
        edges = [np.array([-1])]
        targets = [np.zeros(1, np.int32)]
        for depth in range(self._window):
            positions = positions[self._words[positions + depth] != UNKNOWN_ID]
            parent_words = self._words[self._parent[positions] + depth]
            diverging = positions[self._words[positions + depth] != parent_words]
            edge_keys = self._edges_from(
                self._parent[diverging], depth, self._words[diverging + depth]
            )
            order = np.argsort(edge_keys, kind="stable")
            edge_keys = edge_keys[order]
            diverging = diverging[order]
            run_starts, run_lengths = ragged.runs(edge_keys)
            edges.append(edge_keys[run_starts])
            targets.append(diverging[run_starts])
            run_heads = np.repeat(diverging[run_starts], run_lengths)
            self._parent[diverging[run_heads != diverging]] = run_heads[
                run_heads != diverging
            ]
            positions = positions[~np.isin(positions, targets[-1], kind="table")]
            self._shared[positions] = depth + 1
        order = np.argsort(all_edges := np.concatenate(edges))
        self._edges, self._targets = all_edges[order], np.concatenate(targets)[order]

    def _advance(
        self, position: np.ndarray, depth: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Advance each state by one word in place, following failure links to an edge or the root."""
        lanes = np.arange(len(word_ids))
        while len(lanes):
            lane_pos = position[lanes]
            lane_depth = depth[lanes]
            lane_word = word_ids[lanes]
            has_edge = (self._words[lane_pos + lane_depth] == lane_word) & (
                lane_depth < self._window
            )
            misses = np.flatnonzero(~has_edge)
            edge_keys = self._edges_from(
                lane_pos[misses], lane_depth[misses], lane_word[misses]
            )
            indices, exists = _search_sorted(self._edges, edge_keys)
            position[lanes[misses[exists]]], has_edge[misses[exists]] = (
                self._targets[indices[exists]],
                True,
            )
            depth[lanes[has_edge]] += 1
            lanes = lanes[~has_edge & (lane_depth > 0)]
            position[lanes], depth[lanes] = self._failure(position[lanes], depth[lanes])

    def _outputs(
        self, end: np.ndarray, position: np.ndarray, depth: np.ndarray, min_width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        while (can_match := depth >= min_width).any():
            end = end[can_match]
            position = position[can_match]
            depth = depth[can_match]
            candidates = np.flatnonzero(_search_sorted(self._widths, depth)[1])
            states = self._states(position[candidates], depth[candidates])
            _, is_accepting = _search_sorted(self._accepting, states)
            yield (end - depth)[candidates[is_accepting]], end[
                candidates[is_accepting]
            ], states[is_accepting]
            position, depth = self._failure(position, depth)

    def _failure(
        self, position: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._first(np.where(depth > 1, position + 1, 0), depth - 1), depth - 1

    def _first(self, position: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Resolve each ``position``, in place, to the first occurrence of its ``depth`` words."""
        pending = np.flatnonzero((self._shared[position] >= depth) & (depth > 0))
        while len(pending):
            position[pending] = self._parent[position[pending]]
            pending = pending[self._shared[position[pending]] >= depth[pending]]
        return position

    def _states(self, position: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        return position.astype(np.int64) * (self._window + 1) + depth

    def _edges_from(
        self, position: np.ndarray, depth: np.ndarray | int, word_id: np.ndarray
    ) -> np.ndarray:
        return self._states(position, depth) << _WORD_BITS | word_id


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
