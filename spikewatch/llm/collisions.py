"""A collision-counting LSH index for maximum inner product search over one shard of vectors.

An extra coordinate maps all vectors in the shard onto one sphere, where a larger inner product
means a smaller distance. A vector collides with a query under a random projection if it lies in a
window centred on the query's projection. The window is proportional to the search radius, so a
larger radius needs no new index (virtual rehashing). Vectors that reach the collision threshold are
scored exactly. Based on Huang et al., "Query-aware locality-sensitive hashing for approximate
nearest neighbor search", 2015.

Each leading projection has a sorted array, and only entries that newly enter the expanding windows
are counted. The remaining projections are evaluated in stages, and only for vectors that are still
reasonably likely to reach the threshold. When the windows cover much of the shard, as for a query
without close neighbours, collisions are counted with bitsets instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np

_DIAMETER = 2.0
_FIRST_RADIUS = 2**-6
# Projections of unit vectors are standard normal. They are quantized uniformly over this span.
_SPAN = 6.0
_FINE_CODES = 2**16
_COARSE_CODES = 2**6
_ROWS_PER_STEP = 512
# Looking up one vector's codes costs as much as counting this many vectors with bitsets.
_LOOKUP_COST = 16
_NARROW_SHARE = 1 / 4


@dataclass(frozen=True)
class LSHParams:
    """Parameters of the LSH index.

    Attributes:
        projections: The number of random projections.
        reach: The half-width of a window, as a multiple of the search radius.
        growth: The factor by which the search radius grows in each iteration.
        miss: The maximum probability of missing a vector within the radius, for any data.
        arrays: The number of leading projections that are indexed as sorted arrays.
    """

    projections: int = 192
    reach: float = 1.5
    growth: float = 1.5
    miss: float = 0.03
    seed: int = 0
    arrays: int = 16

    def __post_init__(self) -> None:
        sizes = (self.projections, self.arrays)
        if (
            min(sizes) < 1
            or self.reach <= 0
            or self.growth <= 1
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"unusable hashing parameters: {self}")

    @cached_property
    def thresholds(self) -> dict[int, int]:
        """The minimum collision count for a candidate, keyed by cumulative projection count.

        Each is a low binomial quantile for a vector at the radius. Stages split ``miss`` evenly.
        """
        stages = sorted(
            {min(n * self.arrays, self.projections) for n in (1, 4, math.inf)}
        )
        p = math.erf(self.reach / math.sqrt(2))
        stage_miss_prob = self.miss / len(stages)

        def binomial_quantile(n: int) -> int:
            pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
            return sum(cdf <= stage_miss_prob for cdf in accumulate(pmf))

        return {n: binomial_quantile(n) for n in stages}

    def directions(self, dimensions: int) -> np.ndarray:
        """Return the Gaussian projection vectors, one per row, including the extra coordinate."""
        return np.random.default_rng(self.seed).standard_normal(
            (self.projections, dimensions + 1)
        )


class CollisionIndex:
    """An index of a shard's projected vectors, with sorted arrays for the leading projections.

    Attributes:
        entered: The number of sorted-array entries that have entered a window, across all searches.
        verified: The number of exact inner products computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, params: LSHParams) -> None:
        self.ids = ids
        self._vectors = vectors
        self.hashing = params
        self.directions = params.directions(vectors.shape[1])
        norms = _norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        stage_bounds = pairwise([0, *params.thresholds])
        self.stages = [
            QuantizedProjections(self.directions[start:stop] @ augmented.T)
            for start, stop in stage_bounds
        ]
        codes = _quantize(self.directions[: params.arrays] @ augmented.T, _FINE_CODES)
        self.order = np.argsort(codes, axis=1, kind="stable").ravel()
        # Offset the arrays into disjoint ranges and concatenate them, so one search covers all.
        self.floors = np.arange(len(codes)) * _FINE_CODES
        self.sorted = (np.sort(codes, axis=1) + self.floors[:, None]).ravel()
        self.entered = self.verified = 0

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` found, by descending score, then ascending id.

        The search radius grows until it contains the k-th best vector.
        """
        (norm,), radius = _norms(query[None]), _FIRST_RADIUS
        windows = QueryWindows(self, query / norm)
        unseen = self.ids != query_id
        ids, scores = self.ids[:0], np.zeros(0)
        while True:
            candidates = (
                windows.widen(radius, unseen)
                if radius < _DIAMETER
                else np.flatnonzero(unseen)
            )
            if len(candidates):
                unseen[candidates], self.verified = False, self.verified + len(
                    candidates
                )
                products = _per_row(
                    self._vectors, candidates, partial(_inner_products, query)
                )
                ids, scores = _top_k(
                    np.append(ids, self.ids[candidates]), np.append(scores, products), k
                )
            cosine = scores[-1] / self._scale / norm if len(scores) == k else -1
            kth_distance = math.sqrt(2 - 2 * min(max(cosine, -1), 1))
            if not radius < kth_distance:
                return ids, scores
            radius = min(radius * self.hashing.growth, kth_distance)


class QuantizedProjections:
    """One stage's projections of all vectors, as coarse codes. Windows are rounded outwards."""

    def __init__(self, projections: np.ndarray) -> None:
        self._codes = np.ascontiguousarray(_quantize(projections, _COARSE_CODES).T)

    def collisions(
        self, centres: np.ndarray, reach: float, mask: np.ndarray
    ) -> np.ndarray:
        """Count the windows containing each vector. Vectors outside ``mask`` may be left at 0."""
        low, high = (
            _quantize(centres + offset, _COARSE_CODES) for offset in (-reach, reach)
        )
        counts = np.zeros(len(mask), np.min_scalar_type(len(centres)))
        if _LOOKUP_COST * np.count_nonzero(mask) < len(mask):
            indices = np.flatnonzero(mask)
            counts[indices] = _per_row(
                self._codes, indices, partial(_count_collisions, low, high)
            )
            return counts
        row_offsets = np.arange(len(centres)) * (_COARSE_CODES + 1)
        window_bitsets = self._below.take(row_offsets + high + 1, 0)
        window_bitsets ^= self._below.take(row_offsets + low, 0)
        for bit_plane in reversed(_bitwise_sum(window_bitsets)):
            counts += counts
            counts += np.unpackbits(
                bit_plane.view(np.uint8), count=len(counts), bitorder="little"
            )
        return counts

    @cached_property
    def _below(self) -> np.ndarray:
        """For each projection and code, the bitset of vectors with a smaller code."""
        word_indices, bit_indices = np.divmod(np.arange(len(self._codes)), 64)
        bit_masks = np.uint64(1) << bit_indices.astype(np.uint64)
        num_words = word_indices[-1] + 1
        prefix_bitsets = np.zeros(
            (self._codes.shape[1], _COARSE_CODES + 1, num_words), "<u8"
        )
        for bitsets, codes in zip(prefix_bitsets, self._codes.T):
            np.add.at(bitsets[1:].ravel(), codes * num_words + word_indices, bit_masks)
            np.bitwise_or.accumulate(bitsets, out=bitsets)
        return prefix_bitsets.reshape(-1, num_words)


class QueryWindows:
    """Tracks one query's windows and its running collision counts in the sorted arrays."""

    def __init__(self, index: CollisionIndex, unit_query: np.ndarray) -> None:
        centres = index.directions[:, :-1] @ unit_query
        self._index = index
        self._centres = np.split(centres, list(index.hashing.thresholds))
        self._starts = self._stops = self._places(0, "left")
        self._collisions = np.zeros(len(index.ids), np.min_scalar_type(len(centres)))

    def widen(self, radius: float, eligible: np.ndarray) -> np.ndarray:
        """Widen the windows to ``radius`` and return the indices of ``eligible`` candidates."""
        index = self._index
        reach = self._index.hashing.reach * radius
        stages = zip(index.stages, self._centres, index.hashing.thresholds.values())
        collisions = np.zeros_like(self._collisions)
        is_candidate = eligible.copy()
        if self._count_entering(reach):
            *_, threshold = next(stages)
            collisions += self._collisions
            is_candidate &= collisions >= threshold
        for stage, centres, threshold in stages:
            if is_candidate.any():
                collisions += stage.collisions(centres, reach, is_candidate)
                is_candidate &= collisions >= threshold
        return np.flatnonzero(is_candidate)

    def _count_entering(self, reach: float) -> bool:
        """Expand the sorted-array windows and count new entries, or return False if too wide."""
        starts = self._places(-reach, "left")
        stops = self._places(reach, "right")
        if sum(stops) - sum(starts) > _NARROW_SHARE * len(self._index.order):
            return False
        new_ranges = zip(starts + self._stops, self._starts + stops)
        new_entries = np.concatenate(
            [self._index.order[start:stop] for start, stop in new_ranges]
        )
        np.add.at(self._collisions, new_entries, self._collisions.dtype.type(1))
        self._starts, self._stops = starts, stops
        self._index.entered += len(new_entries)
        return True

    def _places(self, offset: float, side: str) -> list[int]:
        codes = self._index.floors + _quantize(self._centres[0] + offset, _FINE_CODES)
        return self._index.sorted.searchsorted(codes, side).tolist()


def _quantize(projections: np.ndarray, codes: int) -> np.ndarray:
    scaled = projections * (codes / _SPAN)
    scaled += codes // 2
    return scaled.clip(0, codes - 1, out=scaled).astype(np.min_scalar_type(codes - 1))


def _bitwise_sum(bitsets: np.ndarray) -> list[np.ndarray]:
    """Sum bitsets per position, in place. Return the sums' bit planes, least significant first."""
    carries = []
    while num_triples := len(bitsets) // 3:
        a, b, c = bitsets[-3 * num_triples :].reshape(3, num_triples, -1)
        carries.append(a & b)
        a ^= b
        carries[-1] |= np.bitwise_and(a, c, out=b)
        a ^= c
        bitsets = bitsets[: -2 * num_triples]
    if len(bitsets) == 2:
        carries.append(bitsets[:1] & bitsets[1:])
        bitsets[0] ^= bitsets[1]
    return [bitsets[0], *(_bitwise_sum(np.concatenate(carries)) if carries else ())]


def _per_row(
    matrix: np.ndarray, rows: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to copies of the given rows, in batches small enough for the CPU cache."""
    starts = range(0, len(rows), _ROWS_PER_STEP)
    return np.concatenate(
        [func(matrix.take(rows[n : n + _ROWS_PER_STEP], 0)) for n in starts]
    )


def _inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike with matmul, equal vectors score identically in any row."""
    return np.einsum("ij,j->i", vectors, query)


def _count_collisions(
    low: np.ndarray, high: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Count each row's codes within their windows. Codes below ``low`` wrap around (unsigned)."""
    codes -= low
    in_window = (codes <= high - low).view(np.uint8)
    return np.einsum("ij->i", in_window, dtype=np.min_scalar_type(len(low)))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, scaling to avoid overflow and underflow with extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
