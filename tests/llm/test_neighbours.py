"""Compare collision-counting LSH nearest-neighbour search with brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.llm import collisions, queries
from spikewatch.llm.collisions import CollisionIndex, LSHParams, QueryWindows, _quantize
from spikewatch.llm.neighbours import find_nearest_neighbours
from spikewatch.sources.tables import create_literal_df
from tests.support import records, read_table_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _recall(neighbours: list[dict], vectors: np.ndarray, stride: int, k: int) -> float:
    """Validate every score and rank, then return recall@k."""
    dot_products, hits = vectors @ vectors.T, []
    np.fill_diagonal(dot_products, -np.inf)
    for query_id in range(0, len(vectors), stride):
        rows = sorted(
            (row for row in neighbours if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        ids = [row["vec_id"] for row in rows]
        assert [row["score"] for row in rows] == pytest.approx(
            dot_products[query_id, ids], rel=1e-12
        )
        hits += list(
            np.isin(
                np.argsort(-dot_products[query_id].round(9), kind="stable")[:k], ids
            )
        )
    assert len(hits) == len(neighbours)
    return np.mean(hits)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize(("narrow_share", "leading_codes"), [(1, 2**16), (0, 2**6)])
def test_collision_counts_are_exact_for_arrays_and_bitsets(
    monkeypatch, narrow_share, leading_codes
):
    monkeypatch.setattr(collisions, "_NARROW_SHARE", narrow_share)
    vectors = _l2_normalize(np.random.default_rng(0).normal(size=(150, 6)))
    params = LSHParams(21, arrays=3)
    projected = vectors @ params.directions(6)[:, :-1].T
    for query_id in range(10):
        index = CollisionIndex(np.arange(150), vectors, params)
        windows = QueryWindows(index, vectors[query_id])
        for radius in (0.2, 0.5, 0.9, 1.6):
            bounds = [
                projected[query_id] + sign * params.reach * radius for sign in (-1, 1)
            ]
            low, high, codes = (
                np.hstack(
                    [
                        _quantize(values[..., :3], leading_codes),
                        _quantize(values[..., 3:], 2**6),
                    ]
                )
                for values in (*bounds, projected)
            )
            in_window = (low <= codes) & (codes <= high)
            assert in_window[(bounds[0] <= projected) & (projected <= bounds[1])].all()
            threshold_masks = [
                in_window[:, :n].sum(axis=1) >= min_count
                for n, min_count in params.thresholds.items()
            ]
            candidates = windows.widen(radius, np.ones(150, bool))
            assert (
                candidates.tolist()
                == np.flatnonzero(np.all(threshold_masks, axis=0)).tolist()
            )
            assert index.entered == narrow_share * in_window[:, :3].sum()


def test_verifies_only_a_small_fraction_of_vectors():
    vectors = _l2_normalize(np.random.default_rng(1).normal(size=(16 * 1024, 16)))
    index = CollisionIndex(np.arange(len(vectors)), vectors, LSHParams())
    for query_id in range(30):
        index.nearest(query_id, vectors[query_id], 10)
    assert index.verified < 0.1 * 30 * len(vectors)


def test_entries_scanned_grow_sublinearly_as_clusters_get_denser(monkeypatch):
    monkeypatch.setattr(collisions, "_NARROW_SHARE", 1)
    rng = np.random.default_rng(3)
    entries_scanned = []
    centres = _l2_normalize(rng.normal(size=(20, 64)))
    subspaces = rng.normal(size=(20, 3, 64)) / 40
    for size in (2000, 32_000):
        cluster_ids = rng.integers(0, 20, size)
        offsets = rng.normal(size=(size, 3))
        vectors = _l2_normalize(
            centres[cluster_ids]
            + np.einsum("ij,ijk->ik", offsets, subspaces[cluster_ids])
        )
        index = CollisionIndex(np.arange(size), vectors, LSHParams())
        hits = 0
        for query_id in range(100):
            true_neighbours = np.argsort(-(vectors @ vectors[query_id]))[1:11]
            hits += np.isin(
                true_neighbours, index.nearest(query_id, vectors[query_id], 10)[0]
            ).sum()
        assert hits >= 0.97 * 1000 and index.verified < 100 * 50
        entries_scanned.append(index.entered)
    assert entries_scanned[1] < 8 * entries_scanned[0]


def test_recall_with_skewed_norms_duplicate_vectors_and_many_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4500, 32)) * rng.lognormal(0, 0.5, (4500, 1))
    vectors[::3] = vectors[0]
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, LSHParams(), 100_000, 2000
    )
    assert _recall(records(neighbours_df), vectors, 50, 10) >= 0.97


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [-1, 0]),
        (3, [2, 5]),
        (4, [2, 5]),
        (4, [2, 5]),
        (5, [1e-200, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 1, 1]]
    vectors_df = create_literal_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["shard", "score", "dimensions"], F.lit("ignored"))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    expected = [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 5, 1e-200), (1, 4, 2, -1.0)]
    assert sorted(map(tuple, neighbours_df.collect())) == expected
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_embedding_neighbours(spark, medium_tables):
    rows = sorted(
        read_table_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = records(queries.embedding_neighbours(spark, medium_tables))
    assert _recall(neighbours, vectors, 20, 20) >= 0.97
