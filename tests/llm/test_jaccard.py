"""The Jaccard join finds the same links and clusters as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from spikewatch.llm import jaccard, parcels
from spikewatch.llm.components import find_component_roots
from spikewatch.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from spikewatch.llm.shingles import MAX_MATCHES, required_matches
from spikewatch.sources.scratch import scratch_tables
from spikewatch.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Docs,
    frame,
    assign_doc_ids,
    generate_words,
    results,
    sliding_windows,
    split_words,
)


def _edited(words: list[str], num_edits: int, rng: random.Random) -> str:
    edited_words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        edited_words[position : position + 1] = rng.choice(
            [[], ["the"], [f"typo{rng.random()}"]]
        )
    return " ".join(edited_words)


def _build_corpus() -> Docs:
    rng = random.Random(1)
    base_words = generate_words(1, 400)
    footer = " ".join(generate_words(2, 60))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b  c",
        "A\nB c",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(generate_words(3, 104)[:length]) for length in (104, 79, 60)]
    texts += [
        _edited(generate_words(4, 120), rng.randrange(6), rng) for _ in range(120)
    ]
    texts += [_edited(generate_words(5 + n % 9, 40), n % 3, rng) for n in range(45)]
    texts += [" ".join([*generate_words(100 + n, n), footer]) for n in range(40)]
    texts += [" ".join(generate_words(200 + n, 90, vocabulary=2)) for n in range(25)]
    texts += [
        _edited(generate_words(6, 12_000), num_edits, rng)
        for num_edits in (0, 100, 2000)
    ]
    rng.shuffle(texts)
    return assign_doc_ids(texts)


def _brute_force_clusters(docs: Docs, width: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text, lower=True)
        shingles[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    clusters, links = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            links[left], links[right] = links[left] + 1, links[right] + 1
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), links[doc_id])
        for doc_id in shingles
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_texts"), [(5, 75, 16), (2, 50, 512)]
)
def test_links_and_clusters_match_brute_force(spark, width, percent, tile_texts):
    docs = _build_corpus()
    clusters_df = cluster_near_duplicates(
        frame(spark, docs), width, percent, True, tile_texts
    )
    assert sorted(map(tuple, clusters_df.collect())) == _brute_force_clusters(
        docs, width, percent
    )


def test_assigning_texts_to_leaders_does_not_change_clusters(spark):
    docs = _build_corpus()
    clusters_df = cluster_near_duplicates(frame(spark, docs), tile_texts=16)
    assert sorted(map(tuple, clusters_df.collect())) == [
        row[:3] for row in _brute_force_clusters(docs, 5, 75)
    ]


def test_links_within_and_between_overlapping_cliques_are_counted_once(spark):
    rng = random.Random(3)
    base_words = generate_words(7, 480)
    centres = [base_words[start : start + 400] for start in (0, 20, 45, 80)]
    texts = [
        _edited(centre, rng.randrange(9), rng) for centre in centres for _ in range(50)
    ]
    docs = assign_doc_ids(rng.choices(texts, k=300))
    clusters_df = cluster_near_duplicates(
        frame(spark, docs), count_links=True, tile_texts=8
    )
    assert sorted(map(tuple, clusters_df.collect())) == _brute_force_clusters(
        docs, 5, 75
    )


@pytest.mark.parametrize(
    ("own_words", "classes", "count_links"),
    [(1, 1, False), (1, 1, True), (25, 600, False)],
)
def test_large_group_of_similar_texts_avoids_pairwise_comparison(
    spark, monkeypatch, own_words, classes, count_links
):
    tiled_row_counts = []
    map_batches = jaccard.frames.map_batches

    def spy_map_batches(df, *args):
        tiled_row_counts.extend([df.count()] if "slice" in df.columns else [])
        return map_batches(df, *args)

    monkeypatch.setattr(jaccard.frames, "map_batches", spy_map_batches)
    suffixes = (
        " ".join(f"{doc_idx}.{word_idx}" for word_idx in range(own_words))
        for doc_idx in range(600)
    )
    docs = assign_doc_ids(
        " ".join([*generate_words(1, 100), suffix]) for suffix in suffixes
    )
    clusters_df = cluster_near_duplicates(
        frame(spark, docs), count_links=count_links, tile_texts=8
    )
    assert len({row.component_id for row in clusters_df.collect()}) == classes
    assert not count_links or {row.n_links for row in clusters_df.collect()} == {599}
    assert tiled_row_counts == [0]


def test_loosely_similar_texts_shuffle_few_full_sets_and_counts_stay_exact_at_low_fan_out(
    spark, monkeypatch
):
    row_counts = {}
    map_batches = jaccard.frames.map_batches
    rng = random.Random(4)

    def spy_map_batches(df, *args):
        row_counts.update(
            {name: df.count() for name in ("prefix", "shared") if name in df.columns}
        )
        return map_batches(df, *args)

    def make_variant() -> str:
        replaced = rng.sample(range(120), 6)
        return " ".join(
            "other" if i in replaced else word
            for i, word in enumerate(generate_words(1, 120))
        )

    monkeypatch.setattr(jaccard.frames, "map_batches", spy_map_batches)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    texts = [make_variant() for _ in range(400)]
    docs = assign_doc_ids([*texts, *(f"{text} more" for text in texts[:5])])
    clusters_df = cluster_near_duplicates(
        frame(spark, docs), count_links=True, tile_texts=32
    )
    assert sorted(map(tuple, clusters_df.collect())) == _brute_force_clusters(
        docs, 5, 75
    )
    assert 0 < row_counts["shared"] < row_counts["prefix"] / 5


def test_drop_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(1, 50))
    expected = [
        (1, text),
        (4, ""),
        (5, ""),
        (6, None),
        (7, "first"),
        (None, text),
        (None, text),
    ]
    docs = [
        *expected,
        (1, text),
        (2, text.upper().replace("É", "é")),
        (3, f"{text} more"),
        (7, "next"),
    ]
    deduped_df = drop_near_duplicates(frame(spark, docs))
    assert deduped_df.columns == frame(spark, docs).columns
    assert results(deduped_df, "doc_id", "text") == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(frame(spark, []), count_links=True).collect() == []


def test_prefix_is_extended_only_while_cheaper_than_verifying_candidates():
    assert required_matches(np.array([2] * 20 + [10**6] * 80), base=20) == 1
    assert required_matches(np.array([50] * 22 + [10**6] * 78), base=20) == 3
    assert required_matches(np.array([50] * 100), base=20) == MAX_MATCHES
    assert required_matches(np.array([50]), base=1) == 1


def test_connected_components_converge_quickly_on_long_shuffled_chain(spark):
    nodes = random.Random(2).sample(range(500), 500)
    checkpoints = []
    edges = (sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:]))
    with scratch_tables(spark, "chain") as materialize:
        roots_df = find_component_roots(
            create_literal_df(spark, edges, "node BIGINT, root BIGINT"),
            lambda df: checkpoints.append(df) or materialize(df),
        )
        assert sorted(map(tuple, roots_df.collect())) == [
            (node, 0) for node in range(1, 500)
        ]
    assert len(checkpoints) <= 2 * 16
