"""Tests for tree-based spelling variant search and grouping against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spikewatch.llm.letter_trees import (
    CountTree,
    count_vectors,
    letter_matrix,
    find_one_edit_pairs,
)
from spikewatch.llm.spelling import group_variants, find_near_pairs, spelling_variants
from spikewatch.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    huge_text,
    sort_null_safe,
    assign_doc_ids,
    split_words,
)

COUNTS_SCHEMA = "word STRING, n BIGINT"


def _is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_length = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[prefix_length + 1 :] == shorter[prefix_length:]


def _reference_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    corrections = {}
    for left, right in combinations(counts, 2):
        if _is_within_one_edit(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sort_null_safe(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def _words(length: int) -> st.SearchStrategy:
    word = st.text("abé🚀", min_size=length, max_size=length)
    return st.lists(word, min_size=1, max_size=40, unique=True)


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 5), st.booleans())
def test_one_edit_pairs_match_brute_force(data, length, query_is_longer):
    query_words = data.draw(_words(length + query_is_longer))
    indexed_words = data.draw(_words(length))
    batches = find_one_edit_pairs(
        letter_matrix(query_words), letter_matrix(indexed_words)
    )
    assert sorted(
        (query_words[a], indexed_words[b]) for pairs in batches for a, b in zip(*pairs)
    ) == sorted(
        (a, b)
        for a in query_words
        for b in indexed_words
        if _is_within_one_edit(a, b) and (query_is_longer or a < b)
    )


def test_bounding_boxes_prune_most_of_the_tree():
    rng = random.Random(1)
    letters = "abcdefghijklmnop"
    words = sorted({"".join(sorted(rng.choices(letters, k=9))) for _ in range(20_000)})
    (vectors,), _ = count_vectors(letter_matrix(words))
    tree = CountTree(vectors)
    counts = list(map(Counter, words))
    query_indices, match_indices = tree.within(vectors[::2000], 1, 1)
    assert tree.boxes_tested < 0.05 * len(words) * len(vectors[::2000])
    for i, query_counts in enumerate(counts[::2000]):
        expected = [
            n
            for n, word_counts in enumerate(counts)
            if (query_counts - word_counts).total() <= 1
        ]
        assert np.sort(match_indices[query_indices == i]).tolist() == expected


@pytest.mark.parametrize("cell_letters", [2**19, 300])
def test_groups_match_brute_force_for_any_cell_size(spark, configure, cell_letters):
    configure(
        "spark.sql.autoBroadcastJoinThreshold", "-1" if cell_letters < 1000 else "10m"
    )
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(900)]
    anagrams = ["".join(letters) + "zzz" for letters in permutations("uvwxy")]
    chain = ["q" * length for length in range(10, 30)]
    counts = {
        word: rng.choice([3, 3, 6, 7, 12, 50])
        for word in [*words, *anagrams, "uvwxxzzz"]
    }
    counts |= {word: 2 ** len(word) for word in chain} | {
        "k" * 300: 3,
        "k" * 299 + "🚀": 6,
    }
    counts_df = create_literal_df(spark, counts.items(), COUNTS_SCHEMA)
    grouped_df = group_variants(counts_df, cell_letters=cell_letters)
    assert sort_null_safe(map(tuple, grouped_df.collect())) == _reference_corrections(
        counts
    )


def test_pairs_are_unique_and_input_counts_are_cleaned(spark):
    rows = [
        ("cat", 2),
        ("cat", 3),
        ("cot", 1),
        ("coat", 1),
        ("", 9),
        (None, 9),
        ("cut", None),
    ]
    pairs = find_near_pairs(
        create_literal_df(spark, rows, COUNTS_SCHEMA).withColumn("cell", F.lit(1))
    ).collect()
    assert sorted(pairs) == [
        ("cat", 5, "cot", 1),
        ("coat", 1, "cat", 5),
        ("coat", 1, "cot", 1),
    ]
    with pytest.raises(ValueError, match="dominance"):
        group_variants(create_literal_df(spark, rows, COUNTS_SCHEMA), dominance=1)


def test_counts_frequent_words_including_at_end_of_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "Colour colour-COLOUR, Éclair éclair×2 " * 3,
        "x" * 69_999 + " tiny",
    ]
    docs = [
        *assign_doc_ids([*texts, f"{huge_text()} color color color"]),
        *[(None, texts[-1])] * 5,
    ]
    word_counts = Counter(
        w for _, text in docs for w in split_words(text, True, "[A-Za-z\xc0-\xff]+")
    )
    frequent_counts = {
        word: n for word, n in word_counts.items() if len(word) >= 5 and n >= 3
    }
    conflicting_columns_df = frame(spark, docs).withColumns(
        {"word": F.lit("old"), "n": F.lit("old")}
    )
    actual = sort_null_safe(
        map(tuple, spelling_variants(conflicting_columns_df).collect())
    )
    assert actual == _reference_corrections(frequent_counts)
    assert ("color", "colour", "colour", 3, 1, 9) in actual


def test_empty_input_returns_no_variants(spark):
    assert spelling_variants(frame(spark, [])).collect() == []
