"""Tests for substring deduplication against a reference that counts every sliding window."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from spikewatch.llm import substrings
from spikewatch.llm.substrings import remove_repeated_passages
from spikewatch.llm.words import Words
from tests.llm import corpora
from tests.llm.corpora import (
    Docs,
    frame,
    assign_doc_ids,
    generate_words,
    results,
    sliding_windows,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def _reference_substring_dedup(docs: Docs, window: int) -> list[tuple]:
    counts = Counter(
        ngram
        for _, text in docs
        for ngram in sliding_windows(split_words(text), window)
    )
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, window))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), kept_text))
    return corpora.sort_null_safe(rows)


@pytest.mark.parametrize("window", [1, 6, 35])
def test_deduplication_matches_reference(spark, configure, window):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    passage = generate_words(1, 80)
    long_doc = generate_words(2, 30_000)
    texts = [
        [*generate_words(10 + n, n), *passage[: 30 + n], *generate_words(99 - n, n % 7)]
        for n in range(40)
    ]
    texts += [
        long_doc,
        long_doc[500:535],
        long_doc[900:934],
        generate_words(3, 50) * 2,
        ["again"] * 35,
        ["more"] * 36,
    ]
    texts += [generate_words(200 + n, 300, vocabulary=3) for n in range(5)]
    docs = assign_doc_ids(
        [
            *corpora.EDGE_CASE_TEXTS,
            *(" \n\t"[n % 3].join(t) for n, t in enumerate(texts)),
        ]
    )
    docs += [
        *[(1, " ".join(generate_words(4, 40)))] * 2,
        (None, " ".join(passage)),
        (None, "by itself"),
    ]
    deduplicated_df = remove_repeated_passages(
        frame(spark, docs), window, False, bucket_bytes=50_000
    )
    assert results(deduplicated_df, *COLUMNS) == _reference_substring_dedup(
        docs, window
    )


def test_deduplication_matches_reference_with_hot_minimisers(spark):
    texts = (
        " ".join([f"from{n % 1200}", *generate_words(1, 7), f"to{n % 1400}"])
        for n in range(1500)
    )
    docs = assign_doc_ids(texts)
    assert len(substrings._find_hot_minimisers(frame(spark, docs), 8, 12)) > 0
    deduplicated_df = remove_repeated_passages(
        frame(spark, docs), 8, False, bucket_bytes=12_000
    )
    assert results(deduplicated_df, *COLUMNS) == _reference_substring_dedup(docs, 8)


def test_distinguishes_windows_with_hash_collisions(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    _, _, is_repeated = substrings._count_windows([b"a b c", b"b c d"], 2)
    assert is_repeated.tolist() == [False, True, True, False]


def test_preserves_whitespace_in_remaining_text(spark):
    docs = assign_doc_ids(
        ["\tTitle\n\nx y  z\nlast  line\n", "x y z", " all\r\nnew here "]
    )
    expected = [(doc_id, re.sub(r"x y +z\n?", "", text)) for doc_id, text in docs]
    deduplicated_df = remove_repeated_passages(frame(spark, docs), 3)
    assert results(deduplicated_df, "doc_id", "kept_text") == corpora.sort_null_safe(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert results(remove_repeated_passages(frame(spark, [])), *COLUMNS) == []
