"""Tests for vectorized word splitting and hashing against a pure-Python reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.llm import memory
from spikewatch.llm.words import Words, sequence_hashes
from tests.llm.corpora import sliding_windows, split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "\x00",
    "é",
    "É",
    "\xa0",
    " ",
    "\n",
    "\x0b",
    "b" * 8,
    "b" * 31,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_word_splitting_matches_reference_pattern(texts, lower):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower=lower)
    expected = [split_words(text, lower) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_only_for_equal_windows(texts, width):
    words = Words.of(pa.array(texts * 2, pa.string()))
    hashes = sequence_hashes(words.hashes(), words.windows(width)[1], width).tolist()
    windows = [
        window
        for text in texts * 2
        for window in sliding_windows(split_words(text), width)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_chunks_are_size_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(memory, "CHUNK_BYTES", 1000)
    texts = pa.array(["a" * size for size in (400, 400, 400, 5000, 0)])
    assert list(memory.iter_chunk_slices(texts)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]
