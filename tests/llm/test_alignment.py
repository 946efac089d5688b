"""Spilled and merged counts match a reference that aligns each full text and counts in memory."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spikewatch.llm import byte_tokens, spill_runs
from spikewatch.llm.alignment import align_tokenizers
from spikewatch.llm.byte_tokens import WordTokenCache, load_tokenizer
from spikewatch.llm.queries import ALIGNED_FILES, token_alignment
from spikewatch.llm.token_links import AlignedBlock
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Docs,
    frame,
    sort_null_safe,
    assign_doc_ids,
    generate_words,
)
from tests.support import read_table_rows

# Fragments for which full-text and word-by-word tokenization tend to differ.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r'.1aé\xa0\x85\x1c▁\u3000\u180e語🚀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)

AlignmentGroups = list[tuple[list[int], list[int]]]


def _get_tokenizer_paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]


@cache
def _load_reference_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(_get_tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=_get_tokenizer_paths()[1])


@cache
def _create_word_cache() -> WordTokenCache:
    return WordTokenCache(list(map(load_tokenizer, _get_tokenizer_paths())))


def _compute_expected_groups(text: str | None) -> AlignmentGroups:
    tokenizer_a, tokenizer_b = _load_reference_tokenizers()
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte.
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (encoded.tokens, pieces)
    ]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in boundaries]
    for side, ids in enumerate((encoded.ids, b_ids)):
        group_idx = 0
        for token, end in zip(ids, end_offsets[side]):
            groups[group_idx][side].append(token)
            group_idx += end == boundaries[group_idx]
    return groups


def _format_groups(groups: AlignmentGroups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def _count_links(groups: AlignmentGroups) -> Counter:
    links = Counter()
    for group in groups:
        for (a, a_count), (b, b_count) in product(
            *(Counter(ids).items() for ids in group)
        ):
            links[a, b] += a_count * b_count
    return links


def _reference_alignment(docs: Docs) -> tuple[list[tuple], list[tuple]]:
    doc_groups = [_compute_expected_groups(text) for _, text in docs]
    doc_links = list(map(_count_links, doc_groups))
    max_counts = defaultdict(int)
    counts = Counter(pair for links in doc_links for pair in links)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    documents = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]),
            sum(n * counts[pair] for pair, n in links.items()),
            _format_groups(groups),
        )
        for (doc_id, _), groups, links in zip(docs, doc_groups, doc_links)
    ]
    return sort_null_safe(documents), sorted(
        (*p, n, n == max_counts[p[0]]) for p, n in counts.items()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_groups_and_links(texts):
    block = AlignedBlock(pa.array(texts), _create_word_cache())
    expected = list(map(_compute_expected_groups, texts))
    assert [serialized.decode() for serialized in block.listings()] == list(
        map(_format_groups, expected)
    )
    pairs, slots, links = block.records(radix_bits=3)
    assert sorted(zip(slots, *spill_runs.decode_pairs(pairs), links)) == sorted(
        (slot, *pair, n)
        for slot, groups in enumerate(expected)
        for pair, n in _count_links(groups).items()
    )


def test_splits_words_only_after_non_whitespace_characters():
    words, counts = _create_word_cache().split(pa.array(["a b,  c\xa0 d ", "e"]))
    assert words.to_pylist() == [b" a", b" b,", "  c\xa0 d ".encode(), b" e"]
    assert counts.tolist() == [3, 1]


def test_cache_eviction_and_unsplit_texts_do_not_change_results(monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED_BYTES", 1000)
    for seed in range(6):
        monkeypatch.setattr(
            _create_word_cache().tokenizers[0], "keeps_words_apart", seed < 5
        )
        text = " ".join(generate_words(seed, 150, vocabulary=200))
        block = AlignedBlock(pa.array([text]), _create_word_cache())
        assert list(block.listings()) == [
            _format_groups(_compute_expected_groups(text)).encode()
        ]


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=9),
        max_size=4,
    )
)
def test_pack_unpack_round_trip(columns):
    packed = spill_runs.pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in spill_runs.unpack(packed)] == columns


def test_merge_sums_pair_counts_and_keeps_each_left_token_in_one_frame(monkeypatch):
    monkeypatch.setattr(spill_runs, "FRAME_PAIRS", 7)
    rng = np.random.default_rng(3)
    runs = []
    expected = Counter()
    for size in (1, 40, 300, 900, 900):
        a, b, slots = np.unique(rng.integers(0, (60, 25, 4), (size, 3)), axis=0).T
        records = spill_runs.PairRecords(
            spill_runs.encode_pairs(a, b, 0), slots, slots + 1
        )
        runs += [heads for _, heads, _ in spill_runs.spill(records)]
        expected.update(records.pairs.tolist())
    merged = list(spill_runs.read_heads(spill_runs.merge(runs)))
    assert [entry for counts in merged for entry in zip(*counts)] == sorted(
        expected.items()
    )
    left_token_sets = [
        set(spill_runs.decode_pairs(counts.pairs)[0]) for counts in merged
    ]
    assert len(left_token_sets) > 10 and sum(map(len, left_token_sets)) == 60


@pytest.mark.parametrize(
    "sizes", [{}, {"radix_bits": 1, "fan_in": 2, "slice_bytes": 2000}]
)
def test_counts_are_exact_regardless_of_merge_depth_and_slice_size(spark, sizes):
    texts = [
        " ".join(generate_words(seed, 5 * seed, vocabulary=300)) for seed in range(30)
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        " ",
        "a▁b",
        "<|endoftext|></s> <0x41> ",
        "=" * 3001,
        "ab" * 2000,
    ]
    docs = [
        *assign_doc_ids([*edge_cases, *texts]),
        *[(None, "the same words")] * 2,
        *[(7, "tie tye")] * 2,
    ]
    conflicting_df = frame(spark, docs, 7).withColumns(
        {"groups": F.lit(1), "block": F.lit(1)}
    )
    aligned = align_tokenizers(conflicting_df, *_get_tokenizer_paths(), **sizes)
    actual = sort_null_safe(map(tuple, aligned.documents.collect())), sorted(
        aligned.pairs.collect()
    )
    assert actual == _reference_alignment(docs)


def test_text_larger_than_a_chunk_is_fully_aligned(spark):
    sentence = "Unremarkable tokenizations notwithstanding 2025"
    repeats = 100_000
    docs_df = frame(spark, [(1, " ".join([sentence] * repeats))])
    (actual,) = align_tokenizers(docs_df, *_get_tokenizer_paths()).documents.collect()
    ((_, *counts, serialized),), _ = _reference_alignment([(1, sentence)])
    assert actual == (
        1,
        *(repeats * count for count in counts),
        ";".join([serialized] * repeats),
    )


def test_handles_empty_input_and_null_text(spark):
    empty_result = align_tokenizers(frame(spark, []), *_get_tokenizer_paths())
    assert empty_result.documents.collect() == empty_result.pairs.collect() == []
    null_text_result = align_tokenizers(
        frame(spark, [(1, None)]), *_get_tokenizer_paths()
    )
    assert null_text_result.documents.collect() == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_token_alignment_query_returns_group_digests(spark, small_tables):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert sort_null_safe(
        map(tuple, token_alignment(spark, small_tables).collect())
    ) == [
        (*values, serialized and hashlib.sha256(serialized.encode()).hexdigest())
        for *values, serialized in _reference_alignment(docs)[0]
    ]
