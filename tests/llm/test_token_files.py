"""Tests that token IDs round-trip losslessly through PFOR encoding and token files."""

from __future__ import annotations

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spikewatch.llm import pfor, queries, tokenizing
from spikewatch.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, assign_doc_ids, generate_words
from tests.support import read_table_rows

WORD_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
BYTE_TOKENIZER_PATH = WORD_TOKENIZER_PATH.with_name("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"aS1.,'!< \n\x0b\x1c\x85\xa0\u0301\u0338İΣé🚀\x00",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(WORD_TOKENIZER_PATH))


@pytest.fixture(scope="module")
def encoder() -> tokenizing.WordEncoder:
    return tokenizing.WordEncoder(WORD_TOKENIZER_PATH.read_text("utf-8"))


@pytest.mark.parametrize("width", range(33))
def test_pfor_round_trips_arrays_and_slices_at_every_bit_width(width):
    rng = np.random.default_rng(width)
    for size, percentile in [(0, 90), (1, 90), (128, 100), (700, 90), (257, 1)]:
        values = rng.integers(0, 2**width, size) + rng.integers(2**32 - 2**width + 1)
        values[::37] = 2**32 - 1
        encoded = pfor.encode(values, percentile)
        assert pfor.decode(encoded).tolist() == values.tolist()
        for start, stop in [(0, 0), (127, 129), (128, 256), (300, 9999), (200, 100)]:
            assert (
                pfor.decode(encoded, start, stop).tolist()
                == values[start:stop].tolist()
            )


def test_pfor_block_layout_with_one_outlier():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (0x0102 << 2) + 1
    header_and_index = b"PFOR" + struct.pack("<II", 128, 12)
    block = (
        struct.pack("<IBBB", 1000, 2, 1, 2)
        + bytes([0b11100100] * 32)
        + bytes([5, 2, 1])
    )
    assert pfor.encode(values) == header_and_index + block
    with pytest.raises(ValueError, match="not a patched"):
        pfor.decode(block)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoding_is_correct_after_word_cache_reset(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 2)
    for text in ("one two three", "four two"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize(
    ("file", "by_word"), [(WORD_TOKENIZER_PATH, True), (BYTE_TOKENIZER_PATH, False)]
)
def test_token_files_contain_all_rows_in_doc_id_order(
    spark, output, configure, file, by_word
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(size, size)) for size in (30_000, *range(40))),
    ]
    docs = [
        *assign_doc_ids(texts),
        (900, "again"),
        (900, "again"),
        (900, "other"),
        (None, "no id"),
    ]
    write_token_files(frame(spark, docs), output, str(file), 2, by_word)
    reference_tokenizer = Tokenizer.from_file(str(file))
    ids_per_doc = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in docs
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(docs, starts, ids_per_doc)
    ]
    assert (
        list(map(tuple, read_token_files(spark, output).orderBy("start").collect()))
        == expected
    )
    assert len(list(Path(output, "segments").glob("*.parquet"))) > 1


def test_reads_arbitrary_token_ranges(spark, output, configure, tokenizer):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [" ".join(generate_words(seed, 6000 * (seed % 3))) for seed in range(12)]
    write_token_files(
        frame(spark, assign_doc_ids(texts)),
        output,
        str(WORD_TOKENIZER_PATH),
        2,
        by_word=True,
    )
    stream = [
        token
        for encoded in tokenizer.encode_batch(texts)
        for token in (*encoded.ids, 2)
    ]
    size = len(stream)
    for start, stop in [
        (-3, 1),
        (127, 129),
        (size // 5, size - 9),
        (size - 1, size + 5),
        (9, 9),
    ]:
        chunks = sorted(read_token_range(spark, output, start, stop).collect())
        actual = [
            indexed_token
            for offset, ids in chunks
            for indexed_token in enumerate(ids, offset)
        ]
        assert actual == list(enumerate(stream))[max(start, 0) : stop]


def test_empty_input_writes_empty_files_and_rejects_overwrite(spark, output):
    assert queries.write_and_summarise_tokens(frame(spark, []), output).collect() == []
    assert read_token_range(spark, output, 0, 10).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        queries.write_and_summarise_tokens(frame(spark, []), output)


def test_tokenized_documents_match_reference(spark, small_tables, tokenizer):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids + [2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.tokenized_documents(spark, small_tables).collect()))
        == expected
    )
