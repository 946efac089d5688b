"""Benchmark contamination detection using a single Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, text is split
into words on non-alphanumeric ASCII characters, and each word is mapped to its id in the benchmark
vocabulary. The automaton contains every word n-gram of the items and scans each document once.
Matches are mapped back to word offsets and to character offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import ragged
from spikewatch.llm.automaton import UNKNOWN_ID, Automaton
from spikewatch.llm.frames import (
    Columns,
    pack_row,
    unpack_row,
    whole_text,
    with_text_results,
)
from spikewatch.llm.memory import iter_chunk_slices
from spikewatch.llm.words import NOT_ALPHANUMERIC, Words

WINDOW_WORDS = 13
HIT_PERCENT = 5
# The automaton uses about six bytes of Python worker memory per byte of benchmark text.
MAX_BENCHMARK_BYTES = 2**26

_ITEMS_PER_STEP = 2**20
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, items ARRAY<STRING>, hit_spans {_SPANS_TYPE}"
)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, keeping the columns of ``docs``."""
    return unpack_row(
        _flag_contaminated(docs, benchmark, **options).filter(~F.col("contaminated"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which needs an ``item_id``.

    A word is a hit if it is part of a match of ``window`` consecutive words from an item's field,
    or of the entire field if that is shorter. Adds ``n_words``, ``n_hit``, ``items`` (the sorted,
    distinct item ids as strings), ``hit_spans`` (each run of hit words, as end-exclusive word and
    code point offsets into the text) and ``contaminated``.

    Null texts have no words and are not contaminated. An item without words matches nothing; an
    item with a null id produces hits but is omitted from ``items``. Duplicate documents are
    evaluated independently, and long documents are scanned in full. Empty input returns no rows.
    Existing columns with the same names as the added ones are overwritten.

    Options:
        fields: The text columns of ``benchmark``, such as a question and an answer.
        window: The n-gram size, in words.
        hit_percent: The minimum percentage of hit words for a document to count as contaminated.
        max_benchmark_bytes: The maximum size of the text that is collected and broadcast as the
            automaton. A larger benchmark is rejected; increase the limit if memory allows.
    """
    flagged = _flag_contaminated(docs, benchmark, **options)
    return unpack_row(flagged, *flagged.columns[1:])


def _flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    hit_percent: float = HIT_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    if window < 1:
        raise ValueError(f"window must be at least 1: {window}")
    texts = F.explode(F.array(*map(whole_text, fields))).alias("text")
    items = (
        benchmark.select(F.col("item_id").cast("string"), texts)
        .filter("text != ''")
        .distinct()
    )
    size = items.selectExpr(
        "sum(octet_length(text) + nvl(octet_length(item_id), 0))"
    ).first()[0]
    if (size or 0) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {size} bytes, more than max_benchmark_bytes allows"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(items.toArrow(), window)
    )
    scanned = with_text_results(
        pack_row(docs), partial(_scan_texts, broadcast_index), _MATCH_SCHEMA
    )
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {hit_percent} * n_words")
    return scanned.withColumn("contaminated", is_contaminated)


class _BenchmarkIndex(NamedTuple):
    """The automaton, its vocabulary, sorted item ids, and each text's item index (-1 if no id)."""

    automaton: Automaton
    vocabulary: pa.Array
    item_ids: pa.Array
    item_of: np.ndarray


def _normalise_words(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)


def _build_benchmark_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    encoded, counts = _dictionary_encode_words(items["text"].combine_chunks())
    item_ids = items["item_id"].unique().drop_null().sort()
    item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
    automaton = Automaton(encoded.indices.to_numpy(), counts, window)
    return _BenchmarkIndex(automaton, encoded.dictionary, item_ids, item_indices)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    strings, counts = [], [np.zeros(0, np.int64)]
    for words in (_normalise_words(texts[chunk]) for chunk in iter_chunk_slices(texts)):
        strings.append(words.strings())
        counts.append(words.counts)
    all_words = pa.chunked_array(strings, pa.large_binary()).combine_chunks()
    return all_words.dictionary_encode(), np.concatenate(counts)


def _scan_texts(compiled: Broadcast, texts: pa.Array) -> Columns:
    index = compiled.value
    words = _normalise_words(texts)
    text_indices = ragged.sequence_indices(words.counts)
    matches = index.automaton.matches(_word_ids(words, index.vocabulary), text_indices)
    starts, ends, states = map(
        np.concatenate, zip(np.zeros((3, 0), np.int64), *matches)
    )
    is_hit = ragged.interval_mask(len(words), starts, ends)
    return [
        words.counts,
        np.bincount(text_indices[is_hit], minlength=len(texts)),
        _find_matched_items(index, text_indices[starts], states, len(texts)),
        _source_spans(words, is_hit, text_indices),
    ]


def _word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.strings(), vocabulary).fill_null(UNKNOWN_ID).to_numpy()


def _find_matched_items(
    index: _BenchmarkIndex, text_indices: np.ndarray, states: np.ndarray, texts: int
) -> pa.ListArray:
    """For each text, return the sorted ids of the items linked to any of its accepting states."""
    states, text_indices = np.divmod(np.unique(states * texts + text_indices), texts)
    starts, counts = index.automaton.texts_of(states)
    packed_pairs = np.zeros(0, np.int64)
    for batch in ragged.batch_slices(counts, _ITEMS_PER_STEP):
        windows = ragged.concat_ranges(starts[batch], counts[batch])
        item_indices = index.item_of[index.automaton.texts[windows]]
        packed_pairs = np.union1d(
            packed_pairs,
            (np.repeat(text_indices[batch], counts[batch]) << 32 | item_indices)[
                item_indices >= 0
            ],
        )
    matched_ids = index.item_ids.take(packed_pairs & 0xFFFFFFFF)
    return ragged.to_list_array(
        matched_ids, np.bincount(packed_pairs >> 32, minlength=texts)
    )


def _source_spans(
    words: Words, is_hit: np.ndarray, text_indices: np.ndarray
) -> pa.ListArray:
    starts, ends = ragged.find_true_runs(is_hit, text_indices)
    span_text_indices = text_indices[starts]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(words.offsets[span_text_indices])
    fields = [
        starts - words.bounds[span_text_indices],
        ends - words.bounds[span_text_indices],
        to_char_offsets(words.starts[starts]) - text_starts,
        to_char_offsets(words.ends[ends - 1]) - text_starts,
    ]
    spans_per_text = np.bincount(span_text_indices, minlength=len(words.counts))
    return ragged.to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), spans_per_text
    )
