"""The automaton matches a brute-force n-gram search and reports correct character offsets."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.llm.automaton import UNKNOWN_ID, Automaton
from spikewatch.llm.decontamination import drop_contaminated, find_contamination
from spikewatch.sources.tables import create_literal_df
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
from tests.support import executed_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _reference_contamination(docs: Docs, items: Docs) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words, hit_positions, matched_items = (
            split_words(text, True, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, question in items:
            if width := min(
                13, len(item_words := split_words(question, True, WORD_PATTERN))
            ):
                patterns = set(sliding_windows(item_words, width))
                starts = [
                    i
                    for i, ngram in enumerate(sliding_windows(words, width))
                    if ngram in patterns
                ]
                hit_positions.update(
                    start + offset for start in starts for offset in range(width)
                )
                matched_items.update(
                    [str(item_id)] if starts and item_id is not None else []
                )
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_items),
                0 < 20 * len(hit_positions) >= len(words),
            )
        )
    return corpora.sort_null_safe(rows)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=6),
    st.lists(st.sampled_from([0, 1, 2] * 9 + [UNKNOWN_ID]), max_size=40),
    st.integers(1, 6),
)
def test_automaton_reports_every_matching_ngram_with_its_source_texts(
    texts, words, window
):
    partial_matches = [
        [*text[:size], word] for text in texts for size, word in enumerate(words)
    ]
    words, counts = sum(partial_matches, words), np.array(list(map(len, texts)), int)
    automaton = Automaton(np.array(sum(texts, []), int), counts, window)
    actual = set()
    for starts, ends, states in automaton.matches(
        np.array(words, int), np.zeros(len(words))
    ):
        for start, end, offset, count in zip(starts, ends, *automaton.texts_of(states)):
            actual |= {
                (start, end, text_idx)
                for text_idx in automaton.texts[offset : offset + count]
            }
    assert actual == {
        (start, start + width, text_idx)
        for text_idx, text in enumerate(texts)
        if (width := min(window, len(text)))
        for start, ngram in enumerate(sliding_windows(words, width))
        if ngram in sliding_windows(text, width)
    }


def test_multi_megabyte_benchmark_uses_one_scan_and_no_intermediate_files(
    spark, capsys
):
    items = [
        (item_id, " ".join(generate_words(item_id, 400))) for item_id in range(500)
    ]
    quotes = [
        " ".join([*generate_words(-7, 30, 9), *generate_words(n, 400)[n % 380 :][:15]])
        for n in (0, 250, 499)
    ]
    docs = assign_doc_ids([*quotes, " ".join(generate_words(1000, 900))])
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(frame(spark, docs), benchmark_df)
    assert results(result_df, *COLUMNS) == _reference_contamination(docs, items)
    assert (
        executed_plan(result_df, capsys).count("EvalPython") == 1
        and not result_df.inputFiles()
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(
            frame(spark, docs), benchmark_df, max_benchmark_bytes=2_000_000
        )


def test_hits_match_brute_force_ngram_search(spark):
    question = generate_words(1, 40)
    items = [(9, " ".join(question)), (10, ", ".join(question[20:])), (10, "Two words")]
    items += [
        (None, "nameless item"),
        (11, None),
        (12, "?!"),
        (13, "ha ha"),
        (13, "ha ha"),
    ]
    texts = [
        [*generate_words(2, 247), *question[3:16]],
        [*generate_words(3, 248), *question[3:16]],
        [*question[:12], "break", *question[12:24]],
        [*generate_words(4, 20_000), *question, "TWO-words"],
        ["ha"] * 5,
        ["a nameless_item", "haha ha"],
        ["network two"],
        ["words apart"],
    ]
    docs = [
        *assign_doc_ids([*corpora.EDGE_CASE_TEXTS, *map(" ".join, texts)]),
        *[(None, "two words")] * 2,
    ]
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(frame(spark, docs, 1), benchmark_df)
    assert results(result_df, *COLUMNS) == _reference_contamination(docs, items)


def test_question_and_answer_spans_use_original_character_offsets(spark):
    schema = "item_id STRING, question STRING, answer STRING"
    benchmark_df = create_literal_df(
        spark, [("q1", "où est le café?", "Près d'ici")], schema
    )
    text = "🚀 Quiz:  Où est -- LE café?! (hmm) Près d'ici."
    docs_df = frame(spark, [(1, "é" * 50), (2, text), (3, text)], 1)
    result_df = find_contamination(docs_df, benchmark_df, fields=["question", "answer"])
    for _, spans in results(result_df, "doc_id", "hit_spans")[1:]:
        assert [text[s["start"] : s["end"]] for s in spans] == [
            "Où est -- LE café",
            "Près d'ici",
        ]


def test_drops_only_contaminated_documents_and_handles_empty_input(spark):
    docs_df = frame(spark, [(1, "the answer"), (2, "another text"), (3, None)])
    benchmark_df = create_literal_df(spark, [(1, "The answer.")], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df).columns == docs_df.columns
    assert results(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(2,), (3,)]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert results(find_contamination(docs_df.limit(0), benchmark_df), *COLUMNS) == []
