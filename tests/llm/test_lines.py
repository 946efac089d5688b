"""Winnowing finds every repeated run of lines that a brute-force sliding-window scan finds."""

from __future__ import annotations

import random

import pytest

from spikewatch.llm.lines import (
    select_fingerprints,
    compute_line_hashes,
    remove_repeated_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Docs,
    frame,
    sort_null_safe,
    assign_doc_ids,
    results,
    sliding_windows,
)

COLUMNS = ("doc_id", "n_lines", "n_removed", "kept_text")


def _reference_line_dedup(docs: Docs, min_run: int) -> list[tuple]:
    first_occurrence_ends, rows = {}, []
    for doc_id, text in docs:
        lines, removed = text.split("\n") if text else [], set()
        non_blank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for window in sliding_windows(non_blank_lines, min_run):
            line_nos, run = zip(*window)
            if first_occurrence_ends.setdefault(run, (doc_id, line_nos[-1])) < (
                doc_id,
                line_nos[0],
            ):
                removed.update(range(line_nos[0], line_nos[-1] + 1))
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        rows.append((doc_id, len(lines), len(removed), kept_text))
    return sort_null_safe(rows)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_line_removal_matches_sequential_reference(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", " a\r", "b", "c", "é", "A", "", " "]
    texts = ["\n".join(rng.choices(lines, k=size)) for size in [*range(60), 20_000]]
    docs = assign_doc_ids([*EDGE_CASE_TEXTS, "same\n" * 12, *texts])
    cleaned_df = remove_repeated_lines(frame(spark, docs), min_run)
    assert results(cleaned_df, *COLUMNS) == _reference_line_dedup(docs, min_run)


def test_winnowing_with_short_repeats_removes_every_duplicate_line(spark):
    rng = random.Random(7)
    lines = [*map(str, range(400)), *["", " "] * 20]
    passages = [rng.choices(lines, k=rng.randint(1, 9)) for _ in range(60)]
    texts = [
        "\n".join(sum(rng.choices(passages, k=size % 7), [])) for size in range(60)
    ]
    docs = assign_doc_ids([*EDGE_CASE_TEXTS, "same\n" * 12, *texts])
    cleaned_df = remove_repeated_lines(frame(spark, docs), short_repeats=True)
    assert results(cleaned_df, *COLUMNS) == _reference_line_dedup(docs, 1)


def test_only_window_minima_are_fingerprints(spark):
    hashes_df = compute_line_hashes(
        frame(spark, [(1, "\n".join(map(str, range(1000))))])
    )
    minima = set(map(min, sliding_windows(hashes_df.first().hashes, 3)))
    assert sorted(
        row.fingerprint for row in select_fingerprints(hashes_df, 3).collect()
    ) == sorted(minima)
    assert len(minima) < 600


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = [
        (None, "new\na\nb\n\nc\nend"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "a\nb\nother"),
    ]
    assert results(
        remove_repeated_lines(frame(spark, docs)), "doc_id", "kept_text"
    ) == [
        *docs[1:],
        (None, "new\nend"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert results(remove_repeated_lines(frame(spark, [])), *COLUMNS) == []
