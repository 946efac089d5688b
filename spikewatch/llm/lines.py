"""Deduplicate runs of lines using winnowing, keeping the first occurrence.

The minimum line hash of each window of ``min_run`` lines is a fingerprint, so two equal runs of
that length always share one. Only fingerprints that occur at multiple positions are candidates.
Each is extended in both directions to the windows that selected it, and equal windows are matched
against their earliest occurrence rather than pairwise. Overlapping matches combine into maximal runs.

Repeats shorter than a window have no guaranteed fingerprint. To remove those too, the lines that
remain after winnowing are matched individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames, ragged
from spikewatch.llm.words import WHITE_SPACE
from spikewatch.sources.scratch import materialize, scratch_tables

MIN_RUN_LINES = 3

_WHITE_SPACE_CHARS = WHITE_SPACE.decode()
_DOCUMENT_KEYS = ["doc", "version"]
# Blank lines are excluded here, so ``place`` is a line's index among the non-blank lines.
_HASHES_SCHEMA = "doc BIGINT, version BIGINT, hashes ARRAY<BIGINT>"
_FINGERPRINTS_SCHEMA = f"{_HASHES_SCHEMA}, place INT, fingerprint BIGINT"
_RESULT_SCHEMA = "n_lines BIGINT, n_removed BIGINT, kept_text STRING"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, short_repeats: bool = False
) -> DataFrame:
    """Add ``n_lines``, ``n_removed`` and ``kept_text``, the text without its repeated runs.

    Lines are split on line feeds, stripped of ASCII whitespace and compared by a 64-bit hash. A run
    of ``min_run`` lines is removed if its first occurrence, ordered by ``doc_id`` and then by line,
    ends before it starts. Blank lines don't count toward a run, and are removed only when inside a
    removed run. With ``short_repeats``, every later copy of a line is removed, and all blank lines
    are kept.

    Null and empty texts have no lines and yield an empty string; long texts are not truncated. Rows
    with the same id and text are one document and get the same result. Rows with a null id rank
    last. Empty input returns no rows. Input columns named like the new ones are replaced.
    """
    if min_run < 1:
        raise ValueError(f"min_run must be at least 1: {min_run}")
    with scratch_tables(docs.sparkSession, "line-fingerprints") as store:
        hashes = store(compute_line_hashes(docs))
        matches = _extend_matches(store(select_fingerprints(hashes, min_run)), min_run)
        cuts = _find_repeated_matches(store(matches), min_run, "runs")
        if short_repeats:
            cuts = store(cuts)
            line_cuts = _find_repeated_matches(
                store(_get_remaining_lines(hashes, cuts, min_run)), 1, "singles"
            )
            cuts = cuts.join(line_cuts, _DOCUMENT_KEYS, "full")
        cuts = materialize(cuts, "repeated-lines")
    # The cuts grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    packed = frames.pack_row(docs, **frames.document_key_columns())
    with_cuts = packed.join(cuts.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
    delete = partial(_delete_runs, min_run)
    results = frames.with_text_results(
        with_cuts, delete, _RESULT_SCHEMA, *cuts.columns[len(_DOCUMENT_KEYS) :]
    )
    return frames.unpack_row(results, *results.columns[1:])


def compute_line_hashes(docs: DataFrame) -> DataFrame:
    """Return each document's ``hashes``, one per non-blank line."""
    keyed = docs.withColumns(frames.document_key_columns())
    texts = keyed.select(*_DOCUMENT_KEYS, frames.whole_text().alias("text"))
    return frames.map_batches(texts, _hash_lines, _HASHES_SCHEMA)


def select_fingerprints(hashes: DataFrame, width: int) -> DataFrame:
    """Return each selected ``fingerprint``, with the ``hashes`` and start ``place`` of its windows."""
    eligible = hashes.filter(F.size("hashes") >= width)
    return frames.map_batches(eligible, partial(_winnow, width), _FINGERPRINTS_SCHEMA)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
    for chunk in frames.iter_text_chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        non_blank = [
            list(filter(None, map(bytes.strip, text.split(b"\n")))) for text in texts
        ]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain(*non_blank)), np.uint64
        )
        hash_lists = ragged.to_list_array(
            hashes.view(np.int64), list(map(len, non_blank))
        )
        yield [chunk["doc"], chunk["version"], hash_lists]


def _winnow(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
    for batch in filter(len, batches):
        hashes = batch["hashes"].flatten().to_numpy()
        counts = ragged.list_lengths(batch["hashes"])
        rows = ragged.sequence_indices(counts)
        offsets = ragged.lengths_to_offsets(counts)
        window_starts = ragged.concat_ranges(offsets[:-1], counts - width + 1)
        windows = np.lib.stride_tricks.sliding_window_view(hashes, width)[window_starts]
        rightmost_minimum = window_starts + width - 1 - windows[:, ::-1].argmin(axis=1)
        run_starts, n_windows = ragged.runs(rightmost_minimum)
        selected = rightmost_minimum[run_starts]
        spans = n_windows + width - 1
        yield [
            batch["doc"].take(rows[selected]),
            batch["version"].take(rows[selected]),
            ragged.to_list_array(
                hashes[ragged.concat_ranges(window_starts[run_starts], spans)], spans
            ),
            window_starts[run_starts] - offsets[rows[selected]],
            hashes[selected],
        ]


def _extend_matches(fingerprints: DataFrame, width: int) -> DataFrame:
    """Explode each repeated fingerprint into the windows of ``width`` lines that selected it."""
    with_counts = frames.with_group_totals(
        fingerprints,
        ["fingerprint"],
        [*_DOCUMENT_KEYS, "place"],
        positions=(F.sum, F.lit(1)),
    )
    return (
        with_counts.filter("positions > 1")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.size("hashes") - width)))
        .selectExpr(
            *_DOCUMENT_KEYS,
            f"slice(hashes, shift + 1, {width}) AS content",
            "place + shift AS place",
        )
    )


def _get_remaining_lines(hashes: DataFrame, cuts: DataFrame, width: int) -> DataFrame:
    """Return the ``content`` and ``place`` of every line outside the removed runs."""
    removed = f"flatten(transform(nvl(runs, array()), first -> sequence(first, first + {width - 1})))"
    remaining = (
        f"explode(array_except(sequence(0, size(hashes) - 1), {removed})) AS place"
    )
    return (
        hashes.filter("size(hashes) > 0")
        .join(cuts.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
        .selectExpr(*_DOCUMENT_KEYS, "hashes", remaining)
        .selectExpr(*_DOCUMENT_KEYS, "hashes[place] AS content", "place")
    )


def _find_repeated_matches(
    matches: DataFrame, width: int, output_col: str
) -> DataFrame:
    """Collect, per document, the positions of matches that start after their first occurrence ends."""
    start, end = (
        F.expr(f"struct(doc, version, place + {n} AS line)") for n in (0, width - 1)
    )
    with_earliest = frames.with_group_totals(
        matches, ["content"], [*_DOCUMENT_KEYS, "place"], earliest_end=(F.min, end)
    )
    duplicates = with_earliest.filter(start > F.col("earliest_end"))
    return duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set("place").alias(output_col)
    )


def _delete_runs(width: int, texts: pa.Array, *cuts: pa.Array) -> frames.Columns:
    results = []
    for text, run_starts, *line_cuts in zip(
        *(column.to_pylist() for column in (texts, *cuts))
    ):
        lines = _split_lines(text)
        non_blank = [
            line_no
            for line_no, line in enumerate(lines)
            if line.strip(_WHITE_SPACE_CHARS)
        ]
        windows = [non_blank[start : start + width] for start in run_starts or ()]
        if line_cuts:
            removed = {
                *chain(*windows),
                *(non_blank[position] for position in line_cuts[0] or ()),
            }
        else:
            removed = {
                line_no
                for window in windows
                for line_no in range(window[0], window[-1] + 1)
            }
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((len(lines), len(removed), kept_text))
    return list(zip(*results))


def _split_lines(text: str) -> list[str]:
    return text.split("\n") if text else []
