"""Operators fully process texts larger than a chunk and overwrite existing output columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spikewatch.llm.decontamination import find_contamination
from spikewatch.llm.jaccard import cluster_near_duplicates
from spikewatch.llm.lines import remove_repeated_lines
from spikewatch.llm.pii import find_pii
from spikewatch.llm.queries import write_and_summarise_tokens
from spikewatch.llm.sharding import write_shards
from spikewatch.llm.substrings import remove_repeated_passages
from spikewatch.sources.tables import create_literal_df
from tests.llm.corpora import frame, huge_text, generate_words, results

# The email address is synthetic test data.
TEXT_SUFFIX = " ".join([*generate_words(1, 39), "jo@example.org"])


@pytest.fixture(scope="module")
def docs(spark):
    output_columns = (
        "n_words n_lines n_removed kept_text n_hit items pii redacted_text shard"
    )
    docs_df = frame(spark, [(1, TEXT_SUFFIX), (2, f"{huge_text()}\n{TEXT_SUFFIX}")])
    return docs_df.withColumns(dict.fromkeys(output_columns.split(), F.lit("old")))


def test_repeated_passages(docs):
    cleaned_df = remove_repeated_passages(docs)
    assert results(cleaned_df, "n_removed", "kept_text") == [
        (40, ""),
        (40, f"{huge_text()}\n"),
    ]


def test_repeated_lines(docs):
    cleaned_df = remove_repeated_lines(docs, short_repeats=True)
    assert results(cleaned_df, "n_removed", "kept_text") == [
        (0, TEXT_SUFFIX),
        (1, huge_text()),
    ]


def test_contamination(spark, docs):
    benchmark_df = create_literal_df(
        spark, [(7, TEXT_SUFFIX)], "item_id INT, text STRING"
    )
    result_df = find_contamination(docs, benchmark_df)
    expected = [(1, 42, ["7"], True), (2, 42, ["7"], False)]
    assert results(result_df, "doc_id", "n_hit", "items", "contaminated") == expected


def test_pii_redaction(docs):
    for text, (span,), redacted in results(
        find_pii(docs, True), "text", "pii", "redacted_text"
    ):
        assert span["end"] == len(text) and redacted == text.replace(
            "jo@example.org", "<EMAIL>"
        )


def test_near_duplicates(docs):
    expected = [(1, 36, 1), (2, len(huge_text().split()) + 36, 2)]
    assert sorted(cluster_near_duplicates(docs).collect()) == expected


def test_shards(docs, output):
    written_df = write_shards(docs, output, 2)
    assert results(written_df, "doc_id", "text") == results(docs, "doc_id", "text")
    assert set(results(written_df, "shard")) <= {(0,), (1,)}


def test_token_files(spark, output):
    repeats = len(huge_text()) // len(TEXT_SUFFIX) + 1
    docs_df = frame(spark, [(1, TEXT_SUFFIX), (2, " ".join([TEXT_SUFFIX] * repeats))])
    single_row, repeated_row = sorted(
        write_and_summarise_tokens(docs_df, output).collect()
    )
    assert repeated_row.n_tokens - 1 == repeats * (single_row.n_tokens - 1)
