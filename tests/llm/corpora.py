"""Small synthetic corpora for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm.memory import CHUNK_BYTES
from spikewatch.sources.tables import create_literal_df
from tests.support import records

Docs = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "É é\xa0e\u0301 İ 🚀 \x00  x",
    "x" * 70_000,
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "row",
    "doc",
    "version",
    "result",
    "size",
    "place",
    "part",
    "digest",
    "lane",
    "a.b`c",
]


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of varying length, some with non-ASCII letters."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return [
        f"{'wé'[word_id % 7 == 0] * (1 + word_id % 40 // 3)}{word_id}"
        for word_id in word_ids
    ]


@cache
def huge_text() -> str:
    """Return a multi-line text of long, unique words that exceeds a worker's chunk size."""
    words = [f"{'long' * 10}{index}" for index in range(CHUNK_BYTES // 40)]
    return "\n".join(map(" ".join, batched(words, 20)))


def assign_doc_ids(texts: Iterable[str | None]) -> Docs:
    """Pair texts with non-contiguous document IDs that start below zero."""
    return [(3 * index - 5, text) for index, text in enumerate(texts)]


def frame(spark: SparkSession, docs: Docs, partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``docs`` plus :data:`PASSTHROUGH_COLUMNS`, each set to its own name."""
    df = create_literal_df(spark, docs, "doc_id BIGINT, text STRING").repartition(
        partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in PASSTHROUGH_COLUMNS))


def results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the passthrough columns are unchanged, then return ``columns`` as sorted tuples."""
    rows = records(df)
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return sort_null_safe(tuple(row[name] for name in columns) for row in rows)


def sort_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` so that nulls can be compared."""
    return sorted(rows, key=repr)


def split_words(
    text: str | None, lower: bool = False, pattern: str = r"[^ \t-\r]+"
) -> list[str]:
    """Split text into words, optionally lowercasing ASCII letters only."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def sliding_windows(items: list, width: int) -> list[tuple]:
    """Return all sliding windows of ``width`` consecutive items."""
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
