"""Exact deduplication using only built-in DataFrame functions.

Rows are grouped by a 128-bit hash of their content and by the content bytes. Partial aggregation
means each task shuffles a text only once, however many duplicates it holds. The groups are then
joined back to their rows on the hash alone, unless the byte comparison found a hash collision, in
which case the rows with that hash are also joined on their content.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.frames import pack_row, unpack_row, whole_text
from spikewatch.operators.joins import lookup_join
from spikewatch.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_GROUP_KEYS = ["digest", "content"]
_SALT_COLUMNS = ["claim"]


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace characters from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text)


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Add ``keep_id`` (the id of the duplicate group's retained row), ``group_size`` and ``kept``.

    Among rows with equal content, the one with the highest ``prefer`` is retained, with ties broken
    by the smallest ``doc_id``. Null ids and null ``prefer`` values sort last. Null texts count as
    duplicates of the empty string, and texts are compared in full regardless of length. Repeated
    rows each count towards ``group_size`` and get the same result, so all rows that tie with the
    retained row are ``kept``. Empty input returns no rows. Existing columns with these three names
    are overwritten.

    Options:
        content: The string column to compare. Defaults to the unmodified text.
        prefer: A numeric column that ranks rows within a group, such as a quality score.
        fingerprint: The hash function. A weaker hash slows the job but gives the same result.
    """
    return unpack_row(
        _with_duplicate_groups(docs, **options), "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep exactly one row per :func:`mark_exact_duplicates` group, with the input columns."""
    rows = _with_duplicate_groups(docs, **options)
    representatives = rows.filter("kept AND group_size > 1").dropDuplicates(_GROUP_KEYS)
    return unpack_row(rows.filter("group_size = 1").unionByName(representatives))


def _with_duplicate_groups(
    docs: DataFrame,
    content: Column | None = None,
    prefer: Column | None = None,
    fingerprint: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    content_bytes = F.coalesce(
        whole_text() if content is None else content, F.lit("")
    ).cast("binary")
    rows = pack_row(
        docs,
        content=content_bytes,
        claim=_priority_key(F.lit(0) if prefer is None else prefer),
    )
    rows = rows.withColumn("digest", fingerprint(F.col("content")))

    groups = materialize(_aggregate_groups(rows).drop("content"), "copy-groups")
    collisions = (
        groups.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1")
    )
    if collisions.isEmpty():
        rows, groups = (df.withColumn("content", F.lit(b"")) for df in (rows, groups))
    else:
        rows = lookup_join(rows, collisions, ["digest"], spread=_SALT_COLUMNS)
        rows = rows.withColumn("content", F.expr("nvl2(texts, content, X'')")).drop(
            "texts"
        )
        groups = materialize(_aggregate_groups(rows), "copy-groups")

    duplicate_groups = groups.filter("row_count > 1")
    joined = lookup_join(
        rows,
        duplicate_groups,
        _GROUP_KEYS,
        key_counts=duplicate_groups,
        spread=_SALT_COLUMNS,
    )
    winner = F.coalesce("winner", "claim")
    return joined.withColumns(
        {
            "keep_id": winner["doc_id"],
            "group_size": F.coalesce("row_count", F.lit(1)),
            "kept": winner.eqNullSafe(F.col("claim")),
        }
    )


def _priority_key(prefer: Column) -> Column:
    """Build the sort key that ranks duplicates. The row with the smallest key is retained."""
    doc_id = F.col("doc_id")
    return F.struct(
        prefer.isNull().alias("unranked"),
        (-prefer).alias("rank"),
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
    )


def _aggregate_groups(rows: DataFrame) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    return rows.groupBy(*_GROUP_KEYS).agg(row_count, F.min("claim").alias("winner"))
