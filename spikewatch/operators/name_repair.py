"""Repairing names that differ from an accepted value only by case, outer whitespace or Unicode form."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.text import strip
from spikewatch.operators.joins import lookup_join, row_bytes
from spikewatch.operators.quality import check_accepted_values
from spikewatch.session import add_package_to_worker_path


def name_repairs(daily: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Map each unlisted ``sent_name`` in each ``column_name`` to its canonical ``listed_name``.

    Names match on their normalised form: trimmed, lowercased and in Unicode NFC. ``listed_name`` is
    null unless there is exactly one match; ``candidates`` holds the match count and ``n_records``
    the name's row count. Names are deduplicated first, so normalisation never runs per daily row.
    """
    unlisted = check_accepted_values(daily, accepted).withColumnRenamed(
        "bad_value", "name"
    )
    accepted_dfs = (
        names.selectExpr(f"'{column}' AS column_name", f"`{column}` AS name")
        for column, names in accepted.items()
    )
    canonical_names = (
        _with_normalised_name(reduce(DataFrame.union, accepted_dfs).dropna())
        .groupBy("column_name", "plain_form")
        .agg(
            F.expr("count(DISTINCT name) AS candidates"),
            F.expr("min(name) AS listed_name"),
        )
    )
    return (
        _with_normalised_name(unlisted)
        .join(canonical_names, ["column_name", "plain_form"], "left")
        .selectExpr(
            "column_name",
            "name AS sent_name",
            "IF(candidates = 1, listed_name, NULL) AS listed_name",
            "coalesce(candidates, 0) AS candidates",
            "n_records",
        )
    )


def mend_names(
    daily: DataFrame,
    repairs: DataFrame,
    columns: list[str],
    lookup_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply stored :func:`name_repairs` to ``columns``, keeping each original as ``sent_<column>``.

    No rows are dropped. A row's ``status`` is ``unresolved`` if any of its names is null or has no
    unique accepted match, ``mended`` if any name changed, and ``ok`` otherwise. Each column's lookup
    is measured first, unless ``lookup_sizes`` provides its :func:`size_of_repairs`.
    """
    repaired = daily
    unlisted_flags = []
    unresolved_flags = []
    for column in columns:
        sent_col = f"sent_{column}"
        repair_col = f"{column}_repair"
        lookup = build_repair_lookup(repairs, column)
        size = (lookup_sizes or {}).get(column)
        repaired = lookup_join(
            repaired.withColumn(sent_col, F.col(column)),
            lookup,
            [sent_col],
            lookup_bytes=size,
        )
        repaired = repaired.withColumn(
            column, F.coalesce(f"{repair_col}.listed_name", sent_col)
        )
        unlisted_flags.append(F.isnotnull(repair_col))
        unresolved_flags.append(
            F.isnull(sent_col)
            | unlisted_flags[-1] & F.isnull(f"{repair_col}.listed_name")
        )
    status = F.when(reduce(or_, unresolved_flags), "unresolved").when(
        reduce(or_, unlisted_flags), "mended"
    )
    output_columns = dict.fromkeys(
        [*daily.columns, *(f"sent_{column}" for column in columns), "status"]
    )
    return repaired.withColumn("status", status.otherwise("ok")).select(*output_columns)


def build_repair_lookup(repairs: DataFrame, column: str) -> DataFrame:
    """Build the lookup table that :func:`mend_names` joins for one column."""
    return repairs.filter(F.col("column_name") == column).selectExpr(
        *_lookup_columns(column)
    )


def size_of_repairs(column: str) -> Column:
    """Return an aggregate of the :func:`build_repair_lookup` size in bytes, aliased to ``column``."""
    lookup_row_bytes = F.when(
        F.col("column_name") == column, row_bytes(*_lookup_columns(column))
    )
    return F.coalesce(F.sum(lookup_row_bytes), F.lit(0)).alias(column)


def _lookup_columns(column: str) -> tuple[str, str]:
    return f"sent_name AS sent_{column}", f"struct(listed_name) AS {column}_repair"


def _with_normalised_name(names: DataFrame) -> DataFrame:
    add_package_to_worker_path(names.sparkSession)
    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for each filter on its result.
    normalise_udf = F.arrow_udf(_fold_unicode, "STRING").asNondeterministic()
    return names.withColumn("plain_form", normalise_udf(strip("name")))


def _fold_unicode(names: pa.Array) -> pa.Array:
    """Lowercase and NFC-normalise names. Spark has no built-in Unicode normalisation."""
    normalised = [
        unicodedata.normalize("NFC", name.lower()) for name in names.to_pylist()
    ]
    return pa.array(normalised, names.type)
