"""Filter and join conditions on series key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return f"`{name.replace('`', '``')}`"


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a join condition between two aliased DataFrames that treats null keys as equal."""
    return F.expr(
        " AND ".join(f"{left_alias}.`{key}` <=> {right_alias}.`{key}`" for key in keys)
    )
