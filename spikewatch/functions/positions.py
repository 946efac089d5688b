"""Extract the partition id and row position from a ``monotonically_increasing_id()``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITION_BITS = 33


def extract_partition_id(row_id: str) -> Column:
    """Return the id of the partition in which the row id was generated."""
    return F.expr(f"int(shiftright({row_id}, {_POSITION_BITS}))")


def position_in_partition(row_id: str) -> Column:
    """Return the row's zero-based position within its partition."""
    return F.expr(f"{row_id} & {2**_POSITION_BITS - 1}")
