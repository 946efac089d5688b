"""The two rounding modes used for published metrics.

Both scale the double, round it to an integer and scale back. Spark's ``round(x, 2)`` and
``bround(x, 2)`` use the double's decimal representation instead, so they break some ties differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: str, places: int) -> Column:
    """Round ties to even; used for scores. Adding zero normalizes -0.0 to 0.0."""
    return F.expr(f"rint({value} * {10**places}) / {10**places} + 0D")


def round_half_away(value: str, places: int) -> Column:
    """Round ties away from zero; used for warehouse statistics."""
    return F.expr(f"round({value} * {10**places}, 0) / {10**places}")
