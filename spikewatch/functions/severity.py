"""Spike severity classification."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SeverityTier(NamedTuple):
    """A severity tier and its minimum published z-score."""

    from_z: int
    severity: str
    color: str
    emoji: str


# Severity tiers, most severe first, and the two banner colours.
SEVERITY_TIERS = (
    SeverityTier(5, "CRITICAL", "#dc2626", "🔴"),
    SeverityTier(3, "HIGH", "#ea580c", "🟠"),
    SeverityTier(2, "ELEVATED", "#ca8a04", "🟡"),
)
ALERT_COLOR = "#dc2626"
ALL_CLEAR_COLOR = "#16a34a"


def classify_severity(z_score: str) -> dict[str, Column]:
    """Derive a spike's ``severity``, ``color`` and ``emoji`` columns from its rounded z-score.

    The lowest tier has no lower bound, so spikes detected with a reduced threshold are classified too.
    """
    *upper_tiers, lowest_tier = SEVERITY_TIERS

    def build_case_expr(field: str) -> Column:
        when_clauses = " ".join(
            f"WHEN {z_score} >= {tier.from_z} THEN '{getattr(tier, field)}'"
            for tier in upper_tiers
        )
        return F.expr(f"CASE {when_clauses} ELSE '{getattr(lowest_tier, field)}' END")

    return {field: build_case_expr(field) for field in ("severity", "color", "emoji")}
