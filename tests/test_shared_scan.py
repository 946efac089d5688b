"""Test that runs sharing a cached scan match standalone runs and leave nothing cached."""

from __future__ import annotations

from datetime import date

import pytest

from spikewatch.operators.monitor import mtd_analysis, shared_scan
from tests.plans import explain_plan
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    assert_same_rows,
    make_daily_df,
    monthly_rows,
    records,
)


@pytest.mark.parametrize(
    ("day", "shares"),
    [(date(2025, 7, 21), True), (date(2025, 7, 3), False), (date(2025, 6, 30), False)],
)
def test_shared_scan_does_not_change_scores(spark, day, shares):
    rows = [
        *monthly_rows("a", [30, *BASELINE_COUNTS]),
        *monthly_rows(None, [5]),
        (None, "b", "x", 1),
    ]
    daily_df = make_daily_df(spark, [*rows, *rows, (AS_OF, "a", "x", 7)])
    with shared_scan(daily_df, AS_OF):
        scores_df = mtd_analysis(daily_df, day)
        assert ("InMemoryTableScan" in explain_plan(scores_df)) == shares
        shared_scan_rows = records(scores_df)
    standalone_df = mtd_analysis(daily_df, day)
    assert "InMemoryTableScan" not in explain_plan(standalone_df)
    assert_same_rows(shared_scan_rows, standalone_df)
