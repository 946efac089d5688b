"""Detect level shifts (change points) by binary segmentation of monthly totals.

Each series' totals form one short array, ``counts``, so the whole search runs within a single row.
Each private helper builds the SQL for one step of the search, using two structs:

* a segment: its ``start`` index, its length in ``months`` and its ``total``;
* a split (``cut`` in the SQL): its ``depth``, and the segments ``before`` and ``after`` it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.arrays import scaled_variance, total
from spikewatch.functions.months import first_day, in_months
from spikewatch.operators.scoring import drop_null_keys, build_timelines
from spikewatch.settings import SERIES_KEYS, FULL_MONTH_DAYS


def level_shifts(
    daily: DataFrame,
    months: range,
    keys: Sequence[str] = SERIES_KEYS,
    min_months: int = 4,
) -> DataFrame:
    """Return one row for each month in which a series shifted to a new level.

    A segment is split where that reduces its squared error most, leaving at least ``min_months`` on
    each side. The split is accepted if it removes more than half of the error, and both sides are
    then searched recursively. All comparisons are exact, and ties go to the earliest split.
    """
    if min_months < 1:
        raise ValueError(f"min_months must be at least 1: {min_months}")
    filtered_df = drop_null_keys(daily, keys).filter(in_months("issue_date", months))
    return (
        build_timelines(filtered_df, keys, months, [FULL_MONTH_DAYS])
        .select(*keys, F.expr(f"inline({_all_splits_sql(len(months), min_months)})"))
        .filter("depth > 0")
        .select(
            *keys,
            first_day(f"({months[0]} + after.start)").alias("shift_month"),
            F.expr("bigint(depth) AS cut_depth"),
            F.expr("before.total / before.months AS mean_before"),
            F.expr("after.total / after.months AS mean_after"),
        )
    )


def _all_splits_sql(num_months: int, min_months: int) -> str:
    """Build SQL that finds all splits breadth-first, from a depth-0 split before the first month."""
    root_split = _split_struct_sql(depth=0, start=0, before=0, after=num_months)
    parent_splits = "filter(cuts, cut -> cut.depth = depth - 1)"
    segments = (
        f"flatten(transform({parent_splits}, cut -> array(cut.before, cut.after)))"
    )
    splittable_segments = (
        f"filter({segments}, stretch -> stretch.months >= {2 * min_months})"
    )
    best_splits = f"transform({splittable_segments}, stretch -> {_best_split_sql('stretch', min_months)})"
    accepted_splits = (
        f"filter({best_splits}, cut -> {_is_significant_split_sql('cut')})"
    )
    depths = f"sequence(1, {max(num_months // min_months - 1, 1)})"
    return f"reduce({depths}, array({root_split}), (cuts, depth) -> concat(cuts, {accepted_splits}))"


def _best_split_sql(segment: str, min_months: int) -> str:
    def split_after(months: int | str) -> str:
        return _split_struct_sql(
            "depth", f"{segment}.start", months, f"{segment}.months - {months}"
        )

    split_points = f"sequence({min_months}, {segment}.months - {min_months})"
    is_better = f"{_split_gain_sql('other')} * {_split_weight_sql('best')} > {_split_gain_sql('best')} * {_split_weight_sql('other')}"
    return f"""reduce(transform({split_points}, place -> {split_after("place")}),
                      {split_after(min_months)},
                      (best, other) -> IF({is_better}, other, best))"""


def _is_significant_split_sql(split: str) -> str:
    """Build a SQL predicate for whether the split removes more than half of the squared error.

    A segment's squared error is its scaled variance divided by its length; the length cancels out.
    """
    segment_counts = _slice_counts_sql(
        f"{split}.before.start", f"{split}.before.months + {split}.after.months"
    )
    return f"2 * {_split_gain_sql(split)} > {_split_weight_sql(split)} * {scaled_variance(segment_counts)}"


def _split_gain_sql(split: str) -> str:
    """Build SQL for the gain. A split reduces squared error by ``gain / (weight * segment length)``."""
    before = f"{split}.before"
    after = f"{split}.after"
    contrast = f"({before}.total * {after}.months - {after}.total * {before}.months)"
    return f"(CAST({contrast} AS DECIMAL(19, 0)) * {contrast})"


def _split_weight_sql(split: str) -> str:
    return f"({split}.before.months * {split}.after.months)"


def _split_struct_sql(
    depth: int | str, start: int | str, before: int | str, after: int | str
) -> str:
    left_segment = _segment_struct_sql(start, before)
    right_segment = _segment_struct_sql(f"{start} + {before}", after)
    return (
        f"struct({depth} AS depth, {left_segment} AS before, {right_segment} AS after)"
    )


def _segment_struct_sql(start: int | str, months: int | str) -> str:
    return f"struct({start} AS start, {months} AS months, {total(_slice_counts_sql(start, months))} AS total)"


def _slice_counts_sql(start: int | str, months: int | str) -> str:
    return f"slice(counts, {start} + 1, {months})"
