"""Score many months against their own histories, with no more shuffles than a single month."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions import baseline
from spikewatch.functions.months import month_index
from spikewatch.operators import scoring
from spikewatch.session import get_shuffle_partitions
from spikewatch.settings import FULL_MONTH_DAYS, MonitorSettings

# (month number, window length in days)
Period = tuple[int, int]

_SUM_COLUMNS = ("hist_total", "highs", "mixed", "lows")


def rolling_baselines(
    daily: DataFrame,
    keys: Sequence[str],
    periods: Collection[Period],
    history_lengths: Sequence[int],
) -> DataFrame:
    """Compute the baselines of every series and period, keyed by ``month_no`` and ``window_days``.

    Each series is aggregated into one row with a timeline of monthly counts per window. Baselines
    use a sliding slice of that array, as long as the history, so counts are never exploded into
    separate rows. Missing months count as 0. Every row also has the series' ``first_seen`` date.
    """
    months, windows = required_months_and_windows(periods, max(history_lengths))
    # An explicit partition count stops AQE from coalescing partitions that are about to grow.
    sums_df = scoring.window_sums(daily, keys, months, windows).repartition(
        get_shuffle_partitions(daily.sparkSession), *keys
    )

    def build_stack_row(days: int) -> str:
        counts_sql = f"transform(timeline.{scoring.sum_column(days)}, count -> coalesce(count, 0L))"
        scored_months = ", ".join(
            str(month)
            for month, window_days in sorted(set(periods))
            if window_days == days
        )
        return f"{days}L, {counts_sql}, CAST(array({scored_months}) AS ARRAY<INT>)"

    stack_sql = f"stack({len(windows)}, {', '.join(map(build_stack_row, windows))})"
    frames_df = (
        _build_timelines(sums_df, keys, months, windows)
        .selectExpr("*", f"{stack_sql} AS (window_days, counts, scored)")
        .selectExpr("*", "explode(scored) AS month_no")
        .withColumn("history", F.explode(F.lit(list(history_lengths))))
        .withColumn("place", F.col("month_no") - months.start)
        .withColumn("frame", F.expr("slice(counts, place - history + 1, history)"))
    )
    totals_df = frames_df.select(
        *keys,
        "month_no",
        "window_days",
        "first_seen",
        F.expr("counts[place] AS current_count"),
        F.expr("bigint(history) AS hist_months"),
        *(
            F.expr(f"{sum_sql} AS {name}")
            for sum_sql, name in zip(baseline.limb_sums_sql("frame"), _SUM_COLUMNS)
        ),
    )
    scaled_variance = baseline.scaled_variance_from_sums("hist_months", *_SUM_COLUMNS)
    return totals_df.withColumn("hist_spread", scaled_variance).drop(*_SUM_COLUMNS[1:])


def rolling_scores(
    daily: DataFrame, periods: Collection[Period], settings: MonitorSettings
) -> DataFrame:
    """Compute unrounded scores from :func:`rolling_baselines`."""
    baselines_df = rolling_baselines(
        daily, settings.keys, periods, [settings.history_months]
    )
    return scoring.with_z_scores(baselines_df, settings.threshold)


def all_periods(months: Sequence[int], windows: Sequence[int]) -> list[Period]:
    """Return every combination of month and window."""
    return [(month, days) for month in months for days in windows]


def required_months_and_windows(
    periods: Collection[Period], history_months: int
) -> tuple[range, list[int]]:
    """Return the months and windows to sum for ``periods``, using an arbitrary month if empty."""
    months, windows = zip(
        *(periods or [(month_index(date(2000, 1, 1)), FULL_MONTH_DAYS)])
    )
    return scoring.months_with_history(months, history_months), sorted(set(windows))


def _build_timelines(
    sums_df: DataFrame, keys: Sequence[str], months: range, windows: Sequence[int]
) -> DataFrame:
    """Build each series' ``timeline``: the window sums for each of ``months``, null if missing."""
    entry_sql = (
        f"struct(month_no, struct({', '.join(map(scoring.sum_column, windows))}))"
    )
    series_df = sums_df.groupBy(*keys).agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr(
            f"map_from_entries(collect_list(nvl2(month_no, {entry_sql}, NULL))) AS by_month"
        ),
    )
    timeline_sql = (
        f"transform(sequence({months[0]}, {months[-1]}), month -> by_month[month])"
    )
    return series_df.withColumn("timeline", F.expr(timeline_sql))
