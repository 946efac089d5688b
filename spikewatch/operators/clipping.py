"""Scoring against a baseline from which past spikes have been removed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from spikewatch.functions.arrays import scaled_variance, total
from spikewatch.functions.months import trailing_months
from spikewatch.operators import scoring
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings


def clipped_baseline_scores(
    daily: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    deviations: int = 3,
) -> DataFrame:
    """Return unrounded scores against the ``months_kept`` that remain after sigma clipping.

    Each iteration removes counts at least ``deviations`` sample standard deviations above the mean
    of the remaining counts, until no outliers are left. A series' history is one short array, so
    all iterations run within a single row.
    """
    keys = settings.keys
    windows = settings.active_windows(as_of)
    history_months = settings.history_months
    months = trailing_months(as_of, history_months + 1)
    initial_baseline = _baseline_sql(f"slice(counts, 1, {history_months})")
    has_outlier = _is_outlier_sql("array_max(state.base.kept)", deviations)
    next_baseline = _baseline_sql(
        f"filter(state.base.kept, x -> NOT {_is_outlier_sql('x', deviations)})"
    )
    clipped_baseline = f"""aggregate(
        sequence(1, {history_months}),
        struct({initial_baseline} AS base, false AS is_done),
        (state, pass) -> CASE
            WHEN state.is_done THEN state
            WHEN {has_outlier} THEN struct({next_baseline} AS base, false AS is_done)
            ELSE struct(state.base AS base, true AS is_done) END,
        state -> state.base)"""
    baselines = scoring.build_timelines(
        scoring.drop_null_keys(daily, keys), keys, months, windows
    ).selectExpr(
        "*",
        f"counts[{history_months}] AS current_count",
        f"inline(array({clipped_baseline}))",
    )
    scores = scoring.with_z_scores(baselines, settings.threshold)
    return scores.withColumnRenamed("hist_months", "months_kept").select(
        *keys, "window_days", "current_count", "months_kept", *scoring.STATISTIC_COLUMNS
    )


def _baseline_sql(counts: str) -> str:
    """Build SQL for a struct of the counts array (``kept``) and its exact baseline statistics."""
    stats_struct = f"""struct(kept AS kept, bigint(size(kept)) AS hist_months,
                           {total("kept")} AS hist_total, {scaled_variance("kept")} AS hist_spread)"""
    return f"transform(array({counts}), kept -> {stats_struct})[0]"


def _is_outlier_sql(count: str, deviations: int) -> str:
    """SQL for z >= deviations against ``state.base``, squared so as to stay in whole numbers."""
    months = "state.base.hist_months"
    excess = f"({months} * {count} - state.base.hist_total)"
    return f"""({excess} > 0 AND CAST({excess} AS DECIMAL(19, 0)) * {excess} * ({months} - 1)
                                >= {deviations**2} * {months} * state.base.hist_spread)"""
