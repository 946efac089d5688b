"""Calibrate monitor settings using parameter sweeps, injected spikes and analyst verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.baseline import meets_threshold
from spikewatch.functions.months import month_no
from spikewatch.operators import scoring
from spikewatch.operators.planning import select_top_priority_rules
from spikewatch.operators.rolling import all_periods, rolling_baselines
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.tables import create_literal_df

CANDIDATE_HISTORIES = (6, 12, 18)
CANDIDATE_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 5.0)


def threshold_sweep(
    daily: DataFrame,
    months: range,
    history_lengths: Sequence[int] = CANDIDATE_HISTORIES,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count ``alerts`` and ``series_alerted`` for each history length, threshold and window."""
    keys, windows = settings.keys, settings.windows
    periods = all_periods(months, windows)
    baselines = rolling_baselines(
        scoring.drop_null_keys(daily, keys), keys, periods, history_lengths
    )
    candidates = scoring.with_z_scores(baselines, min(thresholds)).filter("is_spike")

    param_cols = ["history_months", "z_threshold", "window_days"]
    alerts_per_series = (
        _expand_by_threshold(candidates, thresholds)
        .filter("is_spike")
        .withColumnRenamed("hist_months", "history_months")
        .groupBy(*keys, *param_cols)
        .agg(F.expr("count(*) AS alerts"))
        .drop(*keys)
    )
    zero_alert_grid = create_literal_df(
        daily.sparkSession,
        product(history_lengths, thresholds, windows, [0]),
        "history_months BIGINT, z_threshold DOUBLE, window_days BIGINT, alerts BIGINT",
    )
    return (
        alerts_per_series.unionByName(zero_alert_grid)
        .groupBy(*param_cols)
        .agg(
            F.expr("sum(alerts) AS alerts"),
            F.expr("count_if(alerts > 0) AS series_alerted"),
        )
    )


def backtest_injected_spikes(
    daily: DataFrame,
    rules: DataFrame,
    months: range,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each top-priority rule's month on actual counts and with all such rules injected."""
    top_rules = select_top_priority_rules(rules)
    test_cases = top_rules.filter(
        F.col("month_no").between(months[0], months[-1])
    ).selectExpr(*SERIES_KEYS, "rule_order", "month_no AS tested_month")
    scenarios = (
        _longest_window_counts(daily, months, settings)
        .join(top_rules.drop("rule_order"), [*SERIES_KEYS, "month_no"], "left")
        .join(test_cases, list(SERIES_KEYS))
        .selectExpr(
            "*",
            "tested_month - month_no AS months_back",
            "count AS plain",
            "coalesce(bigint(rint(count * multiplier)), count) AS planted",
        )
    )
    case_keys = ["rule_order", *SERIES_KEYS]
    scores = scoring.score_scenarios(
        scenarios, case_keys, ["plain", "planted"], settings
    )
    return scores.drop("plain_spike").withColumnRenamed("planted_spike", "detected")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_incident`` for each series and ``month_no``."""
    labelled_reviews = reviews.filter("is_incident IS NOT NULL")
    return labelled_reviews.groupBy(
        *SERIES_KEYS, month_no("review_month").alias("month_no")
    ).agg(F.expr("max_by(is_incident, review_id) AS is_incident"))


def tune_line_thresholds(
    daily: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    settings: MonitorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the threshold with the best F1 against analyst verdicts for each product line.

    Ties are broken in favour of ``settings.threshold``, then the highest threshold.
    """
    labels = get_latest_verdicts(reviews).withColumnRenamed("month_no", "judged")
    month_bounds = labels.selectExpr(
        "coalesce(min(judged), 0)", "coalesce(max(judged), 0)"
    ).first()
    cases = labels.join(products.filter("product_line IS NOT NULL"), "product")
    counts = _longest_window_counts(daily, month_bounds, settings).join(
        cases, list(SERIES_KEYS)
    )
    lagged = counts.withColumn("months_back", F.expr("judged - month_no"))
    scores = scoring.score_cases(lagged, cases.columns, settings)

    metrics = (
        _expand_by_threshold(scores, thresholds)
        .groupBy("product_line", "z_threshold")
        .agg(
            F.expr("count(*) AS labelled"),
            F.expr("count_if(is_spike AND is_incident) AS hits"),
            F.expr("count_if(is_spike AND NOT is_incident) AS false_alarms"),
            F.expr("count_if(is_incident AND NOT is_spike) AS misses"),
        )
        .withColumn(
            "f1",
            F.expr("IF(hits > 0, 2 * hits / (2 * hits + false_alarms + misses), 0D)"),
        )
    )
    is_configured_threshold = F.col("z_threshold") == settings.threshold
    rank_window = Window.partitionBy("product_line").orderBy(
        F.desc("f1"), is_configured_threshold.desc(), F.desc("z_threshold")
    )
    return (
        metrics.withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(
            "product_line",
            "labelled",
            "z_threshold",
            "hits",
            "false_alarms",
            "misses",
            "f1",
        )
    )


def _expand_by_threshold(scores: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Explode each score into one row per ``z_threshold`` and recompute ``is_spike`` for each."""
    thresholds_sql = ", ".join(f"{float(threshold)!r}D" for threshold in thresholds)
    exploded = scores.selectExpr(
        "*", f"explode(array({thresholds_sql})) AS z_threshold"
    )
    return exploded.withColumn("is_spike", meets_threshold("z_threshold"))


def _longest_window_counts(
    daily: DataFrame, months: Sequence[int], settings: MonitorSettings
) -> DataFrame:
    """Return each series' ``count`` over the longest window for ``months`` and their history."""
    longest_window = [max(settings.windows)]
    required_months = scoring.months_with_history(months, settings.history_months)
    return scoring.unpivot_window_sums(
        scoring.window_sums(daily, SERIES_KEYS, required_months, longest_window),
        longest_window,
    )
