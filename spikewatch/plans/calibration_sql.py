"""DuckDB reference SQL for the queries in :mod:`spikewatch.plans.calibration`."""

from spikewatch.plans.planning_sql import WINNING_RULES
from spikewatch.plans.scoring_sql import (
    PAST_YEAR_28_DAYS,
    PAST_YEAR_SCORES,
    PAST_YEAR_WINDOWS,
    THRESHOLDS,
    WINDOWS,
    meets_threshold_sql,
    scores,
    window_counts_sql,
)

THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {history_months}::BIGINT AS history_months, z_threshold, window_days,
           count(*) FILTER ({meets_threshold_sql("z_threshold")}) AS alerts,
           count(DISTINCT (product, issue_type)) FILTER ({meets_threshold_sql("z_threshold")}) AS series_alerted
    FROM (FROM {WINDOWS}, {THRESHOLDS})
    LEFT JOIN {scores(window_counts_sql(PAST_YEAR_WINDOWS, history=history_months))} USING (window_days)
    GROUP BY z_threshold, window_days""" for history_months in (6, 12, 18))

_INJECTED_SPIKE_COUNTS = f"""(
    SELECT c.* REPLACE (round_even(issues::DOUBLE * coalesce(multiplier, 1), 0)::HUGEINT AS issues)
    FROM {window_counts_sql(PAST_YEAR_28_DAYS)} c
    LEFT JOIN {WINNING_RULES} r
        ON (r.product, r.issue_type, r.month) = (c.product, c.issue_type, c.counted))"""

PLANTED_SPIKE_BACKTEST = f"""
SELECT rule_order, product, issue_type,
       plain.current_count AS plain_count, plain.z_score AS plain_z,
       planted.current_count AS planted_count, planted.z_score AS planted_z,
       planted.is_spike AS detected
FROM {WINNING_RULES}
JOIN {PAST_YEAR_SCORES} plain USING (product, issue_type, month)
JOIN {scores(_INJECTED_SPIKE_COUNTS)} planted USING (product, issue_type, month)"""

VERDICTS = """(
    SELECT product, issue_type, date_trunc('month', review_month)::DATE AS month,
           arg_max(is_incident, review_id) AS is_incident
    FROM spike_reviews WHERE is_incident IS NOT NULL GROUP BY 1, 2, 3)"""

LINE_THRESHOLD_TUNING = f"""
WITH flags AS (
    SELECT product_line, z_threshold, is_incident, {meets_threshold_sql("z_threshold")} AS flagged
    FROM {scores(window_counts_sql(f"(SELECT month, 28 AS window_days FROM {VERDICTS})"))}
    JOIN {VERDICTS} USING (product, issue_type, month) JOIN products USING (product), {THRESHOLDS}
    WHERE product_line IS NOT NULL),
outcomes AS (
    SELECT product_line, count(*) AS labelled, z_threshold,
           count(*) FILTER (flagged AND is_incident) AS hits,
           count(*) FILTER (flagged AND NOT is_incident) AS false_alarms,
           count(*) FILTER (NOT flagged AND is_incident) AS misses,
           IF(hits = 0, 0, 2 * hits / (2 * hits + false_alarms + misses)) AS f1
    FROM flags GROUP BY product_line, z_threshold)
SELECT * FROM outcomes
QUALIFY row_number() OVER (
    PARTITION BY product_line ORDER BY f1 DESC, z_threshold = 2 DESC, z_threshold DESC) = 1"""
