"""DuckDB reference SQL for the queries in :mod:`spikewatch.plans.history`."""

from spikewatch.plans.scoring_sql import (
    JULY_SCORES,
    DAILY_WITH_KEYS,
    PAST_YEAR_SCORES,
    RUN_SCORES,
    RUN_WINDOWS,
    rounded_scores_sql,
    scores,
    window_counts_sql,
)

COMPARISON_PERIODS = f"""
SELECT run_date, window_days, months_back, year(earlier) AS hist_year, month(earlier) AS hist_month,
       strftime(earlier, '%B %Y') || ' 1–' || window_days AS period_label
FROM (
    SELECT *, month - to_months(months_back::INT) AS earlier
    FROM {RUN_WINDOWS}, range(1, 19) r(months_back))"""

MTD_REPLAY = rounded_scores_sql(
    f"""(
    FROM {scores(window_counts_sql(RUN_WINDOWS, "daily_issues"))} NATURAL JOIN {RUN_WINDOWS}
    JOIN (SELECT product AS p, issue_type AS t, min(issue_date) AS began
          FROM daily_issues GROUP BY ALL)
        ON p IS NOT DISTINCT FROM product AND t IS NOT DISTINCT FROM issue_type
    WHERE began <= run_date)""",
    "run_date, product, issue_type",
)

ALERT_STATUS = f"""
SELECT run_date, product, count(*) FILTER (is_spike) AS spike_count,
       IF(spike_count > 0, spike_count || ' spike(s) detected', 'All clear') AS status_text,
       IF(spike_count > 0, '#dc2626', '#16a34a') AS status_color,
       'Compliance Monthly Report — ' || strftime(run_date, '%B %Y') || ' | ' || spike_count
           || ' spike(s) detected' AS subject
FROM ({MTD_REPLAY}) WHERE product IS NOT NULL GROUP BY run_date, product"""

SPIKE_HISTORY = f"""
SELECT product, issue_type, count(DISTINCT run_date) AS runs_flagged,
       count(DISTINCT month) AS months_flagged, min(run_date) AS first_flagged,
       max(run_date) AS last_flagged, max(z_score) AS peak_z
FROM {RUN_SCORES} WHERE is_spike GROUP BY ALL"""

SPIKE_EPISODES = f"""
SELECT product, issue_type, min(month) AS first_month, max(month) AS last_month,
       count(*) AS month_count, sum(current_count)::BIGINT AS issues, max(z_score) AS peak_z
FROM (
    SELECT *, count(*) FILTER (NOT is_spike) OVER (PARTITION BY product, issue_type ORDER BY month)
        AS calm_months
    FROM {PAST_YEAR_SCORES})
WHERE is_spike GROUP BY product, issue_type, calm_months"""

ALERT_LEAD_TIME = f"""
SELECT product, issue_type, month AS spike_month, z_score, first_alert,
       last_day(month) - first_alert AS lead_days
FROM {PAST_YEAR_SCORES}
LEFT JOIN (
    SELECT product, issue_type, month, min(run_date) AS first_alert
    FROM {RUN_SCORES} WHERE is_spike GROUP BY ALL
) USING (product, issue_type, month)
WHERE is_spike"""

ALERT_CHANGES = f"""
WITH july AS (FROM {JULY_SCORES})
SELECT product, issue_type, a.current_count AS previous_count, a.z_score AS previous_z,
       b.current_count, b.z_score AS current_z,
       CASE WHEN a.is_spike AND b.is_spike THEN 'ongoing'
            WHEN b.is_spike THEN 'new' ELSE 'cleared' END AS alert_change
FROM july a JOIN july b USING (product, issue_type)
WHERE a.window_days = 21 AND b.window_days = 28 AND (a.is_spike OR b.is_spike)"""

_POINT_IN_TIME_COUNTS = f"""(
    WITH known AS (
        SELECT run_date, window_days, product, issue_type,
               datediff('month', issue_date, run_date) AS months_back, sum(issue_count) AS issues
        FROM {DAILY_WITH_KEYS} JOIN {RUN_WINDOWS}
            ON loaded_at::DATE <= run_date AND day(issue_date) <= window_days
        GROUP BY ALL)
    SELECT * REPLACE (coalesce(issues, 0) AS issues)
    FROM (FROM (SELECT DISTINCT product, issue_type FROM {DAILY_WITH_KEYS}), {RUN_WINDOWS},
               range(19) r(months_back))
    NATURAL LEFT JOIN known)"""

LATE_ROW_FLAG_CHANGES = f"""
SELECT run_date, product, issue_type, window_days, k.current_count AS known_count,
       k.z_score AS known_z, f.current_count AS final_count, f.z_score AS final_z,
       IF(f.is_spike, 'missed', 'withdrawn') AS flag_change
FROM {scores(_POINT_IN_TIME_COUNTS, "run_date, product, issue_type")} k
JOIN {RUN_SCORES} f USING (run_date, product, issue_type, window_days)
WHERE k.is_spike != f.is_spike"""
