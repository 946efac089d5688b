"""DuckDB SQL for the results of :mod:`spikewatch.plans.monitoring`."""

from spikewatch.plans.defaults import ISSUE_TYPE, PRODUCT
from spikewatch.plans.scoring_sql import (
    JULY,
    JULY_SCORES,
    JULY_WINDOWS,
    WINDOWS,
    rounded_scores_sql,
    meets_threshold_sql,
    scores,
    window_counts_sql,
)


def july_monitor_sql(daily: str) -> str:
    """Return SQL for the monitor's rounded scores of a daily counts relation as of 2025-07-28."""
    return rounded_scores_sql(scores(window_counts_sql(JULY_WINDOWS, daily)))


MTD_SPIKE_MONITOR = july_monitor_sql("daily_issues")

_PASSES_QUALITY_CHECKS = """coalesce(
    issue_date IS NOT NULL AND issue_count IS NOT NULL
    AND product IN (SELECT product FROM products)
    AND issue_type IN (SELECT issue_type FROM issue_types), false)"""

CHECKED_SPIKE_MONITOR = f"""
SELECT m.*, coalesce(failing, 0) AS rows_quarantined
FROM ({july_monitor_sql(f"(FROM daily_issues WHERE {_PASSES_QUALITY_CHECKS})")}) m
LEFT JOIN (
    SELECT product, issue_type, count(*) AS failing
    FROM daily_issues WHERE NOT {_PASSES_QUALITY_CHECKS} GROUP BY ALL
) USING (product, issue_type)"""

_ORDERS = """(
    SELECT o_orderdate::DATE AS issue_date, c_mktsegment AS product, o_orderpriority AS issue_type,
           1 AS issue_count
    FROM orders JOIN customer ON o_custkey = c_custkey)"""

ORDER_VOLUME_SPIKES = rounded_scores_sql(
    scores(
        window_counts_sql(
            f"(SELECT DATE '2000-02-01' AS month, * FROM {WINDOWS})", _ORDERS
        )
    ),
    "product AS c_mktsegment, issue_type AS o_orderpriority",
)

MONTH_TO_DATE_TOTALS = """
SELECT product, issue_type,
       coalesce(
           sum(issue_count) FILTER (issue_date BETWEEN '2025-07-01' AND '2025-07-28'), 0
       )::BIGINT AS mtd_count
FROM daily_issues GROUP BY ALL"""

BASELINE_MATRIX = f"""
SELECT product, issue_type, window_days, months_back, issues::BIGINT AS window_count
FROM {window_counts_sql(JULY_WINDOWS, "daily_issues")} WHERE months_back > 0"""

SEVERITY = "IF(z_score >= 5, 'CRITICAL', IF(z_score >= 3, 'HIGH', 'ELEVATED'))"


def ranked_spikes_sql(scores_query: str) -> str:
    """Return SQL that ranks the spikes in a query of rounded scores and assigns their severity."""
    return f"""
    SELECT * EXCLUDE (is_spike),
           row_number() OVER (ORDER BY z_score DESC, product, issue_type, window_days)
               AS overall_rank,
           row_number() OVER (PARTITION BY product ORDER BY z_score DESC, issue_type, window_days)
               AS product_rank,
           {SEVERITY} AS severity,
           IF(z_score >= 5, '#dc2626', IF(z_score >= 3, '#ea580c', '#ca8a04')) AS color,
           IF(z_score >= 5, '🔴', IF(z_score >= 3, '🟠', '🟡')) AS emoji
    FROM ({scores_query}) WHERE is_spike"""


RANKED_SPIKES = ranked_spikes_sql(MTD_SPIKE_MONITOR)

TOP_NORMAL_SCORES = f"""
SELECT product,
       row_number() OVER (
           PARTITION BY product ORDER BY current_count DESC, issue_type NULLS LAST, window_days
       ) AS normal_rank,
       issue_type, window_days, current_count, hist_mean, z_score
FROM ({MTD_SPIKE_MONITOR}) WHERE NOT is_spike AND product IS NOT NULL
QUALIFY normal_rank <= 6"""

COMPANY_HIGHLIGHTS = f"""
SELECT *,
       row_number() OVER (
           PARTITION BY is_spike
           ORDER BY IF(is_spike, z_score, current_count) DESC, product, issue_type, window_days
       ) AS place,
       count(*) OVER (PARTITION BY is_spike) AS out_of,
       IF(is_spike, {SEVERITY}, NULL) AS severity
FROM ({MTD_SPIKE_MONITOR}) QUALIFY place <= IF(is_spike, 20, 5)"""

CLOSED_MONTH_SCORES = f"""
SELECT product, issue_type, current_count AS month_total, hist_mean, hist_std, z_score, is_spike
FROM {scores(window_counts_sql(f"(SELECT month, 31 AS window_days FROM {JULY})"))}"""

LINE_THRESHOLD_SPIKES = f"""
SELECT product, issue_type, window_days, product_line, coalesce(t.z_threshold, 2) AS z_threshold,
       z_score, {meets_threshold_sql("coalesce(t.z_threshold, 2)")} AS is_spike, s.is_spike AS is_standard_spike
FROM {JULY_SCORES} s
LEFT JOIN products USING (product) LEFT JOIN alert_thresholds t USING (product_line)"""

_GROUP_COUNTS = f"""(
    SELECT rollup_level,
           CASE rollup_level WHEN 'product' THEN product WHEN 'issue_type' THEN issue_type
                WHEN 'product_line' THEN product_line END AS group_name,
           month, window_days, months_back, sum(issues) AS issues
    FROM {window_counts_sql(JULY_WINDOWS)} LEFT JOIN products USING (product),
         (SELECT unnest(['product', 'issue_type', 'product_line', 'all']) AS rollup_level)
    GROUP BY ALL)"""

ROLLUP_SCORES = f"""
SELECT rollup_level, group_name, window_days, current_count, hist_mean, hist_std, z_score, is_spike
FROM {scores(_GROUP_COUNTS, "rollup_level, group_name")}"""

SPIKE_ATTRIBUTION = f"""
SELECT rollup_level, group_name, window_days, product, present::BIGINT AS current_count,
       past / 18 AS hist_mean, (18 * present - past) / 18 AS excess,
       (18 * present - past) / sum(18 * present - past) OVER spike AS excess_share,
       row_number() OVER (spike ORDER BY 18 * present - past DESC, product) AS driver_rank
FROM (
    SELECT rollup_level, group_name, window_days, product,
           sum(issues) FILTER (months_back = 0) AS present,
           sum(issues) FILTER (months_back > 0) AS past
    FROM {window_counts_sql(JULY_WINDOWS)} LEFT JOIN products USING (product)
    JOIN ({ROLLUP_SCORES}) USING (window_days)
    WHERE is_spike AND (
        rollup_level = 'all'
        OR rollup_level = 'issue_type' AND group_name = issue_type
        OR rollup_level = 'product_line' AND group_name IS NOT DISTINCT FROM product_line)
    GROUP BY ALL)
WINDOW spike AS (PARTITION BY rollup_level, group_name, window_days)"""

SERIES_ROWS = (
    f"FROM daily_issues WHERE product = '{PRODUCT}' AND issue_type = '{ISSUE_TYPE}'"
)

SPIKE_DRILLDOWN = f"""
SELECT product, issue_type, month + (window_days - 1)::INT AS issue_date,
       current_count - lag(current_count, 1, 0) OVER (
           PARTITION BY product, issue_type ORDER BY window_days) AS day_count,
       current_count AS running_count, hist_mean AS usual_running_count
FROM {scores(window_counts_sql(f"(FROM {JULY}, range(1, 29) r(window_days))"))}
SEMI JOIN (FROM {JULY_SCORES} WHERE is_spike) USING (product, issue_type)"""
