"""DuckDB SQL for the final tables of :mod:`spikewatch.plans.streams`."""

from spikewatch.plans.ingestion_sql import PARSED_LINES
from spikewatch.plans.monitoring_sql import MTD_SPIKE_MONITOR, SEVERITY
from spikewatch.plans.scoring_sql import (
    JULY_SCORES,
    DAILY_WITH_KEYS,
    WINDOWS,
    meets_threshold_sql,
)
from spikewatch.plans.warehouse_sql import MONTHLY_FACTS

STREAM_CSV_INGEST = f"""
SELECT file_name, status, count(*) AS line_count,
       coalesce(sum(issue_count), 0)::BIGINT AS total_issues,
       min(issue_date) AS first_date, max(issue_date) AS last_date
FROM {PARSED_LINES} GROUP BY ALL"""

STREAM_LOAD_DELAYS = """
SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) - count(issue_date) AS undated_rows,
       count(*) FILTER (loaded_at::DATE > issue_date) AS late_rows,
       count(*) FILTER (datediff('month', issue_date, loaded_at) > 0) AS closed_month_rows,
       max(loaded_at::DATE - issue_date) AS max_delay_days
FROM daily_issues GROUP BY 1"""

STREAM_MONTHLY_FACTS = MONTHLY_FACTS

STREAM_DISTINCT_DAILY_TOTALS = f"""
SELECT issue_date, product, issue_type, count(*) AS deliveries,
       sum(issue_count)::BIGINT AS total_issues, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM {DAILY_WITH_KEYS} WHERE issue_date IS NOT NULL) GROUP BY ALL"""

STREAM_WEEKLY_RATE_CHECK = """
SELECT product, issue_type, date_trunc('week', issue_date)::DATE AS week_start,
       coalesce(sum(issue_count), 0)::BIGINT AS actual_issues, 7 * base_rate AS expected_issues,
       actual_issues / nullif(expected_issues, 0) AS actual_ratio
FROM daily_issues JOIN base_rates USING (product, issue_type)
WHERE issue_date IS NOT NULL GROUP BY product, issue_type, week_start, base_rate"""

STREAM_SPIKE_SCORES = f"""
SELECT *, IF(is_spike, {SEVERITY}, NULL) AS severity FROM ({MTD_SPIKE_MONITOR})"""

STREAM_FIRST_ALERTS = f"""
WITH steps AS (
    SELECT product, issue_type, window_days, loaded_at AS alerted_at,
           (sum(coalesce(issue_count, 0)) OVER (
               PARTITION BY product, issue_type, window_days ORDER BY loaded_at))::BIGINT
               AS running_count
    FROM daily_issues JOIN {WINDOWS} ON day(issue_date) <= window_days
    WHERE issue_date BETWEEN '2025-07-01' AND '2025-07-31'),
compared AS (
    SELECT * REPLACE (n * running_count - total AS excess)
    FROM steps JOIN {JULY_SCORES} USING (product, issue_type, window_days))
SELECT product, issue_type, window_days, alerted_at, running_count,
       (running_count - hist_mean) / hist_std AS z_score
FROM compared WHERE {meets_threshold_sql("2")}
QUALIFY row_number() OVER (PARTITION BY product, issue_type, window_days ORDER BY alerted_at) = 1"""
