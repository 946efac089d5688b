"""DuckDB SQL equivalents of the plans in :mod:`spikewatch.plans.warehouse`."""

from spikewatch.plans.ingestion_sql import PARSED_LINES
from spikewatch.plans.monitoring_sql import MTD_SPIKE_MONITOR

STAGED_DAILY_ISSUES = """
SELECT issue_date, year(issue_date) AS issue_year, month(issue_date) AS issue_month,
       day(issue_date) AS issue_day, product, issue_type, issue_count
FROM daily_issues"""

MONTHLY_FACTS_MERGE = """
SELECT year(issue_date) AS issue_year, month(issue_date) AS issue_month,
       strftime(issue_date, '%b %Y') AS month_label, product, issue_type,
       sum(issue_count)::BIGINT AS total_issues,
       sum(IF(day(issue_date) <= 7, issue_count, 0))::BIGINT AS issues_day_01_07,
       sum(IF(day(issue_date) <= 14, issue_count, 0))::BIGINT AS issues_day_01_14,
       sum(IF(day(issue_date) <= 21, issue_count, 0))::BIGINT AS issues_day_01_21,
       sum(IF(day(issue_date) <= 28, issue_count, 0))::BIGINT AS issues_day_01_28,
       min(issue_date) AS month_start, max(issue_date) AS month_end_observed,
       count(*) AS source_rows, max(loaded_at) AS last_loaded_at
FROM daily_issues GROUP BY ALL"""

MONTHLY_FACTS = (
    f"SELECT * EXCLUDE (source_rows, last_loaded_at) FROM ({MONTHLY_FACTS_MERGE})"
)


def _history_stats_sql(month_filter: str) -> str:
    return f"""
    SELECT product, issue_type,
           round(sum(total_issues)::DOUBLE / count(total_issues) * 100) / 100 AS avg_monthly_issues,
           round(stddev_samp(total_issues) * 100) / 100 AS stddev_monthly_issues,
           max(total_issues) AS max_monthly_issues, min(total_issues) AS min_monthly_issues
    FROM ({MONTHLY_FACTS}) WHERE {month_filter} GROUP BY ALL"""


def _insights_sql(history_sql: str, scores_sql: str) -> str:
    return f"""
    SELECT f.* EXCLUDE (month_start, month_end_observed), h.* EXCLUDE (product, issue_type),
           z_score, pct_above_mean, is_spike IS TRUE AS is_current_spike,
           (total_issues > avg_monthly_issues + stddev_monthly_issues) IS TRUE AS is_above_1std
    FROM ({MONTHLY_FACTS}) f
    LEFT JOIN ({history_sql}) h USING (product, issue_type)
    LEFT JOIN (SELECT *, 'Jul 2025' AS month_label FROM ({scores_sql}))
        USING (product, issue_type, month_label)"""


SERIES_HISTORY_STATS = _history_stats_sql("month_label != 'Jul 2025'")

WAREHOUSE_BUILD = _insights_sql(SERIES_HISTORY_STATS, MTD_SPIKE_MONITOR)

_DASHBOARD_ROWS = _insights_sql(
    _history_stats_sql("month_start BETWEEN '2024-01-01' AND '2025-06-30'"),
    f"FROM ({MTD_SPIKE_MONITOR}) WHERE window_days = 28",
)

DASHBOARD_INSIGHTS = f"""
SELECT row_number() OVER (ORDER BY issue_year DESC NULLS LAST, issue_month DESC NULLS LAST,
                                   product NULLS LAST, issue_type NULLS LAST) AS row_no, *
FROM ({_DASHBOARD_ROWS})"""

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS check_name,
               count(*) - count({column}) AS failures
        FROM {model}"""
    for model, columns in (
        ("staging", ("issue_date", "product", "issue_type", "issue_count")),
        ("monthly", ("total_issues", "product", "issue_type")),
        ("insights", ("product", "issue_type")),
    )
    for column in columns
)

WAREHOUSE_CHECKS = f"""
WITH staging AS ({STAGED_DAILY_ISSUES}), monthly AS ({MONTHLY_FACTS}),
     insights AS ({WAREHOUSE_BUILD})
SELECT *, failures = 0 AS passed FROM (
    {_NULL_COUNTS}
    UNION ALL
    SELECT 'staging', 'product', 'accepted_values', count(DISTINCT product)
    FROM daily_issues ANTI JOIN products USING (product)
    UNION ALL
    SELECT 'staging', 'issue_type', 'accepted_values', count(DISTINCT issue_type)
    FROM daily_issues ANTI JOIN issue_types USING (issue_type))"""


def _rebuild_summary_sql(day: int, feed_union_sql: str = "") -> str:
    """Return SQL for the per-product totals stored by a rebuild on the given day of July 2025."""
    scores_sql = f"FROM ({MTD_SPIKE_MONITOR}) WHERE window_days <= {day}"
    summary_sql = f"""
    SELECT DATE '2025-07-{day}' AS served_as_of, f.*, i.* EXCLUDE (product)
    FROM (SELECT product, count(*) AS monthly_rows,
                 coalesce(sum(total_issues), 0)::BIGINT AS total_issues
          FROM ({MONTHLY_FACTS}) GROUP BY product) f
    JOIN (SELECT product, count(*) AS insight_rows, count(*) FILTER (is_current_spike) AS spike_rows
          FROM ({_insights_sql(SERIES_HISTORY_STATS, scores_sql)}) GROUP BY product) i
        ON f.product IS NOT DISTINCT FROM i.product"""
    return f"""(
    WITH taken AS (
        SELECT issue_date, product, issue_type, issue_count, loaded_at FROM daily_issues
        WHERE loaded_at::DATE <= '2025-07-{day}' {feed_union_sql})
    {summary_sql.replace("daily_issues", "taken")})"""


_UNION_FEED_ROWS = "UNION ALL SELECT issue_date, product, issue_type, issue_count, received_at FROM feed"

WAREHOUSE_RECOVERY = f"""
WITH feed AS {PARSED_LINES},
attempts AS (
    SELECT run_date,
           IF(run_date = '2025-07-21' AND EXISTS (FROM feed WHERE status != 'ok'),
              'failed', 'built') AS status
    FROM (SELECT unnest(['2025-07-14', '2025-07-21', '2025-07-28'])::DATE AS run_date))
SELECT run_date, product, status, served_as_of, monthly_rows, insight_rows, total_issues, spike_rows
FROM (SELECT *, max(run_date) FILTER (status = 'built') OVER (ORDER BY run_date) AS served_as_of
      FROM attempts)
JOIN ({_rebuild_summary_sql(14)} UNION ALL {_rebuild_summary_sql(21, _UNION_FEED_ROWS)} UNION ALL {_rebuild_summary_sql(28)})
    USING (served_as_of)"""


def _facts_as_of_sql(as_of: str) -> str:
    loaded_rows_sql = f"(FROM daily_issues WHERE loaded_at::DATE <= '{as_of}')"
    return f"""
    SELECT issue_year, issue_month, product, issue_type,
           [total_issues, issues_day_01_07, issues_day_01_14, issues_day_01_21, issues_day_01_28]
               AS totals
    FROM ({MONTHLY_FACTS.replace("daily_issues", loaded_rows_sql)})"""


REBUILD_CHANGES = f"""
SELECT coalesce(b.issue_year, a.issue_year) AS issue_year,
       coalesce(b.issue_month, a.issue_month) AS issue_month,
       coalesce(b.product, a.product) AS product,
       coalesce(b.issue_type, a.issue_type) AS issue_type,
       CASE WHEN b.totals IS NULL THEN 'added' WHEN a.totals IS NULL THEN 'removed'
            ELSE 'restated' END AS change,
       b.totals[1] AS issues_before, a.totals[1] AS issues_after
FROM ({_facts_as_of_sql("2025-07-21")}) b FULL JOIN ({_facts_as_of_sql("2025-07-28")}) a
    ON b.issue_year IS NOT DISTINCT FROM a.issue_year
   AND b.issue_month IS NOT DISTINCT FROM a.issue_month
   AND b.product IS NOT DISTINCT FROM a.product
   AND b.issue_type IS NOT DISTINCT FROM a.issue_type
WHERE b.totals IS DISTINCT FROM a.totals"""
