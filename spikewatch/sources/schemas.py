"""Explicit schema definitions. The library never uses schema inference."""

from __future__ import annotations

TABLE_SCHEMAS = {
    "daily_issues": (
        "issue_date DATE, product STRING, issue_type STRING, issue_count INT,"
        " loaded_at TIMESTAMP_NTZ"
    ),
    "issue_csv_lines": (
        "line_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, csv_line STRING"
    ),
    "products": "product STRING, product_line STRING",
    "issue_types": "issue_type STRING, meaning STRING",
    "base_rates": "product STRING, issue_type STRING, base_rate DOUBLE",
    "spike_rules": (
        "rule_order BIGINT, product STRING, issue_type STRING, rule_year INT, rule_month INT,"
        " multiplier DOUBLE"
    ),
    "alert_thresholds": "product_line STRING, z_threshold DOUBLE",
    "monitor_runs": "run_id BIGINT, run_date DATE, cadence STRING",
    "spike_reviews": (
        "review_id BIGINT, product STRING, issue_type STRING, review_month DATE,"
        " is_incident BOOLEAN"
    ),
    "narratives": "narrative_id BIGINT, product STRING, run_date DATE, narrative STRING",
    "report_files": "file_path STRING, product STRING, run_date DATE, report_text STRING",
    "subscriptions": "product STRING, recipients STRING",
    "orders": "o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "customer": "c_custkey BIGINT, c_mktsegment STRING",
}

DAILY_COLUMNS = ("issue_date", "product", "issue_type", "issue_count")

DAILY_CSV_HEADER = "date,product,issue_type,issue_count"
DAILY_CSV_SCHEMA = "date DATE, product STRING, issue_type STRING, issue_count INT"

# Score columns, which follow the series key columns in each row.
SCORE_TYPES = {
    "window_days": "BIGINT",
    "current_count": "BIGINT",
    "hist_mean": "DOUBLE",
    "hist_std": "DOUBLE",
    "z_score": "DOUBLE",
    "pct_above_mean": "DOUBLE",
    "is_spike": "BOOLEAN",
}
SCORE_COLUMNS = tuple(SCORE_TYPES)
SCORES_SCHEMA = "product STRING, issue_type STRING, " + ", ".join(
    map(" ".join, SCORE_TYPES.items())
)

_MONTHLY_TOTALS_SCHEMA = (
    "issue_year BIGINT, issue_month BIGINT, month_label STRING, product STRING, issue_type STRING,"
    " total_issues BIGINT, issues_day_01_07 BIGINT, issues_day_01_14 BIGINT,"
    " issues_day_01_21 BIGINT, issues_day_01_28 BIGINT"
)
MONTHLY_FACTS_SCHEMA = (
    f"{_MONTHLY_TOTALS_SCHEMA}, month_start DATE, month_end_observed DATE"
)
INSIGHTS_SCHEMA = (
    f"{_MONTHLY_TOTALS_SCHEMA}, avg_monthly_issues DOUBLE, stddev_monthly_issues DOUBLE,"
    " max_monthly_issues BIGINT, min_monthly_issues BIGINT, z_score DOUBLE, pct_above_mean DOUBLE,"
    " is_current_spike BOOLEAN, is_above_1std BOOLEAN"
)
