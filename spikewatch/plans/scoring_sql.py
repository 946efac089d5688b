"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favor clarity over performance: every series is expanded to a dense grid of months, and each
month is joined to the preceding months.
"""

KEYS_NOT_NULL = "product IS NOT NULL AND issue_type IS NOT NULL"
DAILY_WITH_KEYS = f"(SELECT * FROM daily_issues WHERE {KEYS_NOT_NULL})"
DISTINCT_PRODUCTS = (
    "(SELECT DISTINCT product FROM daily_issues WHERE product IS NOT NULL)"
)

WINDOWS = "(SELECT unnest([7, 14, 21, 28])::BIGINT AS window_days)"
THRESHOLDS = "(SELECT unnest([1.5, 2, 2.5, 3, 5])::DOUBLE AS z_threshold)"
JULY = "(SELECT DATE '2025-07-01' AS month)"
PAST_YEAR = "(SELECT (DATE '2024-08-01' + to_months(n::INT))::DATE AS month FROM range(12) r(n))"

JULY_WINDOWS = f"(FROM {JULY}, {WINDOWS})"
PAST_YEAR_WINDOWS = f"(FROM {PAST_YEAR}, {WINDOWS})"
PAST_YEAR_28_DAYS = f"(SELECT month, 28 AS window_days FROM {PAST_YEAR})"


def run_windows_sql(runs_table: str) -> str:
    """Return SQL for the month and active windows of each ``run_date`` in a table."""
    return f"""(
    SELECT DISTINCT run_date, date_trunc('month', run_date)::DATE AS month, window_days
    FROM {runs_table}, range(1, 29) r(window_days)
    WHERE IF(day(run_date) < 7,
             window_days = day(run_date),
             window_days % 7 = 0 AND window_days <= day(run_date)))"""


def window_counts_sql(
    periods: str, daily: str = DAILY_WITH_KEYS, history: int = 18
) -> str:
    """Return SQL for each series' count per month and window in ``periods``.

    The result also covers the same window in each of the ``history`` preceding months.
    """
    return f"""(
    WITH source AS (FROM {daily}),
    periods AS (SELECT DISTINCT month, window_days FROM {periods}),
    sums AS (
        SELECT product, issue_type, window_days, date_trunc('month', issue_date)::DATE AS counted,
               sum(issue_count) AS issues
        FROM source JOIN (SELECT DISTINCT window_days FROM periods)
            ON day(issue_date) <= window_days
        GROUP BY ALL),
    grid AS (
        SELECT *, (month - to_months(months_back::INT))::DATE AS counted
        FROM (SELECT DISTINCT product, issue_type FROM source), periods,
             range({history + 1}) r(months_back))
    SELECT grid.*, coalesce(issues, 0)::HUGEINT AS issues
    FROM grid LEFT JOIN sums USING (product, issue_type, window_days, counted))"""


def scores(counts: str, keys: str = "product, issue_type") -> str:
    """Return SQL for the unrounded scores of a :func:`window_counts_sql` relation.

    The result includes the exact integer terms that :func:`meets_threshold_sql` needs.
    """
    return f"""(
    SELECT *, IF(spread > 0, (current_count - hist_mean) / hist_std, 0) AS z_score,
           {meets_threshold_sql("2")} AS is_spike
    FROM (
        SELECT {keys}, month, window_days,
               sum(issues) FILTER (months_back = 0)::BIGINT AS current_count,
               count(*) - 1 AS n,
               sum(issues) FILTER (months_back > 0) AS total,
               n * sum(issues * issues) FILTER (months_back > 0) - total * total AS spread,
               n * current_count - total AS excess,
               total::DOUBLE / n AS hist_mean,
               sqrt(spread::DOUBLE / (n * (n - 1))) AS hist_std
        FROM {counts} GROUP BY {keys}, month, window_days))"""


def meets_threshold_sql(threshold: str) -> str:
    """Whether z is at least a threshold of up to two decimals, decided in whole numbers."""
    scaled_threshold = f"round({threshold} * 100)::HUGEINT"
    return f"""(spread > 0 AND excess > 0
        AND excess * excess * (n - 1) * 10000 >= {scaled_threshold} * {scaled_threshold} * n * spread)"""


def rounded_scores_sql(
    unrounded_scores: str, leading_columns: str = "product, issue_type"
) -> str:
    """Return SQL that rounds scores the same way as the monitor."""
    pct_above_mean = (
        "IF(s.hist_mean > 0, (current_count - s.hist_mean) / s.hist_mean * 100, 0)"
    )
    return f"""
    SELECT {leading_columns}, window_days::BIGINT AS window_days, current_count,
           round_even(s.hist_mean * 100, 0) / 100 AS hist_mean,
           round_even(s.hist_std * 100, 0) / 100 AS hist_std,
           round_even(s.z_score * 100, 0) / 100 AS z_score,
           round_even({pct_above_mean} * 10, 0) / 10 AS pct_above_mean,
           is_spike
    FROM {unrounded_scores} s"""


def run_scores_sql(runs_table: str) -> str:
    """Return SQL for the unrounded scores of each ``run_date`` in a table."""
    return f"(FROM {scores(window_counts_sql(run_windows_sql(runs_table)))} NATURAL JOIN {run_windows_sql(runs_table)})"


JULY_SCORES = scores(window_counts_sql(JULY_WINDOWS))
PAST_YEAR_SCORES = scores(window_counts_sql(PAST_YEAR_28_DAYS))
RUN_WINDOWS = run_windows_sql("monitor_runs")
RUN_SCORES = run_scores_sql("monitor_runs")
