"""DuckDB SQL for the results of :mod:`spikewatch.plans.planning`."""

_PLAN_DATES = "(SELECT DATE '2023-12-06' + n::INT AS issue_date FROM range(601) r(n))"

WINNING_RULES = """(
    SELECT product, issue_type, make_date(rule_year, rule_month, 1) AS month, rule_order, multiplier
    FROM spike_rules
    QUALIFY row_number() OVER (
        PARTITION BY product, issue_type, rule_year, rule_month ORDER BY rule_order) = 1)"""

DENSE_DAILY_GRID = f"""
SELECT issue_date, product, issue_type, coalesce(sum(issue_count), 0)::BIGINT AS issue_count
FROM (FROM {_PLAN_DATES}, products, issue_types)
LEFT JOIN daily_issues USING (issue_date, product, issue_type)
GROUP BY ALL"""

DAILY_BASE_RATES = """
SELECT issue_date, product, issue_type, issue_count, base_rate,
       IF(base_rate IS NULL, 'unknown_series', 'ok') AS status
FROM daily_issues LEFT JOIN base_rates USING (product, issue_type)"""

RULE_ADJUSTED_COUNTS = f"""
SELECT issue_date, product, issue_type, issue_count, rule_order,
       coalesce(r.multiplier, 1) AS multiplier,
       issue_count * coalesce(r.multiplier, 1) AS adjusted_count
FROM (SELECT *, date_trunc('month', issue_date)::DATE AS month FROM daily_issues)
LEFT JOIN {WINNING_RULES} r USING (product, issue_type, month)"""

EXPECTED_VS_ACTUAL = f"""
WITH months AS (
    SELECT product, issue_type, base_rate, date_trunc('month', issue_date)::DATE AS month,
           count(DISTINCT issue_date) AS day_total,
           coalesce(sum(issue_count), 0)::BIGINT AS actual_issues
    FROM (FROM base_rates, {_PLAN_DATES})
    LEFT JOIN daily_issues USING (issue_date, product, issue_type)
    GROUP BY ALL)
SELECT product, issue_type, month AS plan_month, day_total,
       base_rate * day_total AS expected_issues,
       expected_issues * coalesce(multiplier, 1) AS scenario_issues, actual_issues,
       actual_issues / nullif(expected_issues, 0) AS actual_ratio
FROM months LEFT JOIN {WINNING_RULES} USING (product, issue_type, month)"""

RULE_EFFECTS = """
SELECT rule_order, r.product, r.issue_type, rule_year, rule_month, multiplier,
       CASE WHEN NOT wins THEN 'overruled' WHEN count(d.product) = 0 THEN 'unmatched'
            ELSE 'applied' END AS outcome,
       count(d.product) AS row_count, coalesce(sum(issue_count), 0)::BIGINT AS issues,
       issues * multiplier - issues AS added_issues
FROM (SELECT *, rule_order = min(rule_order)
                    OVER (PARTITION BY product, issue_type, rule_year, rule_month) AS wins
      FROM spike_rules) r
LEFT JOIN daily_issues d
    ON IF(wins, r.product, NULL) = d.product AND r.issue_type = d.issue_type
    AND rule_year = year(issue_date) AND rule_month = month(issue_date)
GROUP BY rule_order, r.product, r.issue_type, rule_year, rule_month, multiplier, wins"""
