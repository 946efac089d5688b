"""DuckDB SQL for the results of :mod:`spikewatch.plans.quality`."""

DATASET_PROFILE = """
SELECT count(*) AS row_count, min(issue_date) AS first_date, max(issue_date) AS last_date,
       count(DISTINCT product) AS product_count, count(DISTINCT issue_type) AS issue_type_count,
       count(DISTINCT (product, issue_type)) AS series_count
FROM daily_issues"""

SERIES_INVENTORY = """
SELECT product, issue_type, count(*) AS row_count,
       min(issue_date) AS first_date, max(issue_date) AS last_date
FROM daily_issues GROUP BY ALL"""

PREVIEW_ROWS = """
SELECT row_number() OVER (ORDER BY issue_date NULLS LAST, product NULLS LAST, issue_type NULLS LAST,
                                   issue_count NULLS LAST) AS row_no,
       issue_date, product, issue_type, issue_count
FROM daily_issues QUALIFY row_no <= 12"""

NOT_NULL_FAILURES = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM daily_issues WHERE {column} IS NULL"
    for column in ("issue_date", "product", "issue_type", "issue_count")
)

ACCEPTED_VALUE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS bad_value, count(*) AS n_records
        FROM daily_issues ANTI JOIN {lookup_table} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column, lookup_table in (("product", "products"), ("issue_type", "issue_types"))
)


def _normalize_name_sql(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"nfc_normalize(lower(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')))"


MISSPELT_NAMES = f"""
SELECT sent.column_name, bad_value AS sent_name,
       IF(count(name) = 1, min(name), NULL) AS listed_name, count(name) AS candidates, n_records
FROM ({ACCEPTED_VALUE_FAILURES}) sent
LEFT JOIN (SELECT 'product' AS column_name, product AS name FROM products
           UNION ALL SELECT 'issue_type', issue_type FROM issue_types) listed
    ON sent.column_name = listed.column_name AND {_normalize_name_sql("bad_value")} = {_normalize_name_sql("name")}
GROUP BY sent.column_name, bad_value, n_records"""

MISSPELT_NAME_REPAIR = f"""
WITH repairs AS ({MISSPELT_NAMES})
SELECT issue_date, coalesce(p.listed_name, d.product) AS product,
       coalesce(t.listed_name, d.issue_type) AS issue_type, issue_count, loaded_at,
       d.product AS sent_product, d.issue_type AS sent_issue_type,
       CASE WHEN d.product IS NULL OR d.issue_type IS NULL OR p.candidates != 1 OR t.candidates != 1
                THEN 'unresolved'
            WHEN p.candidates = 1 OR t.candidates = 1 THEN 'mended' ELSE 'ok' END AS status
FROM daily_issues d
LEFT JOIN (FROM repairs WHERE column_name = 'product') p ON p.sent_name = d.product
LEFT JOIN (FROM repairs WHERE column_name = 'issue_type') t ON t.sent_name = d.issue_type"""

GRAIN_VIOLATIONS = """
SELECT issue_date, product, issue_type, count(*) AS row_count,
       count(*) FILTER (copy = 1) AS distinct_rows,
       coalesce(sum(issue_count), 0)::BIGINT AS total_issues,
       coalesce(sum(issue_count) FILTER (copy > 1), 0)::BIGINT AS repeated_issues
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY issue_date, product, issue_type, issue_count, loaded_at) AS copy
    FROM daily_issues)
GROUP BY ALL HAVING count(*) > 1"""

FEED_GAPS = """
WITH present AS (
    SELECT DISTINCT product, issue_date AS day FROM daily_issues
    WHERE product IS NOT NULL AND issue_date BETWEEN '2024-01-01' AND '2025-07-28'),
missing AS (
    SELECT product,
           unnest(generate_series(min(day), DATE '2025-07-28', INTERVAL 1 DAY))::DATE AS day
    FROM present GROUP BY product
    EXCEPT FROM present)
SELECT product, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days,
       max(day) = '2025-07-28' AS still_open
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY product ORDER BY day))::INT AS gap
    FROM missing)
GROUP BY product, gap HAVING count(*) >= 7"""
