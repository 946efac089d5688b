"""DuckDB reference SQL for the queries in :mod:`spikewatch.plans.ingestion`."""

from spikewatch.plans.monitoring_sql import july_monitor_sql
from spikewatch.plans.scoring_sql import KEYS_NOT_NULL

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)

PARSED_LINES = rf"""(
    WITH split AS (
        SELECT *, regexp_full_match(csv_line, '{_CSV_RECORD_PATTERN}') AS well_formed,
               regexp_extract(csv_line, '^{_CSV_RECORD_PATTERN}$', ['a', 'b', 'c', 'd']) AS raw
        FROM issue_csv_lines WHERE csv_line NOT IN ('', 'date,product,issue_type,issue_count')),
    unquoted AS (
        SELECT *, [nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN [raw.a, raw.b, raw.c, raw.d]] AS field
        FROM split),
    typed AS (
        SELECT *,
               IF(regexp_full_match(field[1], '\d{{4}}-\d\d-\d\d') AND field[1] >= '0001',
                  try_cast(field[1] AS DATE), NULL) AS day,
               IF(regexp_full_match(field[4], '-?\d+(\.\d+)?'),
                  try_cast(round_even(try_cast(field[4] AS DOUBLE), 0) AS INT), NULL) AS amount,
               CASE WHEN NOT well_formed THEN 'bad_fields'
                    WHEN field[1] IS NOT NULL AND day IS NULL THEN 'bad_date'
                    WHEN field[4] IS NOT NULL AND amount IS NULL THEN 'bad_count'
                    ELSE 'ok' END AS status
        FROM unquoted)
    SELECT file_name, received_at, csv_line, status,
           IF(status = 'ok', day, NULL) AS issue_date,
           IF(status = 'ok', field[2], NULL) AS product,
           IF(status = 'ok', field[3], NULL) AS issue_type,
           IF(status = 'ok', amount, NULL) AS issue_count
    FROM typed)"""

DAILY_CSV_EXPORT = """
SELECT issue_date, nullif(product, '') AS product, nullif(issue_type, '') AS issue_type, issue_count
FROM daily_issues"""

DAILY_CSV_INGEST = f"SELECT * EXCLUDE (file_name, received_at) FROM {PARSED_LINES}"

CSV_FEED_MONITOR = july_monitor_sql(f"(FROM {PARSED_LINES} WHERE status = 'ok')")

_REQUIRED_NOT_NULL = (
    f"{KEYS_NOT_NULL} AND issue_date IS NOT NULL AND issue_count IS NOT NULL"
)

RESTATED_COUNTS_UPSERT = f"""
WITH loaded AS (
    SELECT issue_date, product, issue_type, sum(issue_count)::BIGINT AS previous_count
    FROM daily_issues WHERE {_REQUIRED_NOT_NULL} GROUP BY ALL),
restated AS (
    SELECT issue_date, product, issue_type, file_name, sum(issue_count)::BIGINT AS restated_count
    FROM {PARSED_LINES} WHERE {_REQUIRED_NOT_NULL}
    GROUP BY issue_date, product, issue_type, received_at, file_name
    QUALIFY row_number() OVER (
        PARTITION BY issue_date, product, issue_type ORDER BY received_at DESC, file_name DESC) = 1)
SELECT issue_date, product, issue_type, coalesce(restated_count, previous_count) AS issue_count,
       previous_count, file_name,
       CASE WHEN previous_count IS NULL THEN 'inserted'
            WHEN restated_count != previous_count THEN 'updated' ELSE 'kept' END AS outcome
FROM loaded FULL JOIN restated USING (issue_date, product, issue_type)"""
