"""DuckDB SQL for the results of :mod:`spikewatch.plans.reporting` with deterministic text."""

from spikewatch.plans.monitoring_sql import RANKED_SPIKES
from spikewatch.plans.scoring_sql import DISTINCT_PRODUCTS, run_scores_sql


def _strip_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


SPIKE_SUMMARIES = f"""
SELECT product,
       coalesce(
           string_agg(
               '- ' || product || ' / ' || issue_type || ': ' || current_count
               || ' issues in first ' || window_days || ' days vs. 18-month avg of ' || hist_mean
               || ' (z=' || z_score || ', ' || pct_above_mean || '% above mean)',
               chr(10) ORDER BY product_rank),
           'No statistically significant spikes detected this month.') AS spike_summary
FROM {DISTINCT_PRODUCTS} LEFT JOIN ({RANKED_SPIKES}) USING (product) GROUP BY product"""

BRIEFING_AUDIT = rf"""
SELECT narrative_id, product, run_date,
       len(regexp_extract_all(text || ' ', '[.!?][\t-\r\x{{85}}\p{{Z}}]')) AS sentence_count,
       coalesce(types, []) AS spiking_types,
       [name FOR name IN coalesce(types, [])
        IF NOT (contains(text, name) AND contains(text, product))] AS missed_types,
       sentence_count BETWEEN 5 AND 7 AND len(missed_types) = 0 AS passed
FROM (SELECT *, coalesce(narrative, '') AS text FROM narratives)
LEFT JOIN (
    SELECT run_date, product, list(DISTINCT issue_type ORDER BY issue_type) AS types
    FROM {run_scores_sql("narratives")} WHERE is_spike GROUP BY ALL
) USING (run_date, product)"""

EXTRACTED_NARRATIVES = rf"""
SELECT file_path, product, run_date,
       {_strip_sql("coalesce(array_to_string(briefing, chr(10)), '')")} AS narrative
FROM (
    SELECT *, regexp_split_to_array(report_text, '\r\n|\r|\n') AS lines,
           list_position([starts_with(line, '── Raw Spike Data') FOR line IN lines], true)
               AS marker,
           [line FOR line IN lines[1:coalesce(marker - 1, len(lines))]
            IF NOT starts_with(line, 'Compliance MTD') AND NOT starts_with(line, '=')] AS briefing
    FROM report_files)"""

_RERUN_REPORTS = f"""
SELECT NULL AS file_path, product, DATE '2025-07-28' AS run_date,
       concat_ws(chr(10), 'Compliance MTD Report — 2025-07-28', repeat('=', 60), '',
                 coalesce(narrative, 'No narrative found'), '', '── Raw Spike Data ──',
                 coalesce(spike_table, 'No spikes detected.')) AS report_text
FROM {DISTINCT_PRODUCTS} SEMI JOIN products USING (product)
LEFT JOIN (SELECT product, last(narrative ORDER BY narrative_id) AS narrative
           FROM narratives WHERE run_date = '2025-07-28' GROUP BY product) USING (product)
LEFT JOIN (
    SELECT product,
           'product | issue_type | window_days | current_count | hist_mean | hist_std | z_score'
           || ' | pct_above_mean' || chr(10) || string_agg(
               translate(concat_ws(' | ', product, issue_type, window_days, current_count,
                                   hist_mean, hist_std, z_score, pct_above_mean),
                         chr(13) || chr(10), '  '),
               chr(10) ORDER BY product_rank) AS spike_table
    FROM ({RANKED_SPIKES}) GROUP BY product) USING (product)"""

REPORT_ARCHIVE_RERUN = f"""
WITH filed AS (
    (SELECT file_path, product, run_date, report_text FROM report_files
     WHERE run_date != '2025-07-28'
     QUALIFY file_path = max(file_path) OVER (PARTITION BY run_date, product))
    UNION ALL {_RERUN_REPORTS})
SELECT run_date, product, report_text, narrative
FROM filed JOIN ({EXTRACTED_NARRATIVES.replace("report_files", "filed")})
    USING (run_date, product)"""

REPORT_ARCHIVE_AUDIT = """
SELECT run_date, product, strlen(report_text) AS size, sha256(report_text) AS sha256,
       'intact' AS status
FROM report_files QUALIFY file_path = max(file_path) OVER (PARTITION BY run_date, product)"""

REPORT_RECIPIENTS = f"""
SELECT product, coalesce(position, 0) AS list_position, {_strip_sql("piece")} AS address,
       CASE WHEN address IS NULL THEN 'no_recipients' WHEN address = '' THEN 'blank' ELSE 'ok' END
           AS status
FROM {DISTINCT_PRODUCTS}
LEFT JOIN (
    SELECT product, unnest(string_split(recipients, ',')) AS piece,
           generate_subscripts(string_split(recipients, ','), 1) AS position
    FROM subscriptions WHERE recipients != ''
) USING (product)"""
