"""DuckDB SQL for the results of :mod:`spikewatch.plans.patterns` expressible in plain SQL."""

from spikewatch.plans.scoring_sql import PAST_YEAR_SCORES

CO_SPIKE_GROUPS = f"""
WITH RECURSIVE spikes AS (
    SELECT product_line, {{'product': product, 'issue_type': issue_type}} AS series, month
    FROM {PAST_YEAR_SCORES} JOIN products USING (product) WHERE is_spike),
links AS (
    SELECT product_line, a.series, b.series AS other
    FROM spikes a JOIN spikes b USING (product_line, month)
    WHERE a.series != b.series GROUP BY ALL HAVING count(*) >= 2),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.product_line, r.series, l.other FROM reachable r JOIN links l ON r.other = l.series)
SELECT series.product, series.issue_type, product_line, min(other).product AS group_product,
       min(other).issue_type AS group_issue_type, count(*) AS group_size
FROM reachable GROUP BY series, product_line"""
