"""Unoptimised DuckDB SQL reference implementations for :mod:`spikewatch.llm.queries`."""

import string


def _words(table: str, key: str, pattern: str, lower: bool) -> str:
    text_expr = "coalesce(text, '')"
    if lower:
        text_expr = f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"(SELECT {key}, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table})"


def _word_windows_sql(key: str, source: str, width: str) -> str:
    """Build a subquery of ``width``-word n-grams (``passage``) and start positions (``first``)."""
    return f"""(
    SELECT {key}, width, unnest(passages) AS passage, generate_subscripts(passages, 1) AS first
    FROM (
        SELECT {key}, {width} AS width,
               [array_to_string(words[n + 1:n + {width}], ' ')
                FOR n IN range(len(words) - {width} + 1)] AS passages
        FROM {source} WHERE len(words) > 0))"""


_SPACED = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS {_words("documents", "doc_id", _SPACED, True)},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, passage
    FROM {_word_windows_sql("doc_id", "texts", "least(len(words), 5)")}),
sizes AS (
    SELECT doc_id, count(passage) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (passage) WHERE one != other GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = sizes.doc_id) AS n_links
FROM sizes"""

REPEATED_PASSAGES = f"""
WITH texts AS {_words("documents", "doc_id", _SPACED, False)},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + width)) AS place, true AS is_removed
    FROM (FROM {_word_windows_sql("doc_id", "texts", "35")}
          QUALIFY count(*) OVER (PARTITION BY passage) > 1))
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM documents)
LEFT JOIN (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    USING (doc_id)
LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents WHERE text != ''),
removed AS (
    SELECT doc_id, place, true AS is_removed
    FROM (SELECT *, regexp_replace(line, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS content FROM lines)
    WHERE content != '' QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1)
SELECT doc_id, count(line) AS n_lines, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM documents)
LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""

_ITEMS = _words("benchmark", "item_id", _ALPHANUMERIC, True)

BENCHMARK_OVERLAP = f"""
WITH texts AS {_words("documents", "doc_id", _ALPHANUMERIC, True)},
wanted AS {_word_windows_sql("item_id", _ITEMS, "least(len(words), 13)")},
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(t.first, t.first + t.width)) AS place
    FROM {_word_windows_sql("doc_id", "texts, (SELECT DISTINCT width AS size FROM wanted)", "size")} t
    JOIN wanted USING (passage))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content
      FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
WINDOW copies AS (PARTITION BY content)"""
