"""Plain-text reporting: build briefing prompts, render reports and parse saved reports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.text import WHITE_SPACE, render_template, strip
from spikewatch.operators.triage import (
    PER_PRODUCT,
    format_score_columns,
    normal_rank,
    spike_digest,
)
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings

MAX_NORMAL_LINES = 5
# Minimum and maximum number of sentences requested for a briefing.
SENTENCE_COUNT_RANGE = (5, 7)

# Consumers of the summaries and saved reports depend on this exact wording.
SPIKE_LINE = (
    "- {product} / {issue_type}: {current_count} issues in first {window_days} days"
    " vs. {history_months}-month avg of {hist_mean} (z={z_score}, {pct_above_mean}% above mean)"
)
NORMAL_LINE = (
    "- {product} / {issue_type}: {current_count} issues in first {widest} days"
    " (within normal range)"
)
NO_SPIKES_SUMMARY = "No statistically significant spikes detected this month."
NO_SPIKES_TABLE = "No spikes detected."
NO_NARRATIVE = "No narrative found"
TITLE = "Compliance MTD Report — {run_date}"
HORIZONTAL_RULE = "=" * 60
SPIKE_DATA_MARKER = "── Raw Spike Data ──"

# Prefixes that identify the title and marker lines when parsing a saved report.
TITLE_PREFIX = "Compliance MTD"
SPIKE_DATA_MARKER_PREFIX = "── Raw Spike Data"

BRIEFING_PROMPT_TEMPLATE = """\
Today is {as_of}. We are {day} days into the month.

SPIKES DETECTED:
{spike_summary}

FOR CONTEXT, the busiest categories that behave as usual:
{normal_summary}

Brief the people accountable for these figures in five to seven sentences. Give the overall \
picture first, then each spike with its numbers, then what is normal, and end with a recommended \
action. Keep a calm tone, and use no figure that isn't listed above."""

_TABLE_COLUMNS = (
    *SERIES_KEYS,
    "window_days",
    "current_count",
    "hist_mean",
    "hist_std",
    "z_score",
    "pct_above_mean",
)


def spike_summaries(
    scores: DataFrame,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Return each group's ``spike_summary``: one line per spike by rank, or a no-spikes message."""
    return spike_digest(scores, _spike_line(settings), by).select(*by, _spike_summary())


def briefing_context(
    scores: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Return each group's ``normal_summary`` and its full prompt, ``briefing_input``."""
    normal_line = render_template(
        NORMAL_LINE,
        issue_type=F.expr("coalesce(issue_type, 'nan')"),
        widest=F.lit(settings.widest_window(as_of)),
    )
    is_top_normal = F.expr(f"NOT is_spike AND place <= {MAX_NORMAL_LINES}")
    normal_lines = F.collect_list(
        F.when(is_top_normal, F.struct("place", normal_line.alias("line")))
    )
    normal_summary = F.array_join(F.sort_array(normal_lines)["line"], "\n").alias(
        "normal_summary"
    )

    ranked = scores.withColumn("place", normal_rank(by))
    digest = spike_digest(ranked, _spike_line(settings), by, normal_summary)
    prompt = render_template(
        BRIEFING_PROMPT_TEMPLATE,
        as_of=F.lit(as_of.isoformat()),
        day=F.lit(as_of.day),
        spike_summary=_spike_summary(),
    )
    return digest.select(*by, "normal_summary", prompt.alias("briefing_input"))


def latest_narratives(
    narratives: DataFrame,
    as_of: date,
    version: str = "narrative_id",
    by: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Return each group's ``narrative`` with the highest ``version`` for run date ``as_of``."""
    grouped = narratives.filter(f"run_date = DATE '{as_of}'").groupBy(*by)
    return grouped.agg(F.max_by("narrative", version).alias("narrative"))


def with_narratives(
    groups: DataFrame, narratives: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join each group's single ``narrative``, using a placeholder if it is missing."""
    joined = groups.join(narratives.select(*by, "narrative"), list(by), "left")
    return joined.fillna({"narrative": NO_NARRATIVE})


def report_documents(
    scores: DataFrame,
    narratives: DataFrame,
    as_of: date,
    by: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Render each group's text report as a ``report_head`` with the briefing and a ``spike_table``."""
    single_line_keys = {key: F.translate(key, "\r\n", "  ") for key in SERIES_KEYS}
    cells = {**single_line_keys, **format_score_columns()}
    row = F.concat_ws(" | ", *(cells.get(column, column) for column in _TABLE_COLUMNS))
    table = F.concat_ws("\n", F.lit(" | ".join(_TABLE_COLUMNS)), "spike_lines")
    header_template = "\n".join(
        [TITLE, HORIZONTAL_RULE, "", "{narrative}", "", SPIKE_DATA_MARKER, ""]
    )
    digest = spike_digest(scores, row, by).withColumn(
        "run_date", F.expr(f"DATE '{as_of}'")
    )
    return with_narratives(digest, narratives, by).select(
        *by,
        "run_date",
        "spike_count",
        render_template(header_template).alias("report_head"),
        F.when(F.expr("spike_count > 0"), table)
        .otherwise(NO_SPIKES_TABLE)
        .alias("spike_table"),
    )


def extract_narratives(reports: DataFrame) -> DataFrame:
    """Replace the ``report_text`` column with the ``narrative`` parsed from it."""
    return reports.withColumn("narrative", parse_narrative("report_text")).drop(
        "report_text"
    )


def parse_narrative(report_col: str) -> Column:
    """Return the text before the marker line, minus lines starting with ``TITLE_PREFIX`` or ``=``."""
    normalized_text = F.concat(F.lit("\n"), F.regexp_replace(report_col, "\r\n?", "\n"))
    before_marker = F.substring_index(
        normalized_text, f"\n{SPIKE_DATA_MARKER_PREFIX}", 1
    )
    return strip(
        F.regexp_replace(before_marker, f"\n(?:{re.escape(TITLE_PREFIX)}|=)[^\n]*", "")
    )


def audit_briefings(narratives: DataFrame, scores: DataFrame) -> DataFrame:
    """Validate each briefing's length and its coverage of the spikes for its product and run date.

    A sentence ends at a period, question mark or exclamation mark followed by whitespace or the
    end of the text. A spiking issue type is reported as missed unless the text contains exact
    matches for both it and the product. A null briefing is treated as empty.
    """
    join_keys = ["run_date", "product"]
    spikes = (
        scores.filter("is_spike")
        .groupBy(*join_keys)
        .agg(F.expr("collect_set(issue_type) AS types"))
    )
    sentence_count = F.regexp_count("narrative", F.lit(f"[.!?](?![^{WHITE_SPACE}])"))
    is_missed_sql = "NOT (contains(narrative, product) AND contains(narrative, name))"
    has_valid_length = F.col("sentence_count").between(*SENTENCE_COUNT_RANGE)
    return (
        narratives.fillna({"narrative": ""})
        .join(spikes, join_keys, "left")
        .withColumn("spiking_types", F.expr("sort_array(coalesce(types, array()))"))
        .select(
            "narrative_id",
            "product",
            "run_date",
            sentence_count.cast("long").alias("sentence_count"),
            "spiking_types",
            F.expr(f"filter(spiking_types, name -> {is_missed_sql}) AS missed_types"),
        )
        .withColumn("passed", has_valid_length & (F.size("missed_types") == 0))
    )


def _spike_line(settings: MonitorSettings) -> Column:
    return render_template(
        SPIKE_LINE,
        history_months=F.lit(settings.history_months),
        **format_score_columns(),
    )


def _spike_summary() -> Column:
    lines = F.when(F.expr("spike_count > 0"), F.array_join("spike_lines", "\n"))
    return lines.otherwise(NO_SPIKES_SUMMARY).alias("spike_summary")
