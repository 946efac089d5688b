"""Render chat alerts as JSON payloads of layout blocks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import as_date
from spikewatch.functions.severity import SEVERITY_TIERS
from spikewatch.functions.text import render_template
from spikewatch.operators.briefings import with_narratives
from spikewatch.operators.triage import (
    PER_PRODUCT,
    format_score_columns,
    spike_digest,
    with_severity,
)

# Alert text and templates, in display order.
_TITLE_TEMPLATE = "Month-to-date spike alert for {day}"
_DAY_TEMPLATE = "Day {day} of the month"
_SPIKE_LIST_TEMPLATE = "*{spike_count} spike(s) detected this month:*\n{lines}"
_SPIKE_LINE_TEMPLATE = (
    "{emoji} *{product} / {issue_type}*: {current_count} issues in the first {window_days} days,"
    " against a usual {hist_mean} (z={z_score}, up {pct_above_mean}%)"
)
_ALL_CLEAR = "✅ No spikes detected. Every series is in its usual range."
_BRIEFING_TEMPLATE = "*Analyst Briefing:*\n{narrative}"
_LEGEND = " · ".join(f"{tier.emoji} z ≥ {tier.from_z}" for tier in SEVERITY_TIERS)


def alert_payloads(
    scores: DataFrame,
    narratives: DataFrame,
    as_of: date | Column,
    by: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Build each group's ``payload``: title, day, spike list, briefing and severity legend.

    To build alerts for several runs at once, include the run date column in ``by`` and pass it as
    ``as_of``.
    """
    digest = spike_digest(
        with_severity(scores),
        render_template(_SPIKE_LINE_TEMPLATE, **format_score_columns()),
        by,
    )
    spike_list = render_template(
        _SPIKE_LIST_TEMPLATE, lines=F.array_join("spike_lines", "\n")
    )
    title = render_template(
        _TITLE_TEMPLATE, day=F.date_format(as_date(as_of), "MMMM dd, yyyy")
    )
    divider = _block("divider")
    blocks = F.concat_ws(
        ",",
        _block("header", text=_text("plain_text", title)),
        _context(render_template(_DAY_TEMPLATE, day=F.dayofmonth(as_date(as_of)))),
        divider,
        _section(F.when(F.expr("spike_count > 0"), spike_list).otherwise(_ALL_CLEAR)),
        divider,
        _section(render_template(_BRIEFING_TEMPLATE)),
        divider,
        _context(F.lit(_LEGEND)),
    )
    payload = F.concat(F.lit('{"blocks":['), blocks, F.lit("]}"))
    return with_narratives(digest, narratives, by).select(
        *by, "spike_count", "narrative", payload.alias("payload")
    )


def _block(block_type: str, **fields: Column) -> Column:
    field_cols = (value.alias(name) for name, value in fields.items())
    return F.to_json(F.struct(F.lit(block_type).alias("type"), *field_cols))


def _text(text_type: str, text: Column) -> Column:
    return F.struct(F.lit(text_type).alias("type"), text.alias("text"))


def _section(text: Column) -> Column:
    return _block("section", text=_text("mrkdwn", text))


def _context(text: Column) -> Column:
    return _block("context", elements=F.array(_text("mrkdwn", text)))
