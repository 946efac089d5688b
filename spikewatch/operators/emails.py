"""HTML email reports and their recipients. All values are HTML-escaped before rendering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.months import as_date
from spikewatch.functions.severity import ALL_CLEAR_COLOR
from spikewatch.functions.text import (
    escape_html,
    render_template,
    format_decimal,
    strip,
)
from spikewatch.operators import triage
from spikewatch.operators.briefings import with_narratives
from spikewatch.operators.triage import PER_PRODUCT

# Column headings for the spike table, and the placeholder text shown when it is empty.
HEADINGS = ("Product", "Issue Type", "MTD Count", "Hist. Avg", "Severity")
ALL_CLEAR_CELL = "✅ No spikes detected — all categories within normal range"

_SPIKE_ROW_TEMPLATE = (
    "<tr><td>{product}</td><td>{issue_type}</td><td>{current_count}</td><td>{hist_mean}</td>"
    '<td style="background:{color};color:#fff">{badge}</td></tr>'
)
_ALL_CLEAR_ROW = f'<tr><td colspan="{len(HEADINGS)}" style="color:{ALL_CLEAR_COLOR}">{ALL_CLEAR_CELL}</td></tr>'
_PAGE_TEMPLATE = """\
<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"></head>
<body style="font-family:sans-serif;max-width:44em">
<h1>Compliance report for {month}</h1>
<div style="background:{status_color};color:#fff;padding:0.6em">{status_text}</div>
<h2>Briefing</h2>
{paragraphs}
<h2>Spikes</h2>
<table cellpadding="6">
<thead><tr>{headings}</tr></thead>
<tbody>{rows}</tbody>
</table>
<footer>Figures as of {as_of}</footer>
</body>
</html>
"""


def html_paragraphs(narratives: DataFrame) -> DataFrame:
    """Add each ``narrative``'s stripped, non-blank lines as ``paragraphs`` and as ``html``."""
    with_paragraphs = narratives.withColumn(
        "paragraphs", _split_paragraphs("narrative")
    )
    return with_paragraphs.withColumn("html", _paragraphs_to_html(F.col("paragraphs")))


def html_spike_rows(
    scores: DataFrame, group_keys: Sequence[str] = PER_PRODUCT
) -> DataFrame:
    """Return each group's ranked spike rows, or one all-clear row, as ``cells`` and ``row_html``."""
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("is_spike"), *triage.spike_order()
    )
    ranked = (
        triage.drop_null_groups(scores, group_keys)
        .withColumn("row_no", F.row_number().over(rank_window).cast("long"))
        .filter("is_spike OR row_no = 1")
    )
    is_spike = F.col("is_spike")
    cells = _spike_cells()
    cell_list = F.when(is_spike, F.array(*cells.values())).otherwise(
        F.lit([ALL_CLEAR_CELL])
    )
    return triage.with_severity(ranked).select(
        *group_keys,
        "row_no",
        cell_list.alias("cells"),
        F.coalesce("color", F.lit(ALL_CLEAR_COLOR)).alias("color"),
        F.when(is_spike, _spike_row(cells)).otherwise(_ALL_CLEAR_ROW).alias("row_html"),
    )


def html_reports(
    scores: DataFrame,
    narratives: DataFrame,
    as_of: date | Column,
    group_keys: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Render each group's email ``subject`` and ``html`` (month, banner, briefing, spikes, date).

    To render several runs at once, group by the run date and pass that column as ``as_of``.
    """
    run_date = as_date(as_of)
    digest = triage.spike_digest(
        triage.with_severity(scores), _spike_row(_spike_cells()), group_keys
    )
    rows_html = F.when(F.expr("spike_count > 0"), F.array_join("spike_lines", ""))
    page = render_template(
        _PAGE_TEMPLATE,
        month=F.date_format(run_date, "MMMM yyyy"),
        paragraphs=_paragraphs_to_html(_split_paragraphs("narrative")),
        headings=F.lit("".join(f"<th>{heading}</th>" for heading in HEADINGS)),
        rows=rows_html.otherwise(_ALL_CLEAR_ROW),
        as_of=run_date.cast("string"),
    )
    return (
        with_narratives(digest, narratives, group_keys)
        .withColumns(triage.status_columns(run_date))
        .select(*group_keys, "spike_count", "subject", "narrative", page.alias("html"))
    )


def add_recipient_headers(
    reports: DataFrame,
    subscriptions: DataFrame,
    group_keys: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Add each report's ``to_header`` and ``has_recipients`` (true if any address is non-blank)."""
    return _with_addresses(reports, subscriptions, group_keys).select(
        *reports.columns,
        F.expr("array_join(addresses, ', ') AS to_header"),
        F.expr("coalesce(array_max(addresses) != '', false) AS has_recipients"),
    )


def report_recipients(
    reports: DataFrame,
    subscriptions: DataFrame,
    group_keys: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """Return one row per report and ``address``, or a ``no_recipients`` row if a report has none."""
    status = """CASE WHEN address IS NULL THEN 'no_recipients'
                     WHEN address = '' THEN 'blank'
                     ELSE 'ok' END"""
    return (
        _with_addresses(reports, subscriptions, group_keys)
        .selectExpr("*", "posexplode_outer(addresses) AS (position, address)")
        .select(
            *reports.columns,
            F.expr("coalesce(position + 1L, 0L) AS list_position"),
            "address",
            F.expr(status).alias("status"),
        )
    )


def _with_addresses(
    reports: DataFrame, subscriptions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    raw_addresses = F.expr("split(nullif(recipients, ''), ',')")
    address_lists = subscriptions.select(
        *group_keys, F.transform(raw_addresses, strip).alias("addresses")
    )
    return reports.join(address_lists, list(group_keys), "left")


def _split_paragraphs(narrative: str) -> Column:
    lines = F.split(F.coalesce(narrative, F.lit("")), "\n")
    return F.array_remove(F.transform(lines, strip), "")


def _paragraphs_to_html(paragraphs: Column) -> Column:
    inner = F.replace(
        escape_html(F.array_join(paragraphs, "\n")), F.lit("\n"), F.lit("</p><p>")
    )
    return F.when(
        F.size(paragraphs) > 0, render_template("<p>{inner}</p>", inner=inner)
    ).otherwise("")


def _spike_cells() -> dict[str, Column]:
    return {
        "product": F.col("product"),
        "issue_type": F.col("issue_type"),
        "current_count": F.expr("string(current_count)"),
        "hist_mean": format_decimal("hist_mean"),
        "badge": render_template(
            "{severity} z={z_score}", z_score=format_decimal("z_score")
        ),
    }


def _spike_row(cells: dict[str, Column]) -> Column:
    return render_template(
        _SPIKE_ROW_TEMPLATE, **{name: escape_html(text) for name, text in cells.items()}
    )
