"""Pure-Python reference for expected report content, built from the tables and the ranking SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import date
from html.parser import HTMLParser

from spikewatch.plans.monitoring_sql import RANKED_SPIKES
from spikewatch.plans.scoring_sql import DISTINCT_PRODUCTS
from tests.support import AS_OF, run_reference_sql, read_table_rows

NO_NARRATIVE = "No narrative found"
ALL_CLEAR = "✅ No spikes detected — all categories within normal range"


class ParsedHtml(HTMLParser):
    """HTML parser that collects each tag and the text directly inside it."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements: list[list[str]] = []
        self._is_open = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: object) -> None:
        self.elements.append([tag, ""])
        self._is_open = True

    def handle_endtag(self, tag: str) -> None:
        self._is_open = False

    def handle_data(self, data: str) -> None:
        if self._is_open:
            self.elements[-1][1] += data

    def texts(self, tag: str) -> list[str]:
        return [text for name, text in self.elements if name == tag]


def spikes_by_product(
    tables_dir: str, ranked_sql: str = RANKED_SPIKES
) -> dict[str, list[dict]]:
    spikes = {
        row["product"]: [] for row in run_reference_sql(tables_dir, DISTINCT_PRODUCTS)
    }
    for row in run_reference_sql(
        tables_dir, f"FROM ({ranked_sql}) ORDER BY product_rank"
    ):
        spikes[row["product"]].append(row)
    return spikes


def latest_briefings(tables_dir: str, run_date: date) -> dict[str, str]:
    rows = sorted(
        read_table_rows(tables_dir, "narratives"), key=lambda row: row["narrative_id"]
    )
    latest = {
        row["product"]: row["narrative"] for row in rows if row["run_date"] == run_date
    }
    return {product: text for product, text in latest.items() if text is not None}


def report_head(briefing: str, run_date: date) -> str:
    title = f"Compliance MTD Report — {run_date}"
    marker = "── Raw Spike Data ──"
    return "".join(line + "\n" for line in (title, "=" * 60, "", briefing, "", marker))


def extract_narrative(report: str) -> str:
    lines = re.split("\r\n|\r|\n", report)
    marker_indices = [
        n for n, line in enumerate(lines) if line.startswith("── Raw Spike Data")
    ]
    head = lines[: min(marker_indices, default=len(lines))]
    return "\n".join(
        line for line in head if not line.startswith(("Compliance MTD", "="))
    ).strip()


def paragraphs(narrative: str | None) -> list[str]:
    return list(filter(None, map(str.strip, (narrative or "").split("\n"))))


def expected_table_cells(spikes: list[dict]) -> list[list[str]]:
    templates = "{product}|{issue_type}|{current_count}|{hist_mean}|{severity} z={z_score}".split(
        "|"
    )
    return [
        [template.format(**spike) for template in templates] for spike in spikes
    ] or [[ALL_CLEAR]]


def recipient_headers(tables_dir: str) -> dict[str, str]:
    return {
        row["product"]: ", ".join(map(str.strip, row["recipients"].split(",")))
        for row in read_table_rows(tables_dir, "subscriptions")
        if row["recipients"]
    }


def assert_in_order(text: str, parts: Iterable[object]) -> None:
    position = 0
    for part in map(str, parts):
        match_index = text.find(part, position)
        assert match_index >= 0, f"{part!r} is missing from {text[position:]!r}"
        position = match_index + len(part)


def assert_chat_alert(
    row: dict, spikes: list[dict], narrative: str, run_date: date = AS_OF
) -> None:
    assert (row["spike_count"], row["narrative"]) == (len(spikes), narrative)
    blocks = json.loads(row["payload"])["blocks"]
    block_types = "header context divider section divider section divider context"
    assert [block["type"] for block in blocks] == block_types.split()
    assert f"{run_date:%B %d, %Y}" in blocks[0]["text"]["text"]
    assert f"Day {run_date.day}" in blocks[1]["elements"][0]["text"]
    display_fields = "emoji product issue_type current_count window_days hist_mean z_score pct_above_mean"
    heading = f"*{len(spikes)} spike(s) detected this month:*"
    assert blocks[3]["text"]["text"].startswith(
        heading if spikes else "✅ No spikes detected."
    )
    assert_in_order(
        blocks[3]["text"]["text"],
        (s[name] for s in spikes for name in display_fields.split()),
    )
    assert blocks[5]["text"]["text"] == f"*Analyst Briefing:*\n{narrative}"
    assert_in_order(blocks[7]["elements"][0]["text"], "🔴5🟠3🟡2")


def assert_email(row: dict, spikes: list[dict], narrative: str, run_date: date) -> None:
    month = f"{run_date:%B %Y}"
    count_label = f"{len(spikes)} spike(s) detected"
    assert (row["spike_count"], row["narrative"]) == (len(spikes), narrative)
    assert row["subject"] == f"Compliance Monthly Report — {month} | {count_label}"
    banner = ["#dc2626", count_label] if spikes else ["#16a34a", "All clear"]
    assert_in_order(row["html"], [month, *banner, "<table", "</table>", run_date])
    page = ParsedHtml(row["html"])
    assert page.texts("p") == paragraphs(narrative)
    assert page.texts("th") == [
        "Product",
        "Issue Type",
        "MTD Count",
        "Hist. Avg",
        "Severity",
    ]
    assert page.texts("td") == [
        cell for cells in expected_table_cells(spikes) for cell in cells
    ]
    assert not page.texts("b")
