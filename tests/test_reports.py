"""Test report, alert and email content against a pure-Python reference model."""

from __future__ import annotations

from collections import Counter
from datetime import date

from spikewatch.functions.text import format_decimal
from spikewatch.plans import (
    monitoring_sql,
    reporting,
    reporting_sql,
    scoring_sql,
    warehouse_sql,
)
from tests import report_model as model
from tests.support import (
    AS_OF,
    index_by_key,
    records,
    run_reference_sql,
    read_table_rows,
)


def _rows_per_product(tables_dir: str, sql: str) -> Counter[str]:
    return Counter(row["product"] for row in run_reference_sql(tables_dir, sql))


def _saved_narratives(tables_dir: str) -> dict[str, str]:
    files = [
        row
        for row in read_table_rows(tables_dir, "report_files")
        if row["run_date"] == AS_OF
    ]
    return {
        row["product"]: model.extract_narrative(row["report_text"]) for row in files
    }


def _recovered_narratives(tables_dir: str, run_date: date) -> dict[str, str]:
    briefings = model.latest_briefings(tables_dir, run_date).items()
    return {
        product: model.extract_narrative(model.report_head(text, run_date))
        for product, text in briefings
    }


def test_format_decimal_avoids_scientific_notation(spark):
    expected = {
        12.0: "12.0",
        2.1: "2.1",
        7.22: "7.22",
        -0.05: "-0.05",
        123456780.0: "123456780.0",
    }
    values_df = spark.createDataFrame([(value,) for value in expected], "x DOUBLE")
    assert dict(values_df.select("x", format_decimal("x")).collect()) == expected


def test_briefing_context(spark, tables):
    summaries = index_by_key(
        run_reference_sql(tables, reporting_sql.SPIKE_SUMMARIES), "product"
    )
    normal_scores = run_reference_sql(
        tables, f"FROM ({monitoring_sql.TOP_NORMAL_SCORES}) ORDER BY normal_rank"
    )
    contexts = index_by_key(reporting.briefing_context(spark, tables), "product")
    assert contexts.keys() == summaries.keys()
    for product, context in contexts.items():
        assert context["normal_summary"] == "\n".join(
            f"- {product} / {'nan' if row['issue_type'] is None else row['issue_type']}:"
            f" {row['current_count']} issues in first 28 days (within normal range)"
            for row in normal_scores
            if row["product"] == product and row["normal_rank"] <= 5
        )
        expected_parts = [
            "Today is 2025-07-28. We are 28 days into the month.",
            "SPIKES DETECTED:",
            summaries[product]["spike_summary"],
            "FOR CONTEXT",
            context["normal_summary"],
            "five to seven sentences",
        ]
        model.assert_in_order(context["briefing_input"], expected_parts)


def test_briefing_report_files(spark, tables):
    spikes = model.spikes_by_product(tables)
    briefings = model.latest_briefings(tables, AS_OF)
    reports = index_by_key(reporting.briefing_report_files(spark, tables), "product")
    display_columns = (
        "issue_type window_days current_count hist_mean hist_std z_score pct_above_mean"
    )
    assert reports.keys() == spikes.keys()
    for product, report in reports.items():
        briefing = briefings.get(product, model.NO_NARRATIVE)
        assert report["report_head"] == model.report_head(briefing, AS_OF)
        assert report["spike_count"] == len(spikes[product])
        header, *lines = report["spike_table"].split("\n")
        assert (header == "No spikes detected.") == (not spikes[product])
        for line, spike in zip(lines, spikes[product], strict=True):
            model.assert_in_order(
                line, [*product.split(), *map(spike.get, display_columns.split())]
            )


def test_html_paragraphs(spark, tables):
    narratives = index_by_key(read_table_rows(tables, "narratives"), "narrative_id")
    rendered = index_by_key(reporting.html_paragraphs(spark, tables), "narrative_id")
    assert rendered.keys() == narratives.keys()
    for narrative_id, row in rendered.items():
        assert row["paragraphs"] == model.paragraphs(
            narratives[narrative_id]["narrative"]
        )
        assert model.ParsedHtml(row["html"]).elements == [
            ["p", text] for text in row["paragraphs"]
        ]
        assert bool(row["html"]) == bool(row["paragraphs"])


def test_html_spike_rows(spark, tables):
    expected = {
        (product, row_no): (cells, spikes[row_no - 1]["color"] if spikes else "#16a34a")
        for product, spikes in model.spikes_by_product(tables).items()
        for row_no, cells in enumerate(model.expected_table_cells(spikes), start=1)
    }
    rows = index_by_key(reporting.html_spike_rows(spark, tables), "product", "row_no")
    assert {key: (row["cells"], row["color"]) for key, row in rows.items()} == expected
    for row in rows.values():
        cells = [["td", cell] for cell in row["cells"]]
        assert model.ParsedHtml(row["row_html"]).elements == [["tr", ""], *cells]
        assert row["color"] in row["row_html"].rpartition("<td")[2]
        assert ('colspan="5"' in row["row_html"]) == (len(cells) == 1)


def test_chat_alert_job(spark, tables):
    spikes = model.spikes_by_product(tables)
    narratives = _saved_narratives(tables)
    alerts = index_by_key(reporting.chat_alert_job(spark, tables), "product")
    assert alerts.keys() == spikes.keys()
    for product, alert in alerts.items():
        model.assert_chat_alert(
            alert, spikes[product], narratives.get(product, model.NO_NARRATIVE)
        )


def test_email_report_job(spark, tables):
    spikes = model.spikes_by_product(tables)
    narratives = _saved_narratives(tables)
    headers = model.recipient_headers(tables)
    emails = index_by_key(reporting.email_report_job(spark, tables), "product")
    assert emails.keys() == spikes.keys()
    for product, email in emails.items():
        narrative = narratives.get(product, model.NO_NARRATIVE)
        model.assert_email(email, spikes[product], narrative, AS_OF)
        assert email["to_header"] == headers.get(product)


def test_report_folder_dispatch(spark, awkward_tables):
    files = index_by_key(
        read_table_rows(awkward_tables, "report_files"), "run_date", "product"
    )
    headers = model.recipient_headers(awkward_tables)
    queued = index_by_key(
        reporting.report_folder_dispatch(spark, awkward_tables), "run_date", "product"
    )
    for day in {day for day, _ in files}:
        scores_query = f"(FROM {scoring_sql.run_scores_sql('report_files')} WHERE run_date = '{day}')"
        ranked_query = monitoring_sql.ranked_spikes_sql(
            scoring_sql.rounded_scores_sql(scores_query)
        )
        reported_products = {
            product: [] for run_date, product in files if run_date == day
        }
        for product, spikes in (
            reported_products | model.spikes_by_product(awkward_tables, ranked_query)
        ).items():
            row = queued.pop((day, product))
            file = files.get((day, product))
            narrative = (
                model.extract_narrative(file["report_text"])
                if file
                else model.NO_NARRATIVE
            )
            assert row["file_path"] == (file and file["file_path"])
            assert row["to_header"] == headers.get(product)
            model.assert_chat_alert(row, spikes, narrative, day)
            model.assert_email(row, spikes, narrative, day)
    assert not queued


def test_weekly_alert_run(spark, awkward_tables):
    spikes = model.spikes_by_product(awkward_tables)
    narratives = _recovered_narratives(awkward_tables, AS_OF)
    expected_counts = {
        "score_rows": _rows_per_product(
            awkward_tables, monitoring_sql.MTD_SPIKE_MONITOR
        ),
        "monthly_rows": _rows_per_product(awkward_tables, warehouse_sql.MONTHLY_FACTS),
        "insight_rows": _rows_per_product(
            awkward_tables, warehouse_sql.WAREHOUSE_BUILD
        ),
    }
    alerts = index_by_key(reporting.weekly_alert_run(spark, awkward_tables), "product")
    assert alerts.keys() == spikes.keys()
    for product, alert in alerts.items():
        model.assert_chat_alert(
            alert, spikes[product], narratives.get(product, model.NO_NARRATIVE)
        )
        assert [alert[name] for name in expected_counts] == [
            counts[product] for counts in expected_counts.values()
        ]


def test_monthly_report_run(spark, awkward_tables):
    run_date = date(2025, 8, 1)
    window_query = f"(SELECT DATE '{run_date}' AS month, 1 AS window_days)"
    counts_query = scoring_sql.window_counts_sql(window_query, "daily_issues")
    scores_query = scoring_sql.rounded_scores_sql(scoring_sql.scores(counts_query))
    spikes = model.spikes_by_product(
        awkward_tables, monitoring_sql.ranked_spikes_sql(scores_query)
    )
    narratives = _recovered_narratives(awkward_tables, run_date)
    headers = model.recipient_headers(awkward_tables)
    score_rows = _rows_per_product(awkward_tables, scores_query)
    fact_rows = _rows_per_product(awkward_tables, warehouse_sql.MONTHLY_FACTS)
    emails = records(reporting.monthly_report_run(spark, awkward_tables))
    assert any(spikes.values())
    assert index_by_key(emails, "product").keys() == spikes.keys()
    for email in emails:
        product = email["product"]
        narrative = narratives.get(product, model.NO_NARRATIVE)
        model.assert_email(email, spikes[product], narrative, run_date)
        assert email["to_header"] == headers.get(product)
        assert email["score_rows"] == score_rows[product]
        assert email["insight_rows"] == fact_rows[product]
