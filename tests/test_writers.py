"""Test template-based and model-generated briefings, using stub language models."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import pytest

from spikewatch import mtd_analysis
from spikewatch.jobs.reports import (
    UnansweredPromptsError,
    save_reports,
    write_narratives,
)
from spikewatch.operators.writers import LanguageModel, generate_model_narratives
from spikewatch.plans import reporting
from spikewatch.sources.tables import read_daily
from tests.report_model import assert_in_order, spikes_by_product
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    index_by_key,
    make_daily_df,
    monthly_rows,
)


def _make_echo_model(call_log_dir: Path | None = None, refuses: str | None = None):
    """Return a client factory for a stub model that echoes its prompt.

    Each request creates a file in ``call_log_dir``, if given. Prompts containing ``refuses``
    raise ``TimeoutError``.
    """

    def complete(prompt: str) -> str:
        if call_log_dir:
            (call_log_dir / uuid.uuid4().hex).touch()
        if refuses and refuses in prompt:
            raise TimeoutError("no answer")
        return prompt

    return lambda: complete


connect_echo = _make_echo_model()


@pytest.mark.parametrize("writer", ["stand_in", "template"])
def test_narrative_covers_every_spike_in_five_to_seven_sentences(
    spark, tables, output, writer
):
    if writer == "template":
        briefings_df = write_narratives(
            mtd_analysis(read_daily(spark, tables), AS_OF), output, AS_OF
        )
    else:
        briefings_df = reporting.narrative_writer(spark, tables)
    spikes = spikes_by_product(tables)
    briefings = index_by_key(briefings_df, "product")
    reported_columns = [
        "issue_type",
        "current_count",
        "window_days",
        "hist_mean",
        "z_score",
    ]
    assert briefings.keys() == spikes.keys()
    for product, row in briefings.items():
        assert row["written_by"] == writer
        assert 5 <= len(re.findall(r"\.(?: |$)", row["narrative"])) <= 7
        expected_values = [
            spike[column] for spike in spikes[product] for column in reported_columns
        ]
        assert_in_order(row["narrative"], [product, *expected_values])


def test_configured_model_receives_context_for_each_product(
    spark, awkward_tables, configure
):
    configure(reporting.MODEL_SETTING, f"{__name__}:connect_echo")
    contexts = index_by_key(
        reporting.briefing_context(spark, awkward_tables), "product"
    )
    briefings = index_by_key(
        reporting.narrative_writer(spark, awkward_tables), "product"
    )
    assert {
        product: (row["narrative"], row["written_by"])
        for product, row in briefings.items()
    } == {
        product: (row["briefing_input"], "model") for product, row in contexts.items()
    }


def test_falls_back_to_template_and_retries_only_failed_requests(
    spark, tmp_path, output, caplog
):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()
    rows = [
        *monthly_rows("Atlas", [30, *BASELINE_COUNTS]),
        *monthly_rows("Borealis", [9, *BASELINE_COUNTS]),
    ]
    scores_df = mtd_analysis(make_daily_df(spark, rows), AS_OF)

    def run_writer(refuses):
        model = LanguageModel(
            _make_echo_model(call_log_dir, refuses), tasks=2, first_wait_seconds=0
        )
        return write_narratives(scores_df, output, AS_OF, model)

    first_run_df = run_writer(refuses="Borealis").select("product", "written_by")
    assert dict(first_run_df.collect()) == {"Atlas": "model", "Borealis": "template"}
    assert len(list(call_log_dir.iterdir())) == 1 + 3
    assert "left 1 prompt(s) unanswered" in caplog.text

    second_run_df = run_writer(refuses=None)
    assert {row.written_by for row in second_run_df.collect()} == {"model"}
    assert len(list(call_log_dir.iterdir())) == 1 + 3 + 1
    reports = save_reports(scores_df, second_run_df, output, AS_OF).collect()
    assert ["SPIKES DETECTED:" in report.report_head for report in reports] == [
        True,
        True,
    ]


def test_strict_mode_raises_on_model_outage_and_writes_no_briefings(spark, output):
    scores_df = mtd_analysis(
        make_daily_df(spark, monthly_rows("Atlas", [30, *BASELINE_COUNTS])), AS_OF
    )
    model = LanguageModel(_make_echo_model(refuses="Atlas"), attempts=1)
    with pytest.raises(UnansweredPromptsError, match="1 prompt"):
        write_narratives(scores_df, output, AS_OF, model, strict=True)
    assert not Path(output, "narratives").exists()


@pytest.mark.parametrize("tasks", [None, 2])
def test_model_calls_use_default_parallelism_unless_overridden(spark, tasks):
    contexts_df = spark.range(200).selectExpr(
        "string(id) AS product", "'Hello' AS briefing_input"
    )
    responses_df = generate_model_narratives(
        contexts_df, LanguageModel(connect_echo, tasks=tasks)
    )
    num_partitions = responses_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions == (tasks or spark.sparkContext.defaultParallelism)
