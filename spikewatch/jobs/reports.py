"""Jobs that generate narratives and save the text reports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators import briefings
from spikewatch.operators.writers import (
    LanguageModel,
    generate_model_narratives,
    generate_template_narratives,
)
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources.folders import join_path
from spikewatch.sources.report_files import read_reports, write_reports
from spikewatch.sources.tables import create_empty_df, read_table_or_empty, write_table

logger = logging.getLogger(__name__)

_RESPONSE_LOG_SCHEMA = (
    "product STRING, prompt_hash STRING, narrative STRING, error STRING"
)


class UnansweredPromptsError(Exception):
    """Raised when the language model fails on at least one prompt."""


def reports_folder(output_dir: str, as_of: date) -> str:
    """Return the directory of a run date's reports under ``output_dir``."""
    return join_path(output_dir, "reports", as_of.isoformat())


def save_reports(
    scores: DataFrame, narratives: DataFrame, output_dir: str, as_of: date
) -> DataFrame:
    """Overwrite the run date's reports with one per product, containing its latest narrative and spikes."""
    latest = briefings.latest_narratives(narratives, as_of)
    reports_dir = reports_folder(output_dir, as_of)
    write_reports(briefings.report_documents(scores, latest, as_of), reports_dir)
    return read_reports(scores.sparkSession, reports_dir)


def write_narratives(
    scores: DataFrame,
    output_dir: str,
    as_of: date,
    model: LanguageModel | None = None,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``output_dir/narratives/<date>`` with one narrative per product.

    If there is no model or it returns no response, the narrative falls back to a template, so an
    outage never leaves a report without one. ``written_by`` is the model's name or ``template``.
    The number of unanswered prompts is logged as an error; with ``strict``,
    :class:`UnansweredPromptsError` is raised instead and the table is left unchanged. The result
    can be passed to :func:`save_reports`.
    """
    if model:
        contexts = briefings.briefing_context(scores, as_of, settings)
        log_path = join_path(output_dir, "model_answers", model.name, as_of.isoformat())
        responses = _fetch_model_responses(contexts, model, log_path)
        if failed_count := responses.filter("answer IS NULL").count():
            error_message = (
                f"the model left {failed_count} prompt(s) unanswered; see {log_path}"
            )
            if strict:
                raise UnansweredPromptsError(error_message)
            logger.error(error_message)
    else:
        responses = create_empty_df(
            scores.sparkSession, "product STRING, answer STRING, writer STRING"
        )
    candidates = generate_template_narratives(scores, as_of, settings).join(
        responses, "product", "left"
    )
    narratives = candidates.selectExpr(
        f"xxhash64(product, DATE '{as_of}') AS narrative_id",
        "product",
        f"DATE '{as_of}' AS run_date",
        "coalesce(answer, narrative) AS narrative",
        "IF(answer IS NULL, 'template', writer) AS written_by",
    )
    return write_table(
        narratives, join_path(output_dir, "narratives", as_of.isoformat())
    )


def _fetch_model_responses(
    contexts: DataFrame, model: LanguageModel, log_path: str
) -> DataFrame:
    """Return the model's ``answer`` for each product, or null if there is none.

    Responses are appended to ``log_path``, so a rerun only sends prompts that are still unanswered.
    """
    spark = contexts.sparkSession
    request_keys = ["product", "prompt_hash"]
    prompts = contexts.withColumn("prompt_hash", F.sha2("briefing_input", 256))

    def read_successful_responses() -> DataFrame:
        return read_table_or_empty(spark, log_path, _RESPONSE_LOG_SCHEMA).filter(
            "narrative IS NOT NULL"
        )

    pending_prompts = prompts.join(
        read_successful_responses(), request_keys, "left_anti"
    )
    generate_model_narratives(pending_prompts, model, request_keys).write.mode(
        "append"
    ).parquet(log_path)
    prompts_with_responses = prompts.join(
        read_successful_responses(), request_keys, "left"
    )
    responses = prompts_with_responses.groupBy("product").agg(
        F.expr("max(narrative) AS answer")
    )
    return responses.withColumn("writer", F.lit(model.name))
