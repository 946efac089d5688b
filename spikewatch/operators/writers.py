"""Writing each group's stakeholder briefing, with a language model or from a template."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.text import render_template
from spikewatch.operators.triage import PER_PRODUCT, format_score_columns, spike_digest
from spikewatch.session import add_package_to_worker_path
from spikewatch.settings import DEFAULT_SETTINGS, MonitorSettings

_SPIKE_PHRASE = (
    "{issue_type} with {current_count} issues in {window_days} days against a usual {hist_mean}"
    " (z={z_score})"
)
_OPENING_TEMPLATE = (
    "{subject} logged {mtd_issues} issues in the first {widest} days of {month}, against a usual"
    " {usual_issues}. Each category was compared with the same days of the {history} months before."
)
_SPIKES_TEMPLATE = (
    " That raised {spike_count} spike(s) among {score_count} comparisons. The strongest is"
    " {strongest}.{others} {normal} Please name an owner for the strongest spike and review it"
    " before the next run."
)
_NO_SPIKES_TEMPLATE = (
    " None of the {score_count} comparisons shows a spike. {normal} No action is needed beyond the"
    " next scheduled run."
)
_NORMAL_RANGE_TEMPLATE = (
    "The busiest category within its normal range is {name}, with {issues} issues."
)
_PROMPT_PATTERN = re.compile(
    r"Today is (\S+)\. .*?SPIKES DETECTED:\n(.*)\n\nFOR CONTEXT[^\n]*\n(.*)\n\n",
    re.DOTALL,
)


@dataclass(frozen=True)
class LanguageModel:
    """How to reach a text-generation model, and how hard to press it.

    Attributes:
        connect: Called once in each task; returns a thread-safe function from prompt to text.
        name: What ``written_by`` says of its briefings.
        tasks: How many tasks call the model; by default one per core of the cluster.
        requests_per_task: How many requests each task keeps in flight.
        attempts: Tries per prompt.
        first_wait_seconds: The pause before the second try. It doubles after that.
    """

    connect: Callable[[], Callable[[str], str]]
    name: str = "model"
    tasks: int | None = None
    requests_per_task: int = 4
    attempts: int = 3
    first_wait_seconds: float = 1.0


def restate(prompt: str) -> str:
    """Put the lists of a ``briefing_input`` into five or six sentences. No model is involved."""
    today, *lists = _PROMPT_PATTERN.match(prompt).groups()
    spikes, normal = (f"\n{lines}".split("\n- ")[1:] for lines in lists)
    spikes = [line.replace(" days vs. ", " days against the ") for line in spikes]
    sentences = [
        f"As of {today}, the monitor has found {len(spikes)} spike(s) this month",
        "Each category was compared with the same days of earlier months",
        (
            f"The strongest is {spikes[0]}"
            if spikes
            else "Nothing stands out from its baseline"
        ),
        *([f"Also flagged: {'; '.join(spikes[1:])}"] if spikes[1:] else []),
        (
            f"The busiest unflagged category is {normal[0]}"
            if normal
            else "No category is unflagged"
        ),
        (
            "Please name an owner for the strongest spike"
            if spikes
            else "No action is needed"
        ),
    ]
    return " ".join(f"{sentence}." for sentence in sentences)


# Stands in for a language model in dry runs and where none can be reached.
STUB_MODEL = LanguageModel(
    lambda: restate, name="stand_in", requests_per_task=1, attempts=1
)


def generate_model_narratives(
    contexts: DataFrame, model: LanguageModel, by: Sequence[str] = PER_PRODUCT
) -> DataFrame:
    """Send each ``briefing_input`` to the model, giving a ``narrative`` or else an ``error``.

    A prompt that keeps failing doesn't fail its task, which would repeat the task's other requests.
    Every action on the result calls the model again, so store it before using it.
    """
    keys = list(by)
    connect = model.connect
    in_flight = model.requests_per_task
    waits = [
        0.0,
        *(model.first_wait_seconds * 2**retry for retry in range(model.attempts - 1)),
    ]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete = connect()

        def ask(prompt: str) -> tuple[str | None, str | None]:
            problem = None
            for wait in waits:
                time.sleep(wait)
                try:
                    if text := complete(prompt).strip():
                        return text, None
                    problem = "the model returned no text"
                except Exception as error:
                    problem = f"{type(error).__name__}: {error}"
            return None, problem

        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                answers = pool.map(ask, batch["briefing_input"])
                yield batch[keys].join(
                    pd.DataFrame(answers, columns=["narrative", "error"])
                )

    schema = (
        contexts.select(*keys).schema.add("narrative", "string").add("error", "string")
    )
    add_package_to_worker_path(contexts.sparkSession)
    tasks = model.tasks or contexts.sparkSession.sparkContext.defaultParallelism
    prompts = contexts.select(*keys, "briefing_input").repartition(tasks, *keys)
    return prompts.mapInPandas(write, schema)


def generate_template_narratives(
    scores: DataFrame,
    as_of: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = PER_PRODUCT,
) -> DataFrame:
    """A ``narrative`` of five to seven sentences for each group, put together from its figures."""
    widest = settings.widest_window(as_of)
    digest = spike_digest(
        scores,
        render_template(_SPIKE_PHRASE, **format_score_columns()),
        by,
        F.expr("count(*) AS score_count"),
        F.expr(f"sum(IF(window_days = {widest}, current_count, 0)) AS mtd_issues"),
        F.expr(
            f"round(sum(IF(window_days = {widest}, CAST(hist_mean AS DECIMAL(22, 2)), 0)))"
        ).alias("usual_issues"),
        F.expr("""min(struct(-current_count AS fewest, issue_type))
               FILTER (WHERE NOT is_spike AND issue_type IS NOT NULL) AS busiest"""),
    )
    busiest = render_template(
        _NORMAL_RANGE_TEMPLATE,
        name=F.expr("busiest.issue_type"),
        issues=F.expr("-busiest.fewest"),
    )
    normal = F.coalesce(busiest, F.lit("No named category is within its normal range."))
    others = """IF(spike_count > 1,
        concat(' Also flagged: ', array_join(slice(spike_lines, 2, spike_count), '; '), '.'), '')"""
    opening = render_template(
        _OPENING_TEMPLATE,
        subject=F.concat_ws(" / ", *by),
        widest=F.lit(widest),
        month=F.expr(f"date_format(DATE '{as_of}', 'MMMM yyyy')"),
        history=F.lit(settings.history_months),
    )
    findings = F.when(
        F.expr("spike_count > 0"),
        render_template(
            _SPIKES_TEMPLATE,
            strongest=F.get("spike_lines", 0),
            others=F.expr(others),
            normal=normal,
        ),
    ).otherwise(render_template(_NO_SPIKES_TEMPLATE, normal=normal))
    return digest.select(*by, F.concat(opening, findings).alias("narrative"))
