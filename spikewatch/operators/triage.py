"""Ranking, severity classification and aggregation of published scores.

``by`` lists the grouping columns; each group is reported separately. Scores are pre-aggregated, so
even the highest-volume product has just one row per issue type and window to rank or collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.keys import all_not_null
from spikewatch.functions.severity import (
    ALERT_COLOR,
    ALL_CLEAR_COLOR,
    classify_severity,
)
from spikewatch.functions.text import render_template, format_decimal
from spikewatch.operators.ordering import number_rows
from spikewatch.settings import SERIES_KEYS

PER_PRODUCT = ("product",)
# The subject line of the email report.
SUBJECT_TEMPLATE = (
    "Compliance Monthly Report — {month} | {spike_count} spike(s) detected"
)

_TIE_BREAK_COLUMNS = (*SERIES_KEYS, "window_days")


def split_by_flag(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scores into spikes and scores within the normal range."""
    return scores.filter("is_spike"), scores.filter("NOT is_spike")


def with_severity(scores: DataFrame) -> DataFrame:
    """Add ``severity``, ``color`` and ``emoji``, which are null unless the row is a spike."""
    is_spike = F.col("is_spike")
    return scores.withColumns(
        {
            name: F.when(is_spike, value)
            for name, value in classify_severity("z_score").items()
        }
    )


def spike_order() -> list[Column]:
    """Return the sort order for spikes: z-score descending, with ties broken by series and window."""
    return [F.desc("z_score"), *map(F.asc_nulls_last, _TIE_BREAK_COLUMNS)]


def rank_spikes(scores: DataFrame) -> DataFrame:
    """Return the spikes with their severity, overall rank and rank within their product."""
    spikes, _ = split_by_flag(scores)
    product_window = Window.partitionBy("product").orderBy(*spike_order())
    with_product_rank = spikes.withColumn(
        "product_rank", F.row_number().over(product_window).cast("long")
    )
    with_overall_rank = number_rows(with_product_rank, spike_order(), "overall_rank")
    ranked = with_overall_rank.select(*scores.columns, "overall_rank", "product_rank")
    return with_severity(ranked).drop("is_spike")


def normal_order() -> list[Column]:
    """Return the sort order for unflagged scores: count descending, then series and window."""
    return [F.desc("current_count"), *map(F.asc_nulls_last, _TIE_BREAK_COLUMNS)]


def normal_rank(by: Sequence[str] = PER_PRODUCT) -> Column:
    """Rank unflagged scores within each group by descending count. Spikes rank last."""
    return F.row_number().over(
        Window.partitionBy(*by).orderBy("is_spike", *normal_order())
    )


def top_normal(
    scores: DataFrame, limit: int = 6, by: Sequence[str] = PER_PRODUCT
) -> DataFrame:
    """Return each group's top ``limit`` unflagged scores by count, with their ``normal_rank``."""
    _, unflagged = split_by_flag(drop_null_groups(scores, by))
    top_scores = unflagged.withColumn("normal_rank", normal_rank(by)).filter(
        f"normal_rank <= {limit}"
    )
    return top_scores.withColumn("normal_rank", F.expr("bigint(normal_rank)"))


def company_highlights(
    scores: DataFrame, spike_limit: int = 20, normal_limit: int = 5
) -> DataFrame:
    """Return the top spikes by z-score and the top unflagged scores by count, across all products.

    ``place`` is a row's rank in its list, and ``out_of`` is the list's row count before the limit.
    """

    def select_top_n(df: DataFrame, sort_order: list[Column], limit: int) -> DataFrame:
        rank = (
            F.row_number()
            .over(Window.partitionBy("is_spike").orderBy(*sort_order))
            .cast("long")
        )
        row_count = df.selectExpr("count(*)").scalar()
        return (
            df.orderBy(*sort_order)
            .limit(limit)
            .withColumns({"place": rank, "out_of": row_count})
        )

    flagged, unflagged = split_by_flag(scores)
    highlights = select_top_n(flagged, spike_order(), spike_limit).union(
        select_top_n(unflagged, normal_order(), normal_limit)
    )
    return with_severity(highlights)


def alert_status(scores: DataFrame, by: Sequence[str] = PER_PRODUCT) -> DataFrame:
    """Return the spike count, status banner and email subject per group and ``run_date``."""
    grouped = drop_null_groups(scores, by).groupBy("run_date", *by)
    spike_counts = grouped.agg(F.expr("count_if(is_spike) AS spike_count"))
    return spike_counts.withColumns(status_columns(F.col("run_date")))


def status_columns(run_date: Column) -> dict[str, Column]:
    """Build the ``status_text``, ``status_color`` and ``subject`` columns from ``spike_count``."""
    return {
        "status_text": F.expr(
            "IF(spike_count > 0, concat(spike_count, ' spike(s) detected'), 'All clear')"
        ),
        "status_color": F.expr(
            f"IF(spike_count > 0, '{ALERT_COLOR}', '{ALL_CLEAR_COLOR}')"
        ),
        "subject": render_template(
            SUBJECT_TEMPLATE, month=F.date_format(run_date, "MMMM yyyy")
        ),
    }


def drop_null_groups(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop scores with a null grouping key, since they have no report recipient."""
    return scores.filter(all_not_null(by))


def format_score_columns() -> dict[str, Column]:
    """Format the floating-point score columns for reports, as arguments to ``render_template``."""
    column_names = ("hist_mean", "hist_std", "z_score", "pct_above_mean")
    return {name: format_decimal(name) for name in column_names}


def prepare_digest_input(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reduce scores to the input that :func:`spike_digest` needs.

    Every spike is kept, and each group's unflagged scores collapse into one row of null details.
    They are merged before the shuffle, so the result is cheap to persist for several digests.
    """
    detail_columns = [name for name in scores.columns if name not in (*by, "is_spike")]
    masked = scores.withColumns(
        {name: F.when(F.col("is_spike"), F.col(name)) for name in detail_columns}
    )
    deduplicated = masked.groupBy(*scores.columns).agg(
        F.expr("greatest(count_if(is_spike), 1) AS kept")
    )
    return deduplicated.selectExpr("*", "explode(sequence(1, kept))").select(
        *scores.columns
    )


def spike_digest(
    scores: DataFrame, line: Column, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group with its ``spike_count`` and its ``spike_lines`` in rank order.

    All scores are grouped, so a group without spikes gets a row with an empty array. ``line`` is
    evaluated for spikes only. ``extra_aggs`` are additional aggregate expressions.
    """
    entry = F.struct(F.expr("-z_score"), *_TIE_BREAK_COLUMNS, line.alias("line"))
    sorted_entries = F.sort_array(F.collect_list(F.when(F.col("is_spike"), entry)))
    grouped = drop_null_groups(scores, by).groupBy(*by)
    return grouped.agg(
        F.expr("count_if(is_spike) AS spike_count"),
        sorted_entries["line"].alias("spike_lines"),
        *extra_aggs,
    )
