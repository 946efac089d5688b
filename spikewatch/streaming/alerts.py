"""Streaming job that alerts once, at the first load where a running count becomes a spike."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.months import in_months, month_index, trailing_months
from spikewatch.operators import scoring
from spikewatch.operators.daily import filter_mtd_window
from spikewatch.operators.joins import lookup_join
from spikewatch.operators.ordering import running_total
from spikewatch.settings import SERIES_KEYS, DEFAULT_SETTINGS, MonitorSettings
from spikewatch.sources import folders
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import overwrite_folder, read_table_or_empty
from spikewatch.streaming.runner import (
    get_batch_folder,
    load_id,
    run_stream,
    get_stream_folder,
)
from spikewatch.streaming.state import (
    get_latest_records,
    filter_by_series,
    create_series_table,
)

_COUNTER_KEYS = [*SERIES_KEYS, "window_days"]
_BASELINE_COLUMNS = ["hist_months", "hist_total", "hist_spread"]
_ALERT_COLUMNS = ["alerted_at", "running_count", "z_score"]
_KEY_SCHEMA = "product STRING, issue_type STRING, window_days BIGINT"
_RUNNING_COUNTS_SCHEMA = (
    f"{_KEY_SCHEMA}, count_so_far BIGINT, counted_until TIMESTAMP_NTZ"
)
_INCREMENTS_SCHEMA = (
    f"{_KEY_SCHEMA}, loaded_at TIMESTAMP_NTZ, added BIGINT, batch_id BIGINT"
)
_ALERTS_SCHEMA = f"{_KEY_SCHEMA}, alerted_at TIMESTAMP_NTZ, running_count BIGINT, z_score DOUBLE, batch_id BIGINT"


def raise_first_alerts(
    daily: DataFrame,
    history: DataFrame,
    output: str,
    month: date,
    settings: MonitorSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Append to ``first_alerts/<month>/alerts`` when a running count first becomes a spike.

    Baselines are computed from the batch table ``history`` on the first run and then stay fixed.
    Rows with the same ``loaded_at`` form one increment. Alerts match the result of applying all
    increments in ``loaded_at`` order, regardless of micro-batch boundaries. Each series and window
    alerts at most once; negative counts loaded later don't retract the alert.

    Rows may arrive out of order. If a counter receives an increment at or before its latest load
    time, it is recomputed from its stored increments. A correction is appended only if the alert
    changes, with a null ``alerted_at`` to retract it. Returns the alerts with corrections applied.
    """
    spark = daily.sparkSession
    folder = get_stream_folder(output, "first_alerts", f"{month:%Y-%m}")
    alerts_path = folders.join_path(folder, "alerts")
    increments_path = folders.join_path(folder, "steps")
    baselines_df = _get_or_create_baselines(
        history, folders.join_path(folder, "baselines"), month, settings
    )
    counts_table = create_series_table(
        spark,
        folders.join_path(folder, "running_counts"),
        _RUNNING_COUNTS_SCHEMA,
        _merge_running_counts,
    )

    def append_alerts(
        increments_df: DataFrame, totals_df: DataFrame, batch_id: int
    ) -> None:
        is_prior_batch = f"batch_id < {batch_id}"
        series_filter = filter_by_series(totals_df)
        active_alerts_df = _get_active_alerts(
            series_filter(
                read_table_or_empty(spark, alerts_path, _ALERTS_SCHEMA).filter(
                    is_prior_batch
                )
            )
        )
        enriched_df = totals_df.join(baselines_df, _COUNTER_KEYS).join(
            counts_table.read(series_filter), _COUNTER_KEYS, "left"
        )
        with cached(
            enriched_df.join(active_alerts_df, _COUNTER_KEYS, "left")
        ) as counters_df:
            is_late = F.expr("(first_step <= counted_until) IS TRUE")
            unalerted_df = counters_df.filter(~is_late & F.isnull("alerted_at")).fillna(
                {"count_so_far": 0}
            )
            new_alerts_df = _find_first_spikes(
                increments_df,
                _filter_spike_candidates(unalerted_df, settings),
                settings,
            )
            if not (late_df := counters_df.filter(is_late)).isEmpty():
                prior_increments_df = series_filter(
                    read_table_or_empty(
                        spark, increments_path, _INCREMENTS_SCHEMA
                    ).filter(is_prior_batch)
                ).drop("batch_id")
                new_alerts_df = new_alerts_df.unionByName(
                    _compute_corrections(
                        prior_increments_df.unionByName(increments_df),
                        late_df,
                        settings,
                    )
                )
            overwrite_folder(new_alerts_df, get_batch_folder(alerts_path, batch_id))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counts are committed last, so a retry either recomputes the same alerts or is a no-op.
        if counts_table.has_load(load_id(batch_id)):
            return
        increments_df = overwrite_folder(
            _steps(batch_df, settings), get_batch_folder(increments_path, batch_id)
        )
        with cached(_aggregate_increments(increments_df)) as totals_df:
            append_alerts(increments_df, totals_df, batch_id)
            update_exprs = ("added AS count_so_far", "last_step AS counted_until")
            counts_table.merge(
                load_id(batch_id), totals_df.selectExpr(*_COUNTER_KEYS, *update_exprs)
            )

    mtd_df = filter_mtd_window(
        scoring.drop_null_keys(daily, SERIES_KEYS), month, max(settings.windows)
    )
    run_stream(mtd_df, process_batch, folder, interval)
    return _get_active_alerts(read_table_or_empty(spark, alerts_path, _ALERTS_SCHEMA))


def _get_or_create_baselines(
    history: DataFrame, path: str, month: date, settings: MonitorSettings
) -> DataFrame:
    """Read or create the stored baselines. Those with zero variance can't spike and are excluded."""
    baseline_months = trailing_months(month, settings.history_months + 1)[:-1]
    filtered_df = scoring.drop_null_keys(history, SERIES_KEYS).filter(
        in_months("issue_date", baseline_months)
    )
    baselines_df = (
        scoring.score_month(filtered_df, month_index(month), settings.windows, settings)
        .filter("hist_spread > 0")
        .select(*_COUNTER_KEYS, *_BASELINE_COLUMNS)
    )
    if folders.is_complete(history.sparkSession, path):
        return history.sparkSession.read.schema(baselines_df.schema).parquet(path)
    return overwrite_folder(baselines_df, path)


def _steps(batch_df: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Compute the increment (``added``) per series, window and load time, where there are rows."""
    sum_exprs = [
        F.expr(
            f"sum(coalesce(issue_count, 0)) FILTER (WHERE day(issue_date) <= {days})"
        ).alias(scoring.sum_column(days))
        for days in settings.windows
    ]
    sums_df = scoring.unpivot_window_sums(
        batch_df.groupBy(*SERIES_KEYS, "loaded_at").agg(*sum_exprs), settings.windows
    )
    return sums_df.filter("count IS NOT NULL").withColumnRenamed("count", "added")


def _aggregate_increments(increments_df: DataFrame) -> DataFrame:
    return increments_df.groupBy(*_COUNTER_KEYS).agg(
        F.expr("sum(added) AS added"),
        F.expr("sum(greatest(added, 0)) AS rise"),
        F.expr("min(loaded_at) AS first_step"),
        F.expr("max(loaded_at) AS last_step"),
    )


def _filter_spike_candidates(
    counters_df: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Keep counters that would spike on positive increments alone; the rest need no running total."""
    upper_bound_df = counters_df.withColumn(
        "current_count", F.expr("count_so_far + rise")
    )
    return scoring.with_z_scores(upper_bound_df, settings.threshold).filter("is_spike")


def _find_first_spikes(
    increments_df: DataFrame, counters_df: DataFrame, settings: MonitorSettings
) -> DataFrame:
    initial_df = counters_df.select(*_COUNTER_KEYS, *_BASELINE_COLUMNS, "count_so_far")
    key_counts_df = increments_df.groupBy(*_COUNTER_KEYS).agg(
        F.expr("count(*) AS row_count")
    )
    joined_df = lookup_join(
        increments_df, initial_df, _COUNTER_KEYS, "inner", key_counts_df
    )
    running_df = running_total(joined_df, _COUNTER_KEYS, "loaded_at", "added", "since")
    current_df = running_df.withColumn("current_count", F.expr("count_so_far + since"))
    spikes_df = scoring.with_z_scores(current_df, settings.threshold).filter("is_spike")
    return spikes_df.groupBy(*_COUNTER_KEYS).agg(
        F.expr("min(loaded_at) AS alerted_at"),
        F.expr("min_by(current_count, loaded_at) AS running_count"),
        F.expr("min_by(z_score, loaded_at) AS z_score"),
    )


def _compute_corrections(
    increments_df: DataFrame, late_df: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Replay counters with late data from the start of the month and return the changed alerts."""
    replayed_df = _find_first_spikes(
        increments_df, late_df.withColumn("count_so_far", F.lit(0)), settings
    )
    previous_df = late_df.select(
        *_COUNTER_KEYS, F.struct(*_ALERT_COLUMNS).alias("before")
    )
    joined_df = previous_df.join(replayed_df, _COUNTER_KEYS, "left")
    return joined_df.filter(F.col("before") != F.struct(*_ALERT_COLUMNS)).drop("before")


def _get_active_alerts(alerts_df: DataFrame) -> DataFrame:
    return (
        get_latest_records(alerts_df, _COUNTER_KEYS)
        .filter("alerted_at IS NOT NULL")
        .drop("batch_id")
    )


def _merge_running_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_COUNTER_KEYS).agg(
        F.expr("sum(count_so_far) AS count_so_far"),
        F.expr("max(counted_until) AS counted_until"),
    )
