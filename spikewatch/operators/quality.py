"""Data-quality checks on the daily counts and the warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from spikewatch.functions.keys import all_not_null
from spikewatch.operators.bloom import BloomFilter
from spikewatch.operators.joins import lookup_join
from spikewatch.operators.periods import filter_period
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources.scratch import scratch_tables
from spikewatch.sources.tables import create_literal_df

_CHECK_RESULT_SCHEMA = (
    "model STRING, column_name STRING, check_name STRING, failures BIGINT"
)


@dataclass(frozen=True)
class TableChecks:
    """Column-level checks for one table.

    Attributes:
        not_null: Columns that must not contain nulls.
        accepted_values: Maps each column to a lookup table of its distinct allowed values, stored
            under the same column name.
        known_nulls: Null counts already collected by a :class:`NullCounter`. These columns aren't
            rescanned for nulls.
    """

    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, DataFrame] = field(default_factory=dict)
    known_nulls: Mapping[str, int] = field(default_factory=dict)

    def listed(self) -> list[tuple[str, str]]:
        """Return a ``(column, check name)`` pair for each check."""
        columns_by_check = {
            "not_null": self.not_null,
            "accepted_values": self.accepted_values,
        }
        return [
            (column, check)
            for check, columns in columns_by_check.items()
            for column in columns
        ]


class NullCounter:
    """Counts rows and nulls while a DataFrame is being written, avoiding a second scan.

    Observe a DataFrame after its last shuffle. Spark counts each task of a job's final stage once,
    but a task of an earlier stage is counted again if it is rerun after an executor is lost.
    """

    def __init__(self, null_count_exprs: Mapping[str, str]) -> None:
        """``null_count_exprs`` maps each column to SQL for the number of nulls a row represents."""
        self._per_row = null_count_exprs
        self._observation = Observation()

    @classmethod
    def of(cls, columns: Sequence[str]) -> NullCounter:
        """Create a counter for the nulls in the observed DataFrame's own ``columns``."""
        return cls({column: f"int(`{column}` IS NULL)" for column in columns})

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. The first action populates the counts."""
        null_counts = (
            F.expr(f"coalesce(sum({expr}), 0)") for expr in self._per_row.values()
        )
        metrics = F.expr("count(*) AS rows"), F.array(*null_counts).alias("nulls")
        return df.observe(self._observation, *metrics)

    @property
    def rows(self) -> int:
        """The row count. Blocks until the action completes."""
        return self._observation.get["rows"]

    @property
    def nulls(self) -> dict[str, int]:
        """The null count of each column. Blocks until the action completes."""
        return dict(zip(self._per_row, self._observation.get["nulls"]))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each failing row once per checked column that is null, named in ``column_name``."""
    null_columns = _names_where({column: F.isnull(column) for column in columns})
    return df.filter(~all_not_null(columns)).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def check_accepted_values(
    df: DataFrame, accepted_values: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each checked column's invalid values (``bad_value``) with their ``n_records``.

    Nulls pass. Values are aggregated first, so lookup tables are never joined to the raw rows.
    """
    return _find_violations(df, TableChecks(accepted_values=accepted_values)).drop(
        "check_name"
    )


def quality_report(models: Mapping[str, tuple[DataFrame, TableChecks]]) -> DataFrame:
    """Return one row per model and check, with its ``failures`` and whether it ``passed``.

    A not-null check counts rows, and an accepted-values check counts distinct values. Each model is
    scanned once for all its checks, or not at all if their results are already known.
    """
    result_dfs = []
    for model, (df, checks) in models.items():
        null_counts = checks.known_nulls
        known_results = [
            (model, c, "not_null", null_counts[c])
            for c in checks.not_null
            if c in null_counts
        ]
        result_dfs.append(
            create_literal_df(df.sparkSession, known_results, _CHECK_RESULT_SCHEMA)
        )
        pending_checks = replace(
            checks, not_null=[c for c in checks.not_null if c not in null_counts]
        )
        if pending_checks.listed():
            result_dfs.append(_count_failures(model, df, pending_checks))
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", F.expr("failures = 0")
    )


def failing_rows(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Return the rows that fail any check, with ``failed_checks`` such as ``not_null:product``."""
    failure_conditions = {
        f"not_null:{column}": F.isnull(column) for column in checks.not_null
    }
    flagged_df = df
    for column, accepted_df in checks.accepted_values.items():
        flag_col = f"{column}_is_listed"
        lookup_df = accepted_df.select(column).withColumn(flag_col, F.lit(True))
        flagged_df = lookup_join(flagged_df, lookup_df, [column])
        failure_conditions[f"accepted_values:{column}"] = F.isnotnull(
            column
        ) & F.isnull(flag_col)
    invalid_df = flagged_df.filter(reduce(or_, failure_conditions.values()))
    return invalid_df.select(
        *df.columns, _names_where(failure_conditions).alias("failed_checks")
    )


def grain_violations(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the dates and series with multiple rows, and the issues added by exact duplicates.

    Most have a single row, and counting by a hash of the date and series rules those out cheaply.
    A Bloom filter of the duplicate hashes selects the remaining candidates, and only those rows are
    shuffled and compared by their actual values.
    """
    grain = ["issue_date", *keys]
    hashed_df = daily.withColumn("grain_hash", F.xxhash64(*grain))
    hash_counts_df = hashed_df.groupBy("grain_hash").agg(
        F.expr("count(*) AS row_count")
    )
    with scratch_tables(daily.sparkSession, "repeats") as write_scratch:
        duplicate_hashes_df = write_scratch(
            hash_counts_df.filter("row_count > 1").select("grain_hash")
        )
        candidates_df, _ = BloomFilter(duplicate_hashes_df, ["grain_hash"]).split(
            hashed_df
        )
    distinct_rows_df = candidates_df.groupBy(*grain, "issue_count", "loaded_at").agg(
        F.expr("count(*) AS copies")
    )
    daily_stats_df = distinct_rows_df.groupBy(*grain).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS distinct_rows"),
        F.expr("sum(copies * coalesce(issue_count, 0)) AS total_issues"),
        F.expr("sum((copies - 1) * coalesce(issue_count, 0)) AS repeated_issues"),
    )
    return daily_stats_df.filter("row_count > 1")


def feed_gaps(
    daily: DataFrame, first: date, last: date, min_days: int = 7
) -> DataFrame:
    """Find gaps of at least ``min_days`` within a period during which a product has no rows.

    Dates are bucketed into blocks of ``min_days``. Such a gap can't fall between two dates of the
    same block, so only the earliest and latest date of each block are shuffled.
    """
    if min_days < 1:
        raise ValueError(f"min_days must be at least 1: {min_days}")
    blocks_df = (
        filter_period(daily, first, last)
        .filter("product IS NOT NULL")
        .groupBy(
            "product",
            F.expr(f"datediff(issue_date, DATE '{first}') DIV {min_days} AS block"),
        )
        .agg(
            F.expr("min(issue_date) AS first_sent"),
            F.expr("max(issue_date) AS last_sent"),
        )
    )
    next_sent = F.lead("first_sent").over(
        Window.partitionBy("product").orderBy("block")
    )
    return (
        blocks_df.withColumn(
            "next_sent", F.coalesce(next_sent, F.lit(last + timedelta(1)))
        )
        .selectExpr(
            "product",
            "last_sent + 1 AS gap_start",
            "next_sent - 1 AS gap_end",
            "datediff(next_sent, last_sent) - 1L AS gap_days",
            f"next_sent > DATE '{last}' AS still_open",
        )
        .filter(f"gap_days >= {min_days}")
    )


def _names_where(conditions: Mapping[str, Column]) -> Column:
    """Build an array column of the names whose condition is true."""
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
            for name, condition in conditions.items()
        )
    )


def _find_violations(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Count ``n_records`` per check and failing value. For not-null checks, ``bad_value`` is null."""
    stack_rows = [
        (
            f"IF(`{column}` IS NULL, '{column}', NULL), string(NULL), '{check}'"
            if check == "not_null"
            else f"IF(`{column}` IS NULL, NULL, '{column}'), string(`{column}`), '{check}'"
        )
        for column, check in checks.listed()
    ]
    fields = ("column_name", "bad_value", "check_name")
    # Columns that are only checked for nulls are reduced to a not-null flag before grouping.
    group_exprs = {
        column: F.when(F.isnotnull(column), True) for column in checks.not_null
    }
    group_exprs |= {column: F.col(column) for column in checks.accepted_values}
    value_counts_df = (
        df.groupBy(*(expr.alias(column) for column, expr in group_exprs.items()))
        .count()
        .select(
            "count",
            F.expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").alias(*fields),
        )
        .filter("column_name IS NOT NULL")
        .groupBy(*fields)
        .agg(F.expr("sum(count) AS n_records"))
    )
    lookup_dfs = [
        accepted_df.selectExpr(
            f"'{column}' AS column_name", f"string(`{column}`) AS bad_value"
        )
        for column, accepted_df in checks.accepted_values.items()
    ]
    if not lookup_dfs:
        return value_counts_df
    return value_counts_df.join(
        reduce(DataFrame.union, lookup_dfs), ["column_name", "bad_value"], "left_anti"
    )


def _count_failures(model: str, df: DataFrame, checks: TableChecks) -> DataFrame:
    result_exprs = (
        f"""struct('{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
                   coalesce(sum(IF(bad_value IS NULL, n_records, 1))
                            FILTER (WHERE column_name = '{column}' AND check_name = '{check}'), 0)
                       AS failures)"""
        for column, check in checks.listed()
    )
    results_df = _find_violations(df, checks).agg(
        F.array(*map(F.expr, result_exprs)).alias("results")
    )
    return results_df.select(F.inline("results"))
