"""Jobs that ingest raw CSV files of daily counts and correct misspelled names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from spikewatch.operators.csv_records import parse_records, split_records
from spikewatch.operators.daily import distinct_series
from spikewatch.operators.joins import fits_broadcast
from spikewatch.operators.name_repair import (
    mend_names,
    name_repairs,
    build_repair_lookup,
    size_of_repairs,
)
from spikewatch.sources.csv_files import read_csv_lines
from spikewatch.sources.daily_table import (
    SERIES_FOLDER,
    rebalance_by_month,
    read_daily_table,
    write_daily_table,
)
from spikewatch.sources.folders import join_path
from spikewatch.sources.releases import release
from spikewatch.sources.scratch import cached
from spikewatch.sources.tables import (
    overwrite_folder,
    read_with_schema_of,
    write_new_table,
)


class IngestResult(NamedTuple):
    """The output tables of an ingest: valid daily rows and quarantined lines."""

    daily: DataFrame
    quarantine: DataFrame


def ingest_csv(
    spark: SparkSession, csv_dir: str, output_dir: str, inventory: bool = False
) -> IngestResult:
    """Ingest every CSV file under ``csv_dir`` with :func:`ingest_lines`."""
    return ingest_lines(read_csv_lines(spark, csv_dir), output_dir, inventory)


def ingest_lines(
    lines: DataFrame, output_dir: str, inventory: bool = False
) -> IngestResult:
    """Overwrite ``output_dir/daily`` with valid lines and ``output_dir/quarantine`` with the rest.

    The two tables are committed together atomically. Both keep the raw ``csv_line``, so any stored
    value can be traced to its source. The daily table is partitioned by month. With ``inventory``,
    its distinct series are stored too, which lets the monitor skip the months before its baseline.
    """
    spark = lines.sparkSession
    with cached(parse_records(lines)) as records, release(
        spark, output_dir
    ) as draft_dir:
        valid_records, invalid_records = split_records(records)
        _write_daily(valid_records, join_path(draft_dir, "daily"), inventory)
        write_new_table(invalid_records, join_path(draft_dir, "quarantine"))
    daily = read_daily_table(spark, join_path(output_dir, "daily"))
    return IngestResult(
        daily, read_with_schema_of(invalid_records, join_path(output_dir, "quarantine"))
    )


def ingest_batch(lines: DataFrame, batch_dir: str) -> IngestResult:
    """Ingest one batch of a larger job.

    Unlike :func:`ingest_lines`, this writes unpartitioned tables and overwrites them in place.
    """
    with cached(parse_records(lines)) as records:
        named_splits = zip(split_records(records), IngestResult._fields)
        return IngestResult(
            *(
                overwrite_folder(df, join_path(batch_dir, name))
                for df, name in named_splits
            )
        )


def repair_names(
    daily: DataFrame,
    accepted_values: Mapping[str, DataFrame],
    output_dir: str,
    inventory: bool = False,
) -> DataFrame:
    """Correct misspelled names and overwrite the daily table ``output_dir/mended_daily`` with all rows.

    ``output_dir/name_repairs`` records the outcome for each name not in ``accepted_values``.
    ``daily`` may read from the table being replaced, which is left intact until the new version
    is complete.
    """
    spark = daily.sparkSession
    observation = Observation()
    with release(spark, output_dir) as draft_dir:
        repairs = name_repairs(daily, accepted_values)
        repairs_path = join_path(draft_dir, "name_repairs")
        write_new_table(
            repairs.observe(observation, *map(size_of_repairs, accepted_values)),
            repairs_path,
        )
        stored_repairs = read_with_schema_of(repairs, repairs_path)
        sizes = observation.get
        # Repairing doubles the row width. If every lookup can be broadcast, it needs no shuffle of
        # its own, so rebalance first while the rows are still narrow.
        can_broadcast = all(
            fits_broadcast(build_repair_lookup(stored_repairs, key), sizes[key])
            for key in accepted_values
        )
        repaired = mend_names(
            rebalance_by_month(daily) if can_broadcast else daily,
            stored_repairs,
            list(accepted_values),
            sizes,
        )
        _write_daily(
            repaired,
            join_path(draft_dir, "mended_daily"),
            inventory,
            gathered=can_broadcast,
        )
    return read_daily_table(spark, join_path(output_dir, "mended_daily"))


def _write_daily(
    daily: DataFrame, path: str, inventory: bool, gathered: bool = False
) -> None:
    write_daily_table(daily, path, gathered)
    if inventory:
        series = distinct_series(read_daily_table(daily.sparkSession, path))
        write_new_table(series, join_path(path, SERIES_FOLDER))
