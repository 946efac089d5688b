"""CSV readers and writers for daily counts, scores and raw feeds."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.positions import position_in_partition
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources import folders, schemas
from spikewatch.sources.releases import current, replacement
from spikewatch.sources.run_folders import replace_runs, get_run_folder, with_run_date
from spikewatch.sources.tables import create_empty_df

# Values may contain line breaks, so files are not splittable and must be kept small.
ROWS_PER_FILE = 2_000_000

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": True}

# Use a null sentinel that never occurs in the data, so an unquoted empty field is read as null
# and "" as an empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\x00null\x00"}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df`` as CSV files with headers. Nulls become empty fields.

    If the write fails, the existing files are preserved.
    """
    with replacement(df.sparkSession, folder) as staging_path:
        _save_csv(df.write, staging_path)


def write_run_scores(
    scores_df: DataFrame, folder: str, dates: Collection[date]
) -> None:
    """Overwrite ``folder/<date>`` for all ``dates`` in one write, splitting scores by ``run_date``."""
    replace_runs(scores_df, folder, dates, _save_csv)


def write_daily_csv(daily_df: DataFrame, folder: str) -> None:
    """Export daily counts under the header ``date,product,issue_type,issue_count``."""
    write_csv(
        daily_df.select(*schemas.DAILY_COLUMNS).withColumnRenamed("issue_date", "date"),
        folder,
    )


def read_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read trusted daily counts, failing on an invalid header or value. Empty strings become null."""
    reader = spark.read.schema(schemas.DAILY_CSV_SCHEMA).options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS
    )
    df = reader.option("dateFormat", "yyyy-MM-dd").csv(current(spark, folder))
    return df.withColumnRenamed("date", "issue_date")


def read_scores_csv(
    spark: SparkSession,
    folder: str,
    keys: Sequence[str] = SERIES_KEYS,
    missing_ok: bool = False,
) -> DataFrame:
    """Read saved scores, with the key columns as strings.

    A missing, empty or partially written folder raises an error, since it could be mistaken for a
    run with no spikes. With ``missing_ok``, a missing or empty folder returns an empty DataFrame.
    """
    if missing_ok and not folders.exists(spark, folder):
        return create_empty_df(spark, _build_score_schema(keys))
    return _read_scores(spark, [folder], keys, missing_ok)


def read_run_scores(
    spark: SparkSession, folder: str, dates: Collection[date]
) -> DataFrame:
    """Read the scores in ``folder/<date>`` for all ``dates`` in one scan, adding ``run_date``."""
    if not dates:
        return create_empty_df(spark, f"{schemas.SCORES_SCHEMA}, run_date DATE")
    return with_run_date(
        _read_scores(spark, [get_run_folder(folder, day) for day in dates], SERIES_KEYS)
    )


def write_csv_lines(lines_df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with each ``csv_line`` verbatim, starting each file with a header."""
    header = F.lit(schemas.DAILY_CSV_HEADER)
    first_row_header = F.when(position_in_partition("row_id") == 0, header)
    indexed_df = lines_df.withColumn("row_id", F.monotonically_increasing_id())
    with replacement(lines_df.sparkSession, folder) as staging_path:
        indexed_df.select(F.concat_ws("\n", first_row_header, "csv_line")).write.text(
            staging_path
        )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw CSV files as one ``csv_line`` per row, so an unclosed quote corrupts only one line."""
    return (
        spark.read.schema("csv_line STRING")
        .option("recursiveFileLookup", True)
        .text(folder)
    )


def _save_csv(writer: DataFrameWriter, folder: str) -> None:
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        folder, lineSep="\n"
    )


def _build_score_schema(keys: Sequence[str]) -> str:
    column_types = {**dict.fromkeys(keys, "STRING"), **schemas.SCORE_TYPES}
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def _read_scores(
    spark: SparkSession, paths: list[str], keys: Sequence[str], empty_ok: bool = False
) -> DataFrame:
    paths = [current(spark, path) for path in paths]
    reader = spark.read.schema(_build_score_schema(keys))
    scores_df = reader.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, **_KEEP_EMPTY_STRING_OPTIONS
    ).csv(paths)
    for path in paths:
        if folders.is_write_in_progress(spark, path):
            raise OSError(f"the scores in {path} are only partly written")
        if not (
            empty_ok
            or folders.is_complete(spark, path)
            or folders.has_data(spark, path)
        ):
            raise FileNotFoundError(f"there are no scores in {path}")
    return scores_df
