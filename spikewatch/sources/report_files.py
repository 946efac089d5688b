"""Read, write and audit stored text reports."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.sources import text_files
from spikewatch.sources.folders import join_path
from spikewatch.sources.releases import current, replacement

SAVED_REPORTS_SCHEMA = "product STRING, run_date DATE, spike_count BIGINT, report_head STRING, spike_table STRING"

_JSON_PART_PATTERN = re.compile(r"(.*/)?part-[^/]*\.json", re.DOTALL)
_KEY_TYPES = {"file_path": "STRING", "product": "STRING", "run_date": "DATE"}
_KEY_SCHEMA = ", ".join(map(" ".join, _KEY_TYPES.items()))


def write_reports(reports_df: DataFrame, folder: str) -> None:
    """Replace ``folder`` with UTF-8 JSON Lines files containing one product's report per line.

    Storing many reports per file keeps the file count independent of the number of products. If the
    write fails, the existing reports are preserved.
    """
    with replacement(reports_df.sparkSession, folder) as draft_path:
        reports_df.write.json(draft_path)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_reports`, adding each full document as ``report_text``."""
    return _read_json_reports(spark, [current(spark, folder)])


def export_report_texts(
    reports_df: DataFrame,
    folder: str,
    extra_dates: Collection[date] = (),
    on_progress: text_files.ProgressCallback | None = None,
) -> None:
    """Write each ``report_text`` verbatim to its own text file under ``folder/<run_date>``.

    The file set of every date in ``reports_df`` or ``extra_dates`` is fully replaced; other dates
    are unaffected. An export that fails or is aborted by ``on_progress`` changes nothing. Files are
    named after their ``product``, whose exact name is stored with ``file_path`` in the set's index.
    """
    files_df = reports_df.selectExpr(
        *_KEY_TYPES,
        "coalesce(string(run_date), 'undated') AS set_name",
        "product AS label",
        "report_text AS text",
    )
    extra_sets = [run_date.isoformat() for run_date in extra_dates]
    text_files.write_text_sets(
        files_df, folder, list(_KEY_TYPES), extra_sets, on_progress
    )


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all reports under ``folder``, using the schema of the ``report_files`` table.

    This reads the output of :func:`write_reports` and :func:`export_report_texts`. Any other file
    is treated as one UTF-8 report, even if it is empty or hidden. Its ``product`` and ``run_date``
    are null and ``file_path`` is its actual path, unless its parent folders provide percent-encoded
    values, as in ``run_date=2025-07-28/product=Atlas/file=weekly%2Fatlas.txt``.
    """
    sets, files = text_files.list_folder(spark, folder)
    exported_df = text_files.read_text_sets(spark, sets, _KEY_SCHEMA)
    json_paths = [
        files.pop(path).path
        for path in list(filter(_JSON_PART_PATTERN.fullmatch, files))
    ]
    standalone_df = text_files.read_standalone_files(spark, files, [*sets, *json_paths])
    reports_df = exported_df.union(
        standalone_df.select(
            F.coalesce(
                _extract_key_from_path("file"),
                F.concat(F.lit(join_path(folder, "")), "path"),
            ),
            _extract_key_from_path("product"),
            _extract_key_from_path("run_date").try_cast("date"),
            "text",
        )
    ).withColumnRenamed("text", "report_text")
    return (
        reports_df.union(
            _read_json_reports(spark, json_paths).select(reports_df.columns)
        )
        if json_paths
        else reports_df
    )


def audit_report_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`text_files.audit_text_sets` on the output of :func:`export_report_texts`.

    Raises ``FileNotFoundError`` if ``folder`` contains only unindexed files, since none of them can
    be verified.
    """
    sets, files = text_files.list_folder(spark, folder)
    if files and not sets:
        raise FileNotFoundError(
            f"the files in {folder} have no index to compare them with"
        )
    return text_files.audit_text_sets(spark, sets, _KEY_SCHEMA)


def _read_json_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(SAVED_REPORTS_SCHEMA).option("mode", "FAILFAST")
    return reader.json(list(map(text_files.literally, paths))).selectExpr(
        "*",
        "concat(report_head, spike_table) AS report_text",
        "_metadata.file_path AS file_path",
    )


def _extract_key_from_path(key: str) -> Column:
    """Extract the value of ``key`` from a file path. Long values may span several folder names."""
    segments = F.regexp_extract_all("path", F.lit(f"(?:^|/){key}=([^/]*)(?=/)"), 1)
    encoded_value = F.when(F.size(segments) > 0, F.array_join(segments, ""))
    return F.coalesce(F.try_url_decode(encoded_value), encoded_value)
