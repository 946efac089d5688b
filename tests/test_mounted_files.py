"""Tests that tasks read and write text reports directly on a mounted disk, with no driver-side listing."""

from __future__ import annotations

from concurrent.futures import CancelledError
from string import ascii_letters
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from spikewatch.jobs import archive
from spikewatch.plans import reporting
from spikewatch.sources import mounted_files, report_files, schemas, text_files
from spikewatch.sources.tables import create_literal_df
from tests.plans import operator_input_columns, explain_plan
from tests.support import AS_OF, assert_same_rows, read_table_rows

TEXTS = {"empty": "", "a/b": "one\r\n", "Größe": "zwölf 🚀", "long": "line\n" * 2**20}


@pytest.fixture
def without_hadoop_calls_per_file(monkeypatch):
    failing_mock = Mock(
        side_effect=AssertionError("files went through Hadoop one by one")
    )
    monkeypatch.setattr(DataFrameWriter, "text", failing_mock)
    monkeypatch.setattr(text_files, "_contents", failing_mock)


def _make_reports_df(spark, texts: dict[str, str] = TEXTS) -> DataFrame:
    rows = [(name, name, AS_OF, text) for name, text in texts.items()]
    return create_literal_df(spark, rows, schemas.TABLE_SCHEMAS["report_files"])


def test_audit_lists_only_index_files(spark, tmp_path, without_hadoop_calls_per_file):
    archive_dir = str(tmp_path / "100% of the reports")
    archive.archive_reports(_make_reports_df(spark), archive_dir)
    audit_df = report_files.audit_report_texts(spark, archive_dir)
    assert all("/_index/" in path for path in audit_df.inputFiles())
    assert dict(audit_df.select("product", "status").collect()) == dict.fromkeys(
        TEXTS, "intact"
    )


def test_reports_round_trip_between_mounted_disk_and_other_storage(spark, mount):
    for write_path, read_path in (
        (mount.uri, str(mount.local)),
        (str(mount.local), mount.uri),
    ):
        report_files.export_report_texts(_make_reports_df(spark), write_path)
        assert_same_rows(
            report_files.read_report_folder(spark, read_path), _make_reports_df(spark)
        )


def test_write_files_is_idempotent(spark, tmp_path):
    files_df = create_literal_df(
        spark, [("a/b.txt", b"text")], "path STRING, content BINARY"
    )
    for _ in range(2):
        mounted_files.write_files(files_df, str(tmp_path))
    assert [path.read_bytes() for path in tmp_path.rglob("*.*")] == [b"text"]


def test_export_uses_two_writes_regardless_of_distinct_text_endings(
    spark, output, monkeypatch
):
    write_files_spy = Mock(wraps=mounted_files.write_files)
    monkeypatch.setattr(mounted_files, "write_files", write_files_spy)
    reports_df = _make_reports_df(spark, {letter: letter for letter in ascii_letters})
    on_progress = Mock()
    report_files.export_report_texts(reports_df, output, on_progress=on_progress)
    assert write_files_spy.call_count == 2
    assert [call.args for call in on_progress.mock_calls] == [(1, 52), (52, 52)]
    assert_same_rows(report_files.read_report_folder(spark, output), reports_df)


def test_export_can_be_cancelled_after_first_batch(spark, tmp_path):
    reports_df = _make_reports_df(spark, {str(i): f"{i}." for i in range(4500)})

    def cancel_export(written: int, total: int) -> None:
        assert 0 < len(list(tmp_path.rglob("*.txt"))) == written < total / 2
        raise CancelledError

    with pytest.raises(CancelledError):
        report_files.export_report_texts(
            reports_df, str(tmp_path), on_progress=cancel_export
        )
    assert not list(tmp_path.rglob("*.txt"))
    report_files.export_report_texts(reports_df, str(tmp_path))
    assert_same_rows(report_files.read_report_folder(spark, str(tmp_path)), reports_df)


def test_archive_rerun_reads_reports_without_broadcasting_content(
    spark, small_tables, without_hadoop_calls_per_file
):
    archived_df = reporting.report_archive_rerun(spark, small_tables)
    assert not any(
        "content" in columns
        for columns in operator_input_columns(
            "BroadcastExchange", explain_plan(archived_df)
        )
    )
    retained_rows = [
        row
        for row in read_table_rows(small_tables, "report_files")
        if row["run_date"] != AS_OF
    ]
    texts = (row.report_text for row in archived_df.collect() if row.run_date != AS_OF)
    assert sorted(texts) == sorted(row["report_text"] for row in retained_rows)


def test_dispatch_reads_files_on_executors(
    spark, small_tables, without_hadoop_calls_per_file
):
    queued_df = (
        reporting.report_folder_dispatch(spark, small_tables)
        .select("file_path")
        .dropna()
    )
    saved_rows = read_table_rows(small_tables, "report_files")
    assert sorted(path for (path,) in queued_df.collect()) == sorted(
        row["file_path"] for row in saved_rows
    )
