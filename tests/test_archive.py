"""Tests for overwriting plain-text reports by date, and reading and dispatching from any storage."""

from __future__ import annotations

import shutil
import uuid
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql import functions as F

from spikewatch.cli import main
from spikewatch.jobs import archive, dispatch, monitor
from spikewatch.operators import triage
from spikewatch.plans import reporting
from spikewatch.sources import report_files, schemas, text_files
from spikewatch.sources.tables import create_literal_df, create_empty_df
from tests import report_model as model
from tests.crashes import INJECTED_FAILURE_MESSAGE, stop_before_marker, stop_before_move
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    index_by_key,
    make_daily_df,
    monthly_rows,
    records,
    read_table_rows,
)

WEEK_BEFORE = date(2025, 7, 21)


def _make_reports_df(spark, *rows: tuple[date, str, str]):
    files = [
        (f"{n}.txt", product, day, text) for n, (day, product, text) in enumerate(rows)
    ]
    return create_literal_df(spark, files, schemas.TABLE_SCHEMAS["report_files"])


def _read_archived_reports(spark, folder: str) -> list[tuple]:
    return sorted(row[:3] for row in archive.read_archive(spark, folder).collect())


def _write_files(folder: Path, texts: dict[str, str]) -> None:
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, newline="")


def test_reads_empty_and_hidden_files_from_spark_only_storage(spark, mount):
    texts = {
        "a.txt": "A.",
        "empty": "",
        "_b.txt": "B.",
        "_x/.c": "C.",
        "[d] {*}%20.txt": "D\r\n",
    }
    _write_files(mount.local, texts)
    # These bytes are intentionally invalid UTF-8.
    (mount.local / "broken.gz").write_bytes(b"caf\xe9")
    reports_df = report_files.read_report_folder(spark, mount.uri).select(
        "file_path", "report_text"
    )
    expected = texts | {"broken.gz": "caf\ufffd"}
    assert dict(reports_df.collect()) == {
        f"{mount.uri}/{name}": text for name, text in expected.items()
    }


def test_jvm_calls_do_not_grow_with_standalone_file_or_folder_count(spark, tmp_path):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    for file_count in (5, 200):
        folder = tmp_path / str(file_count)
        _write_files(
            folder, {f"product={n}/report.txt": str(n) for n in range(file_count)}
        )
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            reports_df = report_files.read_report_folder(spark, str(folder))
        call_counts.append(
            sum(
                call.args[0].startswith(CALL_COMMAND_NAME)
                for call in send_spy.mock_calls
            )
        )
        assert (
            reports_df.filter("product = report_text").count()
            == reports_df.count()
            == file_count
        )
    assert 0 < call_counts[1] <= call_counts[0]


def test_standalone_files_are_read_once_and_exclude_archived_file_sets(spark, mount):
    archive.archive_reports(
        _make_reports_df(spark, (AS_OF, "a", "filed")), f"{mount.uri}/old/archive"
    )
    names = (
        "top",
        "old/beside",
        "new/a",
        "new/deep/b",
        "new/_hidden/c",
        "new/_key=1/d",
        "new/_e",
    )
    _write_files(mount.local, {name: name for name in names})
    (mount.local / "new" / "vacant").mkdir()
    texts = (
        report_files.read_report_folder(spark, mount.uri)
        .select("report_text")
        .collect()
    )
    assert sorted(text for (text,) in texts) == sorted([*names, "filed"])

    file_sets, files = text_files.list_folder(spark, mount.uri)
    assert len(
        text_files.read_standalone_files(spark, files, file_sets).inputFiles()
    ) == len(names)
    single_file_df = report_files.read_report_folder(spark, f"{mount.uri}/top")
    assert (
        single_file_df.inputFiles() == [f"{mount.uri}/top"]
        and single_file_df.first().report_text == "top"
    )


def test_rerun_overwrites_all_reports_for_its_date_only(spark, storage):
    initial = [
        (WEEK_BEFORE, "b", "old"),
        (AS_OF, "A", ""),
        (AS_OF, "a", "one"),
        (AS_OF, "b", "two"),
    ]
    archive.archive_reports(
        _make_reports_df(spark, (AS_OF, "a", "superseded"), *initial), storage
    )
    assert _read_archived_reports(spark, storage) == initial
    archive.archive_reports(_make_reports_df(spark, (AS_OF, "a", "new")), storage)
    assert _read_archived_reports(spark, storage) == [initial[0], (AS_OF, "a", "new")]
    assert _read_archived_reports(spark, f"{storage}/{WEEK_BEFORE}") == [initial[0]]

    empty_dfs = [
        create_empty_df(spark, schemas.TABLE_SCHEMAS[name])
        for name in ("narratives", "products")
    ]
    archive.rerun_reports(
        create_empty_df(spark, schemas.SCORES_SCHEMA), *empty_dfs, storage, AS_OF
    )
    assert _read_archived_reports(spark, storage) == [initial[0]]


def test_interrupted_export_is_atomic(spark, output):
    old_rows = [(WEEK_BEFORE, "a", "x"), (AS_OF, "a", "x")]
    new_rows = [(day, "b", "y") for day in (WEEK_BEFORE, AS_OF)]
    report_files.export_report_texts(_make_reports_df(spark, *old_rows), output)

    def abort_export(written: int, total: int) -> None:
        assert (
            len(list(Path(output).rglob("*.txt")))
            == len(old_rows) + written
            > len(old_rows)
        )
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        report_files.export_report_texts(
            _make_reports_df(spark, *new_rows), output, on_progress=abort_export
        )
    with stop_before_marker("_COMMITTED"):
        report_files.export_report_texts(_make_reports_df(spark, *new_rows), output)
    assert _read_archived_reports(spark, output) == old_rows

    # Four moves assemble the staged file sets, and the fifth moves the first old set out of place.
    with stop_before_move(5):
        report_files.export_report_texts(_make_reports_df(spark, *new_rows), output)
    assert len(list(Path(output).glob("2025-*"))) == 1
    assert _read_archived_reports(spark, output) == new_rows


def test_partially_copied_file_set_raises(spark, output, tmp_path):
    archive.archive_reports(
        _make_reports_df(spark, (AS_OF, "kept", "x"), (AS_OF, "lost", "x")), output
    )
    shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("name=lost-*")
    )
    with pytest.raises(Exception, match="the file lost-.* is missing"):
        _read_archived_reports(spark, str(tmp_path / "copy"))


def test_audit_detects_altered_missing_and_unindexed_files(
    spark, tmp_path, output, capsys
):
    folder = str(tmp_path / "archive")
    texts = {
        "empty": "",
        **dict.fromkeys(("kept", "edited", "cut", "emptied"), "Größe: 12."),
    }
    archive.archive_reports(
        _make_reports_df(spark, *((AS_OF, *item) for item in texts.items())), folder
    )
    command = ["audit-archive", "--archive", folder, "--output", output]
    assert main(command) == 0

    # These files are intentionally corrupted.
    files = {
        name: next(Path(folder).glob(f"*/*/*/name={name}-*/*.txt")) for name in texts
    }
    shutil.copy(files["edited"], f"{files['edited']}~")
    files["edited"].write_text("Größe: 13.", "utf-8")
    files["cut"].write_text("Gr")
    current_texts = texts | {"edited": "Größe: 13.", "cut": "Gr"}
    assert _read_archived_reports(spark, folder) == sorted(
        (AS_OF, *item) for item in current_texts.items()
    )
    files["emptied"].write_text("")

    assert main(command) == 1
    assert "2 altered, 1 missing, 1 stray" in capsys.readouterr().err
    audit_df = spark.read.parquet(f"{output}/archive_audit").select("product", "status")
    assert dict(audit_df.collect()) == {
        "empty": "intact",
        "kept": "intact",
        "edited": "altered",
        "cut": "altered",
        "emptied": "missing",
        None: "stray",
    }


def test_audit_raises_without_an_index(spark, tmp_path):
    _write_files(tmp_path, {"report.txt": "Loose."})
    with pytest.raises(FileNotFoundError, match="no index"):
        report_files.audit_report_texts(spark, str(tmp_path))


def test_report_archive_rerun(spark, awkward_tables):
    saved_rows = sorted(
        read_table_rows(awkward_tables, "report_files"),
        key=lambda row: row["file_path"],
    )
    other_date_rows = (row for row in saved_rows if row["run_date"] != AS_OF)
    texts = {
        (row["run_date"], row["product"]): row["report_text"] for row in other_date_rows
    }
    known_products = {
        row["product"] for row in read_table_rows(awkward_tables, "products")
    }
    for row in records(reporting.briefing_report_files(spark, awkward_tables)):
        if row["product"] in known_products:
            texts[AS_OF, row["product"]] = row["report_head"] + row["spike_table"]
    archived = index_by_key(
        reporting.report_archive_rerun(spark, awkward_tables), "run_date", "product"
    )
    assert {
        key: (row["report_text"], row["narrative"]) for key, row in archived.items()
    } == {key: (text, model.extract_narrative(text)) for key, text in texts.items()}


def test_dispatch_job_count_does_not_grow_with_run_count(spark, output, configure):
    configure("spark.sql.adaptive.enabled", "false")
    daily_df = make_daily_df(
        spark,
        [
            *monthly_rows("a", [30, *BASELINE_COUNTS]),
            *monthly_rows("b", BASELINE_COUNTS),
        ],
    )
    # The email address is a placeholder.
    subscriptions_df = create_literal_df(
        spark, [("a", "a@example.com")], schemas.TABLE_SCHEMAS["subscriptions"]
    )
    sc, job_counts = spark.sparkContext, []
    for run_count in (2, 12):
        folder, dates = f"{output}/{run_count}", [
            AS_OF - timedelta(days_ago) for days_ago in range(run_count)
        ]
        reports_df = _make_reports_df(spark, *((day, "a", f"{day}.") for day in dates))
        archive.archive_reports(reports_df, f"{folder}/in")
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        monitor.run_monitors(daily_df, folder, dates)
        queued_df = dispatch.dispatch_reports(
            f"{folder}/in", f"{folder}/scores", subscriptions_df, folder
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        narratives = (
            queued_df.filter("product = 'a'").select("run_date", "narrative").collect()
        )
        assert dict(narratives) == {day: f"{day}." for day in dates}
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert job_counts[0] == job_counts[1] > 0


def test_dispatch_parses_saved_scores_once(spark, output, monkeypatch):
    rows = [
        *monthly_rows("a", [30, *BASELINE_COUNTS]),
        *monthly_rows("b", [10, *BASELINE_COUNTS]),
    ]
    saved_count = monitor.run_monitor(make_daily_df(spark, rows), output, AS_OF).count()
    archive.archive_reports(
        _make_reports_df(spark, (AS_OF, "c", "Text.")), f"{output}/in"
    )
    rows_read = spark.sparkContext.accumulator(0)
    read_run_scores = dispatch.read_run_scores

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(*args):
        scores_df = read_run_scores(*args)
        return scores_df.mapInArrow(count_rows, scores_df.schema)

    monkeypatch.setattr(dispatch, "read_run_scores", read_and_count)
    subscriptions_df = create_empty_df(spark, schemas.TABLE_SCHEMAS["subscriptions"])
    queued_df = dispatch.dispatch_reports(
        f"{output}/in", f"{output}/scores", subscriptions_df, output
    )
    assert dict(queued_df.select("product", "spike_count").collect()) == {
        "a": 4,
        "b": 0,
        "c": 0,
    }
    assert rows_read.value == saved_count == 8


def test_digest_input_keeps_every_group_and_duplicate_spikes(spark):
    spikes = [("a", None, 7, 3.0, True)] * 2 + [("a", "x", 7, 4.0, True)]
    non_spikes = [
        (product, "y", days, 0.5, False) for product in "ab" for days in (7, 14, 21)
    ]
    schema = "product STRING, issue_type STRING, window_days LONG, z_score DOUBLE, is_spike BOOLEAN"
    scores_df = create_literal_df(
        spark, [*spikes, *non_spikes, ("c", "x", 7, None, None)], schema
    )
    digest_input_df = triage.prepare_digest_input(scores_df, ["product"])
    digest_df = triage.spike_digest(
        digest_input_df, F.expr("string(z_score)"), ["product"]
    )
    assert digest_input_df.count() == 6
    assert sorted(digest_df.collect()) == [
        ("a", 3, ["4.0", "3.0", "3.0"]),
        ("b", 0, []),
        ("c", 0, []),
    ]
