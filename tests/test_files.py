"""Tests that CSV and report files round-trip losslessly and that invalid input is rejected."""

from __future__ import annotations

import csv
import random
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from spikewatch.jobs.ingest import ingest_csv
from spikewatch.operators.briefings import extract_narratives
from spikewatch.operators.csv_records import parse_records
from spikewatch.sources import csv_files, report_files, schemas
from tests.support import assert_same_rows, make_daily_df, records

HEADER = schemas.DAILY_CSV_HEADER


def _edge_case_texts() -> list[str]:
    chars = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "\t",
        "\x00",
        "\ufeff",
        "é",
        "🚀",
        "\u2028",
    ]
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(chars, k=rng.randint(2, 6))) for _ in range(500)
    ]
    return ["null", "\\N", "date", *chars, *random_texts]


def test_scores_csv_round_trip(spark, output):
    score_values = (7, 2**40, 12345678.25, 0.0, -0.05, 1e21, True)
    rows = [(text, text, *score_values) for text in [None, "", *_edge_case_texts()]]
    scores_df = spark.createDataFrame(rows, schemas.SCORES_SCHEMA)
    csv_files.write_csv(scores_df, output)
    assert_same_rows(csv_files.read_scores_csv(spark, output), scores_df)


def test_exported_daily_counts_are_standard_csv(spark, output):
    texts = _edge_case_texts()
    daily_df = make_daily_df(
        spark, [(date(2025, 1, 2), text, None, -1) for text in texts]
    )
    csv_files.write_daily_csv(daily_df, output)
    written_rows = []
    for path in Path(output).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert ",".join(header) == HEADER
        written_rows += rows
    assert sorted(written_rows) == sorted(
        ["2025-01-02", text, "", "-1"] for text in texts
    )
    assert_same_rows(csv_files.read_daily_csv(spark, output), daily_df)


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "date,issue_type,product,issue_count\n2025-01-02,a,x,1\n",
        f"{HEADER}\n2025-01-02,a,x,many\n",
        f"{HEADER}\n2025-02-30,a,x,1\n",
        f"{HEADER}\n2025-01-02,a,x\n",
    ],
)
def test_strict_reader_rejects_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "daily.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        csv_files.read_daily_csv(spark, str(tmp_path)).collect()


def test_strict_reader_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "daily.csv").write_bytes(f"{HEADER}\r\n2025-01-02,a,x,1\r\n".encode())
    rows = csv_files.read_daily_csv(spark, str(tmp_path)).collect()
    assert list(map(tuple, rows)) == [(date(2025, 1, 2), "a", "x", 1)]


def test_missing_scores_raise_unless_missing_ok(spark, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_files.read_scores_csv(spark, output)
    empty_df = csv_files.read_scores_csv(spark, output, missing_ok=True)
    assert empty_df.isEmpty()
    assert empty_df.columns == ["product", "issue_type", *schemas.SCORE_COLUMNS]


def test_empty_scores_folder_raises_unless_committed(spark, output):
    Path(output).mkdir()
    Path(output, "scores.csv").touch()
    with pytest.raises(FileNotFoundError, match="no scores"):
        csv_files.read_scores_csv(spark, output)
    assert csv_files.read_scores_csv(spark, output, missing_ok=True).isEmpty()
    Path(output, "_SUCCESS").touch()
    assert csv_files.read_scores_csv(spark, output).isEmpty()


def test_partially_written_scores_always_raise(spark, output):
    Path(output, "_temporary").mkdir(parents=True)
    with pytest.raises(OSError, match="partly written"):
        csv_files.read_scores_csv(spark, output, missing_ok=True)


def test_counts_round_half_to_even_at_any_precision(spark):
    expected = {
        "0.5": 0,
        "1.5": 2,
        "2.500": 2,
        "2.7": 3,
        "-0.4": 0,
        "-3.5": -4,
        "10.05": 10,
        "2.5" + "0" * 60 + "1": 3,
        "3.4" + "9" * 60: 3,
        "0" * 60 + "12": 12,
        "-2147483648.5": -(2**31),
        "2147483647.5": None,
        "9223372036854775807.9": None,
        ".5": None,
    }
    lines_df = spark.createDataFrame(
        [(f",,,{text}",) for text in expected], "csv_line STRING"
    )
    parsed = {row["csv_line"][3:]: row for row in records(parse_records(lines_df))}
    assert {text: row["issue_count"] for text, row in parsed.items()} == expected
    for text, count in expected.items():
        assert parsed[text]["status"] == ("bad_count" if count is None else "ok")


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path, output):
    inbox = tmp_path / "inbox" / "20250729"
    inbox.mkdir(parents=True)
    # The second line is intentionally truncated.
    lines = [
        HEADER,
        '2025-07-01,"cut off',
        '2025-07-02,"a,b",x,2',
        "",
        HEADER,
        "soon,a,x,few",
    ]
    (inbox / "counts.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    for _ in range(2):
        result = ingest_csv(spark, str(inbox.parent), output)
    assert [(row["product"], row["issue_count"]) for row in records(result.daily)] == [
        ("a,b", 2)
    ]
    assert dict(result.quarantine.collect()) == {
        lines[1]: "bad_fields",
        lines[5]: "bad_date",
    }


def test_plain_text_reports_round_trip_with_exact_text_and_keys(spark, output):
    names = [
        "",
        "a/b",
        "..",
        "../é" * 100,
        "_SUCCESS",
        ".x.crc",
        "part-0.json",
        "+ %41$1",
        "a.gz",
    ]
    rows = [
        (name, name, date(2025, 7, 1 + i % 2), f"{name}\r\n" * (i % 3))
        for i, name in enumerate([*names, *_edge_case_texts()[:17]])
    ]
    reports_df = spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["report_files"])
    for _ in range(2):
        report_files.export_report_texts(reports_df, output)
    files = [path for path in Path(output).glob("2025-*/**/*.txt") if path.is_file()]
    assert sorted(path.read_bytes().decode() for path in files) == sorted(
        row[3] for row in rows
    )
    assert_same_rows(
        report_files.read_report_folder(spark, Path(output).as_uri()), reports_df
    )


def test_report_folder_includes_empty_and_hidden_files(spark, tmp_path):
    texts = {"a.txt": "=\nA.", "empty.txt": "", "_b.txt": "B.", "_old/x/y/z/.c": "C."}
    for name, text in {**texts, "_SUCCESS": "", "._SUCCESS.crc": "sum"}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    extracted_df = extract_narratives(
        report_files.read_report_folder(spark, str(tmp_path))
    )
    assert dict(extracted_df.select("file_path", "narrative").collect()) == {
        str(tmp_path / name): text.removeprefix("=\n") for name, text in texts.items()
    }


def test_missing_report_folder_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        report_files.read_report_folder(spark, output).collect()
