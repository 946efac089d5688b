"""Fuzz the CSV line parser against a character-by-character reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date
from fractions import Fraction

from spikewatch.operators.csv_records import parse_records
from spikewatch.sources.schemas import DAILY_COLUMNS
from tests.support import assert_same_rows

VALID_LINES = [
    "2024-02-29,Atlas,Login,12",
    '2025-12-31,"At,las","Say ""hi""",-2.5',
    '"2025-01-01",,"",2147483647',
]


def _fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "bare"
    return fields if state != "quoted" and len(fields) == 4 else None


def _parse_date(text: str) -> date | None:
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def _parse_count(text: str) -> int | None:
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    count = round(Fraction(text))
    return count if -(2**31) <= count < 2**31 else None


def _parse_record(line: str) -> dict:
    fields, values = _fields(line), [None] * 4
    if fields is None:
        status = "bad_fields"
    elif fields[0] and _parse_date(fields[0]) is None:
        status = "bad_date"
    elif fields[3] and _parse_count(fields[3]) is None:
        status = "bad_count"
    else:
        status = "ok"
        values = [
            _parse_date(fields[0]),
            fields[1] or None,
            fields[2] or None,
            _parse_count(fields[3]),
        ]
    return {"csv_line": line, "status": status, **dict(zip(DAILY_COLUMNS, values))}


def _make_corrupted_line(rng: random.Random) -> str:
    line = rng.choice(VALID_LINES)
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(line) + 1)
        replacement = rng.choice(['""', *'",,.-05 9x\\$\t\x85٣', ""])
        line = line[:start] + replacement + line[start + rng.randint(0, 2) :]
    return line


def test_parser_matches_reference_on_corrupted_lines(spark):
    rng = random.Random(5)
    expected = [_parse_record(_make_corrupted_line(rng)) for _ in range(20_000)]
    assert min(Counter(row["status"] for row in expected).values()) > 500
    lines_df = spark.createDataFrame(
        [(row["csv_line"],) for row in expected], "csv_line STRING"
    )
    assert_same_rows(parse_records(lines_df), expected)
