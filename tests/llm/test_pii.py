"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.llm import queries
from spikewatch.llm.pii import PII_KINDS, find_pii, find_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    sort_null_safe,
    assign_doc_ids,
    results,
)
from tests.support import index_by_key, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"aZ_@.-+( 0é１",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "4111 1111",
    "11111111",
    " dot ",
    "one",
]


def _is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_digits = "".join(str(digit * (1 + i % 2)) for i, digit in enumerate(digits))
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if _is_valid_match(kind, match[0])
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == _reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo dot doe AT mail DOT example DOT org"),
        ("email", "jo(at)example.org"),
        ("email", "john at example dot com"),
        ("email", "john  at  example \t dot  com"),
        ("email", "john at\nexample dot\r\ncom"),
        ("email", "jo at the  [ dot ]  museum"),
        ("email", "jo＠ex\u0430m\u200bple．org"),
        ("email", "oﬃce{at}example.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "４１１１ 1111 one one one one ١١١١"),
        ("phone", "plus one 555 zero one zero-four four 77"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    text = f"🚀 ﬁve\u200b seven [dot] here: {disguise}, and\u200b one more thing"
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ]
    assert actual == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org for one or two.",
        "We met at noon. The dot is red.",
        "two plus 2",
        "we met at the dot com party",
        "She is good at polka dot patterns",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "1",
        "1.",
        "+1",
        "a@",
        "@a.",
        "one ",
        " at ",
        "( ",
        "\u200b",
        " ",
        "a dot ",
        " at a",
    ],
)
def test_repetitive_input_takes_linear_time(piece):
    start_time = time.process_time()
    find_spans(piece * 100_000 + " dot @")
    assert time.process_time() - start_time < 5


def test_redacts_overlapping_spans_once_and_preserves_edge_case_rows(spark):
    text = "Mail jo dot doe@example.org or ping 192.0.2.1."
    docs = [*assign_doc_ids(EDGE_CASE_TEXTS), (None, text), (None, text)]
    redacted_df = find_pii(frame(spark, docs), redact=True)
    expected = [
        (doc_id, "Mail <EMAIL> or ping <IP>." if t == text else t or "")
        for doc_id, t in docs
    ]
    assert results(redacted_df, "doc_id", "redacted_text") == sort_null_safe(expected)
    assert results(find_pii(frame(spark, [])), "pii") == []


def test_pii_summary_matches_reference(spark, medium_tables):
    summaries = index_by_key(queries.pii_summary(spark, medium_tables), "doc_id")
    for row in read_table_rows(medium_tables, "documents"):
        spans, result = _reference_spans(row["text"]), summaries.pop(row["doc_id"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(result["spans"].split(","))
        assert all(
            result[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in PII_KINDS
        )
    assert not summaries
