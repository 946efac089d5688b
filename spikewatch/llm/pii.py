"""Detect plain and obfuscated PII, reporting spans as character offsets into the source text.

Three normalisation passes undo obfuscation: homoglyphs, spelled-out digits, and "at" and "dot".
Each records where it changed the text's length, so that an identifier found in the normalised text
maps back to its exact span in the source.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spikewatch.llm.frames import Columns, pack_row, unpack_row, with_text_results

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "pii ARRAY<STRUCT<kind: STRING, start: INT, end: INT, disguised: BOOLEAN>>"
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# The lookbehind doesn't affect matches. It avoids retrying at every digit of a long digit run.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, and punctuation, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһԛԝ", "aeopcyxijsdhqw")),
    **dict(zip("АВЕКМНОРСТХІЈЅ", "ABEKMHOPCTXIJS")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒–−。", "-----.")),
}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Words that follow "at" in ordinary prose, and the TLDs that make a spelled-out address plausible.
_STOP_WORDS = "a an the this that these those my your his her its our their some any each every no"
_TOP_LEVEL_DOMAINS = (
    "com org net edu gov mil int info biz io co eu uk de fr es nl ch ca au jp cn ru br"
)

_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGIT_NAMES)})"
_SPELLED_NUMBER = re.compile(
    rf"\b(?:({_DIGIT_NAME_PATTERN})\b(?:(?:\s++|-)(?={_DIGIT_NAME_PATTERN}\b))?|plus\s*+(?=[0-9]|{_DIGIT_NAME_PATTERN}\b))"
)
# The lookbehind avoids retrying at every character of a long whitespace run.
_WHITESPACE_RUN = r"\s(?<!\s\s)\s*+"
_BRACKETED_DOT, _BRACKETED_AT = (
    rf"(?:{_WHITESPACE_RUN})?[(\[{{<]\s*+(?:{mark})\s*+[)\]}}>]\s*+"
    for mark in (r"dot|\.", "at|@")
)
_LABEL = "[a-z0-9.-]++"
_BARE_DOT = rf"{_WHITESPACE_RUN}dot\s++"
# A bare "at" must be followed by a bracketed dot, or by a non-stop-word label and a known TLD.
_PLAUSIBLE_DOMAIN = (
    rf"(?:{_LABEL}{_BARE_DOT}){{0,4}}{_LABEL}{_BRACKETED_DOT}"
    rf"|(?!(?:{'|'.join(_STOP_WORDS.split())})\s)(?:{_LABEL}{_BARE_DOT}){{1,5}}"
    rf"(?:{'|'.join(_TOP_LEVEL_DOMAINS.split())})\b"
)
_AT_OR_DOT = re.compile(
    rf"(?P<dot>{_BRACKETED_DOT}|{_BARE_DOT})|{_BRACKETED_AT}"
    rf"|{_WHITESPACE_RUN}(?:@\s++|at\s++(?={_PLAUSIBLE_DOMAIN}))"
)
_NON_STANDARD_CHAR = re.compile(r"[^\x00-\x7f\xc0-\xff]")


class Span(NamedTuple):
    """A PII match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Add a ``pii`` column with each text's :func:`find_spans`; null or empty text has no spans.

    With ``redact``, also add ``redacted_text``, in which each group of overlapping spans is
    replaced by a tag such as ``<EMAIL>``. Each row is scanned independently and in full, without a
    shuffle. Empty input returns no rows. Input columns named like the new ones are overwritten.
    """
    schema = f"{_SPANS_SCHEMA}, redacted_text STRING" if redact else _SPANS_SCHEMA
    scanned_df = with_text_results(
        pack_row(docs), partial(_scan_batch, redact=redact), schema
    )
    return unpack_row(scanned_df, *scanned_df.columns[1:])


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, in the order of :data:`PII_KINDS` and then by position.

    Plain spans are the leftmost matches of each kind that pass validation: octets of at most 255
    for an IP address, 16 to 19 digits and the Luhn checksum for a card, 8 to 15 digits for a phone
    number. Matches found only in the normalised text are added with ``disguised`` set, and never
    replace plain spans.
    """
    spans = list(_detect_spans(text))
    normalised, offset_maps = _normalise(text)
    if offset_maps:
        plain_spans = sorted(spans)
        for kind, start, end, _ in _detect_spans(normalised):
            for offset_map in reversed(offset_maps):
                start = offset_map.source_of(start)[0]
                end = offset_map.source_of(end - 1)[1]
            prev_index = bisect_right(plain_spans, (kind, start, len(text) + 1)) - 1
            if (
                prev_index < 0
                or plain_spans[prev_index].kind != kind
                or plain_spans[prev_index].end < end
            ):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _scan_batch(texts: pa.Array, redact: bool) -> Columns:
    strings = texts.to_pylist()
    spans = [find_spans(text) for text in strings]
    return [spans, list(map(_redact_spans, strings, spans))] if redact else [spans]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_spans(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    if first_digit := _DIGIT.search(text):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Match domains first and scan backwards for the local part, which guarantees linear time."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15


class _OffsetMap:
    """The replacements made by one normalisation pass, in text order."""

    def __init__(self) -> None:
        self.edits: list[tuple[int, int, int, int]] = []

    def add(self, source_start: int, source_end: int, length: int) -> None:
        _, end, _, last_source_end = self.edits[-1] if self.edits else (0, 0, 0, 0)
        start = end + source_start - last_source_end
        self.edits.append((start, start + length, source_start, source_end))

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the source range that produced the output character at ``position``."""
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


def _normalise(text: str) -> tuple[str, list[_OffsetMap]]:
    """Return the deobfuscated text and the offset map of each pass that changed it."""
    offset_maps = []

    def apply_pass(
        source: str, pattern: re.Pattern, rewrite: Callable[[re.Match], str]
    ) -> str:
        offset_map = _OffsetMap()

        def replace_and_record(match: re.Match) -> str:
            replacement = rewrite(match)
            if replacement != match[0]:
                offset_map.add(*match.span(), len(replacement))
            return replacement

        output = pattern.sub(replace_and_record, source)
        if offset_map.edits:
            offset_maps.append(offset_map)
        return output

    text = apply_pass(text, _NON_STANDARD_CHAR, lambda match: _normalise_char(match[0]))
    text = text.encode().lower().decode()
    if any(name in text for name in (*_DIGIT_NAMES, "plus")):
        text = apply_pass(
            text,
            _SPELLED_NUMBER,
            lambda m: str(_DIGIT_NAMES.index(m[1])) if m[1] else "+",
        )
    if any(marker in text for marker in ("dot", *"@([{<")):
        text = apply_pass(text, _AT_OR_DOT, lambda match: "." if match["dot"] else "@")
    return text, offset_maps


@cache
def _normalise_char(character: str) -> str:
    """Fold a character to ASCII, dropping invisible ones and keeping those with no equivalent."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character
