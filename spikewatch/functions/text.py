"""Text helpers for reports."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ampersand must come first. An HTML parser would turn a raw carriage return into a line feed.
_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"))


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def escape_html(text: Column | str) -> Column:
    """Escape text for use as the content of an HTML element."""
    for character, entity in _HTML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_decimal(value: str) -> Column:
    """Format a double with up to two decimals (12.0, 2.1, 7.22), never in scientific notation."""
    return F.expr(f"regexp_replace(string(CAST({value} AS DECIMAL(38, 2))), '0$', '')")


def render_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders from ``values``, falling back to the column of that name.

    Substitution is not recursive. The result is null if any substituted value is null.
    """
    parts: list[Column | str] = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(values.get(field, field))
    return F.concat(*parts)
