"""Line-by-line parsing and validation of raw daily count CSVs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.sources.schemas import DAILY_COLUMNS, DAILY_CSV_HEADER

STATUS_OK = "ok"
REJECTED_LINE_MESSAGE = "a CSV line was rejected"

# One RFC 4180 field. Possessive quantifiers keep matching linear on long, malformed lines.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(DAILY_COLUMNS)) + r"\z"
_ONE_FIELD_PER_LINE = "$1$2\n$3$4\n$5$6\n$7$8"


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``csv_line`` into a ``status`` and the four typed daily columns.

    Empty and header lines are skipped. The status is the first of ``bad_fields``, ``bad_date`` and
    ``bad_count`` that applies, or ``ok``; only ``ok`` lines have values. An empty field is valid
    and parses as null. Spark's CSV reader isn't used because it accepts stray quotes and loosely
    formatted dates.
    """
    records = lines.filter(~F.col("csv_line").isin("", DAILY_CSV_HEADER))
    parsed = (
        records.withColumn("fields", _fields("csv_line"))
        .withColumns(
            {
                f"{column}_text": F.expr(f"nullif(get(fields, {position}), '')")
                for position, column in enumerate(DAILY_COLUMNS)
            }
        )
        .withColumns(
            {
                "day": _parse_iso_date("issue_date_text"),
                "amount": _parse_count("issue_count_text"),
            }
        )
    )
    status = F.expr(f"""CASE WHEN size(fields) != {len(DAILY_COLUMNS)} THEN 'bad_fields'
                 WHEN issue_date_text IS NOT NULL AND day IS NULL THEN 'bad_date'
                 WHEN issue_count_text IS NOT NULL AND amount IS NULL THEN 'bad_count'
                 ELSE '{STATUS_OK}' END""")
    # Emit the status from a generator so it is computed once. Otherwise predicate pushdown would
    # duplicate the whole parse in a downstream filter, once per column the status depends on.
    return parsed.withColumn("verdict", status).select(
        *lines.columns,
        F.expr(f"""inline(array(struct(
                    verdict AS status,
                    IF(verdict = '{STATUS_OK}', day, NULL) AS issue_date,
                    IF(verdict = '{STATUS_OK}', product_text, NULL) AS product,
                    IF(verdict = '{STATUS_OK}', issue_type_text, NULL) AS issue_type,
                    IF(verdict = '{STATUS_OK}', amount, NULL) AS issue_count)))"""),
    )


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records, and the rejected lines with their status."""
    is_ok = F.col("status") == STATUS_OK
    return records.filter(is_ok), records.filter(~is_ok).drop(*DAILY_COLUMNS)


def require_valid_records(records: DataFrame) -> DataFrame:
    """Return the daily columns. Any action fails on the first rejected line and reports it."""
    message = f"concat('{REJECTED_LINE_MESSAGE} (', status, '): ', left(csv_line, 200))"
    return records.filter(
        f"assert_true(status = '{STATUS_OK}', {message}) IS NULL"
    ).select(*DAILY_COLUMNS)


def summarise_file_statuses(records: DataFrame) -> DataFrame:
    """Return the line count, issue total and date range per file and status."""
    return records.groupBy("file_name", "status").agg(
        F.expr("count(*) AS line_count"),
        F.expr("coalesce(sum(issue_count), 0) AS total_issues"),
        F.expr("min(issue_date) AS first_date"),
        F.expr("max(issue_date) AS last_date"),
    )


def _fields(line: str) -> Column:
    """Split a line into unquoted fields. A malformed line containing quotes is left unsplit."""
    separated = F.regexp_replace(line, _RECORD_PATTERN, _ONE_FIELD_PER_LINE)
    unquoted = F.split(F.replace(separated, F.lit('""'), F.lit('"')), "\n")
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ","))


def _parse_iso_date(text: str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return F.expr(f"IF({text} RLIKE r'{pattern}', try_cast({text} AS DATE), NULL)")


def _parse_count(text: str) -> Column:
    """Parse a plain decimal as an int, rounding half to even; null if invalid or on overflow.

    Fractional digits are compared as strings, which is exact at any precision.
    """
    pattern = r"\A-?[0-9]++(\.[0-9]++)?\z"
    integer_part = (
        f"try_cast(trim(LEADING '-' FROM substring_index({text}, '.', 1)) AS BIGINT)"
    )
    fraction = f"trim(TRAILING '0' FROM substring_index({text}, '.', -1))"
    rounds_up = f"{fraction} > '5' OR ({fraction} = '5' AND {integer_part} % 2 = 1)"
    rounded = f"IF(startswith({text}, '-'), -1, 1) * try_add({integer_part}, IF({rounds_up}, 1, 0))"
    return F.expr(f"""CASE WHEN NOT {text} RLIKE r'{pattern}' THEN NULL
                 WHEN contains({text}, '.') THEN try_cast({rounded} AS INT)
                 ELSE try_cast({text} AS INT) END""")
