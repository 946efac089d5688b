"""Small input tables covering the edge cases the library must handle.

All names, texts and addresses are synthetic test data, and the malformed lines are
intentional.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spikewatch.functions.months import month_index, month_start
from spikewatch.plans.defaults import ISSUE_TYPE, PRODUCT
from spikewatch.sources.schemas import TABLE_SCHEMAS

PRODUCTS = [
    "Atlas",
    "atlas",
    " Atlas ",
    "",
    "null",
    "Café",
    "Cafe\u0301",
    'Say "hi", <b>&amp;</b>',
    "Two\nlines\r\nhere",
    "#hash {brace} %s $1 \\",
    "\uff5e wide",
    "🚀 rocket",
]
ISSUE_TYPES = ["Login", "login", "Refund, <late>", ""]

# Synthetic CSV lines, most of them intentionally malformed.
CSV_LINES = [
    "date,product,issue_type,issue_count",
    "",
    " ",
    ",,,",
    '"","","",""',
    "2025-07-01,Atlas,Login,3",
    "2025-07-01,Atlas,Login,3",
    '"2025-07-02","Say ""hi"", <b>&amp;</b>","Refund, <late>","4"',
    '2025-07-02,"""","""""",1',
    "2025-07-03, Atlas ,Login,-1",
    "2025-06-03,Atlas,Login,2.5",
    "2025-05-03,Atlas,Login,3.5",
    "2025-04-03,Atlas,Login,-2.7",
    "2025-07-04,Atlas,Login,007",
    "2025-07-05,Atlas,Login,2147483647.4",
    "2025-07-05,Atlas,Login,2147483647.5",
    "2025-07-06,Atlas,Login,-2147483648.5",
    "2025-07-06,Atlas,Login,99999999999999999999999",
    "2025-07-07,Atlas,Login,+1",
    "2025-07-07,Atlas,Login,1e3",
    "2025-07-07,Atlas,Login,1.",
    "2025-07-07,Atlas,Login, 1",
    "2025-07-07,Atlas,Login,\u0663",
    "2025-07-07,Atlas,Login,1\u2028",
    "2025-02-29,Atlas,Login,1",
    "2024-02-29,Atlas,Login,1",
    "2025-7-1,Atlas,Login,1",
    "2025-07-01T00,Atlas,Login,many",
    "0000-01-01,Atlas,Login,1",
    "\ufeff2025-07-01,Atlas,Login,1",
    '2025-07-01,At"las,Login,1',
    '2025-07-01,"Atlas"x,Login,1',
    '2025-07-01,"open quote,Login,1',
    "2025-07-01,Atlas,Login",
    "2025-07-01,Atlas,Login,1,",
    "2025-07-08,#hash \\,,1",
    '2025-07-09,"' + 'long ""' * 3000 + '",Login,1',
]

# Synthetic narratives and reports.
NARRATIVES = [
    "Plain text.\n\nSecond paragraph.",
    '\u00a0 Wide\u3000\r\n\t<b>&amp;</b> "quoted" \\ back\rslash 🚀\n',
    "= starts like a rule\nCompliance MTD again\n kept = line",
    "Before\n── Raw Spike Data inside\nAfter",
    "{narrative} {as_of} $1 %s",
    " \n\u2003",
    "",
    None,
]

REPORT_TEXTS = [
    *(
        f"Compliance MTD Report — 2025-07-28\n{'=' * 60}\n\n{text}\n\n── Raw Spike Data ──\nrow"
        for text in NARRATIVES[:4]
    ),
    "── Raw Spike Data ──\nmarker first",
    "no marker\r\n  ── Raw Spike Data indented\rlast\u2028= same line\u0085",
    "one\n── Raw Spike Data\ntwo\n── Raw Spike Data\nthree",
    "compliance mtd in lower case\n=",
    "",
]

# Synthetic recipient lists.
RECIPIENTS = [
    "a@example.com",
    " a@example.com ,\tB@example.com\u00a0,a@example.com",
    "a@example.com;b@example.com,,\n",
    "  ",
    ",",
    "",
    None,
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_JULY_MONTH_INDEX = month_index(date(2025, 7, 1))
_AS_OF = date(2025, 7, 28)


def write_rows(path: Path, table: str, rows: Iterable[Sequence[object]]) -> None:
    """Write tuples as one Parquet file with the declared schema of ``table``."""
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write one Parquet file per input table into ``folder``."""
    rng = random.Random(seed)
    series = [
        (product, issue_type) for product in PRODUCTS for issue_type in ISSUE_TYPES
    ]
    lookup_keys = [*series, ("Nowhere", "Login")]
    product_lines = ["North", "North", "North", "", "South", None]
    run_dates = [
        date(2023, 2, 3),
        date(2024, 2, 29),
        date(2025, 1, 1),
        date(2025, 6, 30),
    ]
    run_dates += [date(2025, 7, day) for day in (1, 6, 7, 21, 28, 28)]
    rows_by_table = {
        "daily_issues": _generate_daily_rows(rng, series),
        "issue_csv_lines": _generate_csv_rows(),
        "products": zip([*PRODUCTS[:-1], "Unsold"], product_lines * 2),
        "issue_types": [
            (issue_type, None)
            for issue_type in ("Login", "Refund, <late>", "", "Unused")
        ],
        "base_rates": [(*key, rng.choice([0.0, 0.4, 2.5])) for key in lookup_keys[3:]],
        "spike_rules": [
            (
                rule_order,
                *rng.choice(lookup_keys),
                *_random_month(rng),
                rng.choice([0.0, 0.5, 1.0, 2.5]),
            )
            for rule_order in rng.sample(range(1000), 250)
        ],
        "alert_thresholds": [
            ("North", 1.25),
            ("South", None),
            ("", 3.1),
            ("Gone", 9.0),
        ],
        "monitor_runs": [
            (run_id, day, "manual") for run_id, day in enumerate(run_dates)
        ],
        "spike_reviews": [
            (
                n,
                *rng.choice(lookup_keys),
                date(*_random_month(rng), 9),
                rng.choice([True, False, None]),
            )
            for n in range(500)
        ],
        "narratives": [
            *(
                (
                    n + 40,
                    name,
                    _AS_OF,
                    f"{name}! Login?\xa0login.\r\nRefund, <late> is 2.5. Ends.",
                )
                for n, name in enumerate(PRODUCTS[-3:])
            ),
            (0, PRODUCTS[7], _AS_OF, "An attempt that a later, null one replaces."),
            *((n + 1, PRODUCTS[n], _AS_OF, text) for n, text in enumerate(NARRATIVES)),
            *(
                (n + 20, PRODUCTS[n], date(2025, 8, 1), text)
                for n, text in enumerate(NARRATIVES[::-1])
            ),
        ],
        "report_files": [
            ("runs/_hidden.txt", "Only reported", date(2025, 7, 21), ""),
            ("old.txt", PRODUCTS[-1], date(2025, 7, 21), "Last week."),
            *(
                (f"{n}.txt", PRODUCTS[n], _AS_OF, text)
                for n, text in enumerate(REPORT_TEXTS)
            ),
        ],
        "subscriptions": [*zip(PRODUCTS, RECIPIENTS), ("Nowhere", "c@example.com")],
        "orders": [_random_order(rng) for _ in range(800)],
        "customer": [(1, "Retail"), (2, "retail"), (3, None), (4, "Retail")],
    }
    for table, rows in rows_by_table.items():
        write_rows(folder / f"{table}.parquet", table, rows)


def _generate_daily_rows(
    rng: random.Random, series: list[tuple[str, str]]
) -> list[tuple]:
    spike_patterns = [set(rng.sample(range(12), 3)) for _ in range(5)]
    counts = []
    for key in [
        *series,
        (None, "Login"),
        ("Atlas", None),
        ("Typeless", None),
        (None, None),
    ]:
        spike_months = rng.choice(spike_patterns) | {rng.randrange(3)}
        change_point = rng.randrange(90)
        for months_ago in range(-1, 31):
            level = (6 if months_ago in spike_months else 1) * (
                4 if months_ago > change_point else 1
            )
            for _ in range(rng.randint(0, 6)):
                day = month_start(_JULY_MONTH_INDEX - months_ago) + timedelta(
                    rng.randrange(31)
                )
                count = rng.choice([None, -1, 0, *[level * 2, level * 3] * 4])
                counts.append((day, *key, count))
    counts += [
        (month_start(_JULY_MONTH_INDEX - months_ago), "Flat", "Login", 5)
        for months_ago in range(1, 31)
    ]
    counts += [
        (
            month_start(_JULY_MONTH_INDEX - months_ago),
            "Giant",
            "Login",
            2_000_000_000 + (months_ago % 3 if months_ago else 9),
        )
        for months_ago in range(31)
        for _ in range(3)
    ]
    counts += [
        (date(2025, 7, 2), "Flat", "Login", 500),
        (date(2025, 8, 1), "Atlas", "Login", 90),
        (date(2025, 5, 1), "Atlas", "Login", 2),
        (date(2025, 7, 30), "Too new", "Login", 40),
        (date(2025, 3, 2), "Uncounted", "Login", None),
        (date(1970, 1, 1), "Ancient", "Login", 3),
        (date(2035, 7, 4), "Future", "Login", 3),
        (None, "Undated", "Login", 3),
        (None, "Atlas", "Login", 3),
        *[(date(2025, 7, 3), PRODUCT, ISSUE_TYPE, 2)] * 2,
        (None, PRODUCT, ISSUE_TYPE, None),
        (date(2025, 7, 3), PRODUCT.lower(), ISSUE_TYPE, 2),
    ]
    rows = [(*row, _random_load_time(rng, row[0])) for row in counts]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _random_load_time(rng: random.Random, issue_date: date | None) -> datetime:
    delay_days = rng.choice([0, 0, 0, 0, 1, 12, 70])
    time_of_day = rng.choice(
        [time(0), time(18), time(18, 0, 30), time(23, 59, 59, 999_999)]
    )
    return datetime.combine(
        min(issue_date or _AS_OF, date(2025, 9, 1)) + timedelta(delay_days), time_of_day
    )


def _generate_csv_rows() -> Iterator[tuple]:
    files = [
        ("b.csv", 29, CSV_LINES),
        ("c.csv", 28, CSV_LINES[::2]),
        ("a.csv", 29, CSV_LINES[6:]),
    ]
    rows = [
        (name, datetime(2025, 7, day), line)
        for name, day, file_lines in files
        for line in file_lines
    ]
    return ((line_id, *row) for line_id, row in enumerate(rows))


def _random_month(rng: random.Random) -> tuple[int, int]:
    first_day = month_start(_JULY_MONTH_INDEX - rng.randrange(-1, 15))
    return first_day.year, first_day.month


def _random_order(rng: random.Random) -> tuple:
    ordered_at = datetime(2000, 2, 29, 23, 59) - timedelta(days=rng.randrange(620))
    return (
        rng.choice([1, 1, 2, 3, 4, 99, None]),
        rng.choice([ordered_at] * 9 + [None]),
        rng.choice(["High", "Low", None]),
    )
