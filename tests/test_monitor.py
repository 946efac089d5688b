"""Tests for the monitor's calculations on hand-built series, and invariants that hold for any input."""

from __future__ import annotations

import random
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from spikewatch import MonitorSettings, mtd_analysis, mtd_analysis_of_facts
from spikewatch.functions.months import month_index
from spikewatch.functions.rounding import round_half_away, round_half_even
from spikewatch.operators import daily as selections
from spikewatch.operators import run_calendar, triage, warehouse
from spikewatch.operators.replay import alert_changes, replay_mtd
from spikewatch.settings import DEFAULT_SETTINGS
from spikewatch.sources.tables import read_daily
from tests.support import (
    AS_OF,
    BASELINE_COUNTS,
    assert_same_rows,
    index_by_key,
    make_daily_df,
    monthly_rows,
    records,
)

MID_MARCH = date(2024, 3, 15)
SCALED_BASELINE_COUNTS = [count * 500 for count in BASELINE_COUNTS]

# Product -> (monthly counts, newest first; expected mean, stddev, z-score, percent above mean, severity).
CASES = {
    "normal": ([13, *BASELINE_COUNTS], 10.0, 2.0, 1.5, 30.0, None),
    "at_2": ([14, *BASELINE_COUNTS], 10.0, 2.0, 2.0, 40.0, "ELEVATED"),
    "at_3": ([16, *BASELINE_COUNTS], 10.0, 2.0, 3.0, 60.0, "HIGH"),
    "at_5": ([20, *BASELINE_COUNTS], 10.0, 2.0, 5.0, 100.0, "CRITICAL"),
    "drop": ([2, *BASELINE_COUNTS], 10.0, 2.0, -4.0, -80.0, None),
    "under_2": ([6996, *SCALED_BASELINE_COUNTS], 5000.0, 1000.0, 2.0, 39.9, None),
    "under_3": ([7996, *SCALED_BASELINE_COUNTS], 5000.0, 1000.0, 3.0, 59.9, "HIGH"),
    "flat": ([100, *[10] * 18], 10.0, 0.0, 0.0, 900.0, None),
    "new": ([50], 0.0, 0.0, 0.0, 0.0, None),
    "sparse": ([10, 18], 1.0, 4.24, 2.12, 900.0, "ELEVATED"),
    "retired": ([*[None] * 19, 99], 0.0, 0.0, 0.0, 0.0, None),
    "tie": ([17, *[16] * 18], 16.0, 0.0, 0.0, 6.2, None),
}


@pytest.fixture(scope="module")
def march(spark):
    current_month = month_index(MID_MARCH)
    rows = [
        row
        for name, case in CASES.items()
        for row in monthly_rows(name, case[0], current_month)
    ]
    rows += monthly_rows("late", [10, *BASELINE_COUNTS], current_month)
    rows += [
        (date(2024, 3, 10), "late", "x", 10),
        (date(2024, 3, 20), "late", "x", 500),
    ]
    return make_daily_df(spark, rows)


@pytest.fixture(scope="module")
def march_scores(march):
    return index_by_key(
        triage.with_severity(mtd_analysis(march, MID_MARCH)), "product", "window_days"
    )


@pytest.mark.parametrize("window", [7, 14])
@pytest.mark.parametrize("product", CASES)
def test_scores_match_expected_values(march_scores, product, window):
    counts, *expected = CASES[product]
    row = march_scores[product, window]
    metric_columns = ["hist_mean", "hist_std", "z_score", "pct_above_mean", "severity"]
    assert row["current_count"] == (counts[0] or 0)
    assert [row[name] for name in metric_columns] == expected
    assert row["is_spike"] == (row["severity"] is not None)


def test_windows_are_cumulative_and_ignore_later_rows(march_scores):
    scores_by_window = {
        days: row for (product, days), row in march_scores.items() if product == "late"
    }
    assert {days: row["current_count"] for days, row in scores_by_window.items()} == {
        7: 10,
        14: 20,
    }
    assert {days: row["severity"] for days, row in scores_by_window.items()} == {
        7: None,
        14: "CRITICAL",
    }


def test_top_normal_can_rank_across_all_products(march):
    scores_df = mtd_analysis(march, MID_MARCH).withColumn("company", F.lit("all"))
    rows_by_rank = index_by_key(
        triage.top_normal(scores_df, 5, by=["company"]), "normal_rank"
    )
    ranking = [
        (rows_by_rank[rank]["product"], rows_by_rank[rank]["window_days"])
        for rank in sorted(rows_by_rank)
    ]
    assert ranking == [
        ("under_2", 7),
        ("under_2", 14),
        ("flat", 7),
        ("flat", 14),
        ("new", 7),
    ]


def test_insights_use_observed_months_and_repeat_current_month(march):
    monthly_df = warehouse.monthly_facts(warehouse.stage_daily(march))
    rows = records(
        warehouse.insights(monthly_df, mtd_analysis(march, MID_MARCH), MID_MARCH)
    )
    current = {row["product"]: row for row in rows if row["month_label"] == "Mar 2024"}
    history = {
        name: [row[column] for column in warehouse.HISTORY_COLUMNS]
        for name, row in current.items()
    }
    assert len(rows) == 194 + 12
    assert history["normal"] == [10.0, 2.0, 15, 5]
    assert history["sparse"] == [18.0, None, 18, 18]
    assert history["new"] == [None] * 4
    assert {name for name in current if not current[name]["is_above_1std"]} == {
        "drop",
        "new",
        "sparse",
    }


def test_staging_casts_string_dates_and_rounds_fractional_counts(spark):
    raw_df = spark.createDataFrame(
        [("2024-03-01", "a", "x", count) for count in (2.5, 2.7, 3.5)],
        "issue_date STRING, product STRING, issue_type STRING, issue_count DOUBLE",
    )
    staged_rows = records(warehouse.stage_daily(raw_df))
    assert sorted(row["issue_count"] for row in staged_rows) == [2, 3, 4]
    assert {row["issue_date"] for row in staged_rows} == {date(2024, 3, 1)}


def test_active_windows_for_each_day_of_month(spark):
    days = [date(2024, 1, day) for day in range(1, 32)]
    expected = [(day,) for day in range(1, 7)]
    expected += [(7,)] * 7 + [(7, 14)] * 7 + [(7, 14, 21)] * 7 + [(7, 14, 21, 28)] * 4
    runs_df = spark.createDataFrame([(day,) for day in days * 2], "run_date DATE")
    assert [DEFAULT_SETTINGS.active_windows(day) for day in days] == expected
    assert sorted(map(tuple, run_calendar.active_windows(runs_df).collect())) == [
        (day, window) for day, windows in zip(days, expected) for window in windows
    ]


def test_stddev_and_spike_flag_are_exact_for_large_counts(spark):
    offset, scale = 10**15, 10**12
    rows = [
        *monthly_rows("shifted", [count + offset for count in (14, *BASELINE_COUNTS)]),
        *monthly_rows("negative", [count - offset for count in (14, *BASELINE_COUNTS)]),
        *monthly_rows("flat", [offset + 9, *[offset] * 18]),
        *monthly_rows("tied", [count * scale for count in (14, *BASELINE_COUNTS)]),
        *monthly_rows(
            "one short", [14 * scale - 1, *(count * scale for count in BASELINE_COUNTS)]
        ),
    ]
    scores = index_by_key(
        mtd_analysis(make_daily_df(spark, rows), date(2025, 7, 7)), "product"
    )
    assert {
        name: (row["hist_std"], row["is_spike"]) for name, row in scores.items()
    } == {
        "shifted": (2.0, True),
        "negative": (2.0, True),
        "flat": (0.0, False),
        "tied": (2.0 * scale, True),
        "one short": (2.0 * scale, False),
    }


def test_z_score_at_threshold_is_spike_despite_floating_point_error(spark):
    history, current = [37, *[32] * 24], 35
    settings = MonitorSettings(windows=(7,), history_months=len(history), threshold=2.8)
    assert (statistics.mean(history), statistics.stdev(history)) == (32.2, 1)
    assert current - 32.2 < settings.threshold
    daily_df = make_daily_df(spark, monthly_rows("a", [current, *history]))
    assert mtd_analysis(daily_df, AS_OF, settings).first().is_spike


def test_one_month_of_history_never_flags_spike(spark):
    settings = MonitorSettings(windows=(7,), history_months=1)
    (row,) = records(
        mtd_analysis(make_daily_df(spark, monthly_rows("a", [90, 3])), AS_OF, settings)
    )
    assert (row["hist_mean"], row["hist_std"], row["z_score"], row["is_spike"]) == (
        3,
        0,
        0,
        False,
    )


def test_fractional_counts_are_rejected(march):
    with pytest.raises(TypeError, match="whole numbers"):
        mtd_analysis(march.withColumn("issue_count", F.lit(0.5)), MID_MARCH)


def test_round_half_even_and_round_half_away(spark):
    values_df = spark.createDataFrame(
        [(0.125,), (0.135,), (-0.125,), (-0.001,), (1.005,)], "x DOUBLE"
    )
    rounded = values_df.select(
        round_half_even("x", 2), round_half_away("x", 2)
    ).collect()
    assert [repr(half_even) for half_even, _ in rounded] == [
        "0.12",
        "0.14",
        "-0.12",
        "0.0",
        "1.0",
    ]
    assert [half_away for _, half_away in rounded] == [0.13, 0.14, -0.13, 0.0, 1.0]


def test_scores_are_invariant_to_row_order_partitioning_and_split_counts(spark, march):
    rng, split_rows = random.Random(1), []
    for *key, count in march.collect():
        partial_count = rng.randint(-5, count)
        split_rows += [
            (*key, partial_count),
            (*key, count - partial_count),
            (*key, 0),
            (*key, None),
        ]
    rng.shuffle(split_rows)
    shuffled_df = make_daily_df(spark, split_rows).repartition(7)
    assert_same_rows(
        mtd_analysis(shuffled_df, MID_MARCH), mtd_analysis(march, MID_MARCH)
    )


def test_passing_known_series_does_not_change_scores(spark, awkward_tables):
    daily_df = read_daily(spark, awkward_tables)
    pruned_df = mtd_analysis(
        daily_df, AS_OF, known_series=selections.distinct_series(daily_df)
    )
    assert_same_rows(pruned_df, mtd_analysis(daily_df, AS_OF))


def test_scores_from_monthly_facts_match_daily_from_day_seven(spark, awkward_tables):
    daily_df = read_daily(spark, awkward_tables)
    monthly_df = warehouse.monthly_facts(warehouse.stage_daily(daily_df))
    assert_same_rows(
        mtd_analysis_of_facts(monthly_df, AS_OF), mtd_analysis(daily_df, AS_OF)
    )
    day_six = AS_OF.replace(day=6)
    with pytest.raises(ValueError, match=r"no sums over \[6\] days"):
        mtd_analysis_of_facts(monthly_df, day_six)
    assert_same_rows(
        mtd_analysis_of_facts(monthly_df, day_six, daily=daily_df),
        mtd_analysis(daily_df, day_six),
    )


def test_replay_matches_point_in_time_analysis(spark, awkward_tables):
    daily_df = read_daily(spark, awkward_tables)
    run_dates = [date(2024, 12, 31), date(2025, 1, 4)]
    replayed_rows = records(replay_mtd(daily_df, run_dates))
    for run_date in run_dates:
        single_run_df = mtd_analysis(
            daily_df.filter(F.col("issue_date") <= run_date), run_date
        )
        expected = [{"run_date": run_date, **row} for row in records(single_run_df)]
        assert_same_rows(
            [row for row in replayed_rows if row["run_date"] == run_date], expected
        )


def test_alert_changes_across_month_boundary(spark):
    rows = [
        *monthly_rows("was", [10, 30, *BASELINE_COUNTS]),
        *monthly_rows("is", [30, 10, *BASELINE_COUNTS]),
    ]
    changes_df = alert_changes(
        make_daily_df(spark, rows), date(2025, 6, 30), date(2025, 7, 3)
    )
    assert {row["product"]: row["alert_change"] for row in records(changes_df)} == {
        "was": "cleared",
        "is": "new",
    }


def test_filters_by_series_and_mtd_window(spark):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1)]
    rows = [(day, product, "x", 1) for day in days for product in ("a", "A", None)]
    series_df = selections.filter_series(
        make_daily_df(spark, rows), product="a", issue_type="x"
    )

    def get_dates_in_window(window_days):
        filtered_df = selections.filter_mtd_window(
            series_df, date(2024, 2, 10), window_days
        )
        return sorted(row["issue_date"] for row in records(filtered_df))

    assert get_dates_in_window(28) == days[1:2]
    assert get_dates_in_window(31) == days[1:3]


@pytest.mark.parametrize(
    "wrong",
    [
        {"keys": ()},
        {"windows": ()},
        {"windows": (7, 7)},
        {"windows": (32,)},
        {"history_months": 0},
        {"threshold": 0},
        {"threshold": float("nan")},
    ],
)
def test_settings_are_validated(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        MonitorSettings(**wrong)
