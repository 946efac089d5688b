"""Tests for fitted models: defining equations, holdout accuracy and data leakage."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spikewatch.functions.months import trailing_months
from spikewatch.learning import base_rates, forecast, incidents, shapes
from spikewatch.plans import learned
from spikewatch.plans.calibration_sql import VERDICTS
from spikewatch.sources.tables import read_daily, read_table
from tests.support import (
    AS_OF,
    JULY,
    assert_same_rows,
    index_by_key,
    counts_by_month,
    make_daily_df,
    monthly_rows,
    records,
    run_reference_sql,
)

BASELINE_MONTHS = range(JULY - 18, JULY)
MID_JULY = date(2025, 7, 14)
SHARE_COLUMNS = ["share_1", "share_2", "share_3", "share_4"]


def _proportional_fit(
    observed: dict[tuple[str, str], float],
) -> dict[tuple[str, str], float]:
    rates = np.array(list(observed.values()))
    groups = [pd.factorize(pd.Series(names))[0] for names in zip(*observed)]
    fitted = np.ones(len(rates))
    for group in groups * 2000:
        fitted *= (np.bincount(group, rates) / np.bincount(group, fitted))[group]
    return dict(zip(observed, fitted))


def _column_by_series(rows, column: str) -> dict:
    return {
        key: row[column]
        for key, row in index_by_key(rows, "product", "issue_type").items()
    }


def _fit_rates(spark, observed: dict[tuple[str, str], int]) -> dict:
    daily_df = make_daily_df(
        spark, [(AS_OF, *key, count) for key, count in observed.items()]
    )
    return _column_by_series(
        base_rates.fit_base_rates(daily_df, AS_OF, AS_OF), "fitted_rate"
    )


def test_base_rate_fit(spark, tables):
    series_counts = counts_by_month(tables, 31).items()
    totals = {
        key: sum(counts[month] for month in BASELINE_MONTHS)
        for key, counts in series_counts
    }
    observed = {key: total / 547 for key, total in totals.items() if total > 0}
    fitted_rows = records(learned.base_rate_fit(spark, tables))
    assert _column_by_series(fitted_rows, "observed_rate") == observed
    assert _column_by_series(fitted_rows, "fitted_rate") == pytest.approx(
        _proportional_fit(observed), rel=1e-5
    )


def test_exceeding_max_types_raises_instead_of_truncating(spark):
    daily_df = make_daily_df(
        spark, [(AS_OF, "a", issue_type, 1) for issue_type in "xyz"]
    )
    assert base_rates.fit_base_rates(daily_df, AS_OF, AS_OF, max_types=3).count() == 3
    with pytest.raises(ValueError, match="max_types"):
        base_rates.fit_base_rates(daily_df, AS_OF, AS_OF, max_types=2)


def test_base_rates_for_weakly_connected_chain_and_isolated_series(spark):
    # The product/issue type graph is acyclic, so the marginals force the fit to equal the observed rates.
    observed = {("island", "own"): 4}
    for n in range(6):
        observed |= {(f"p{n}", f"t{n}"): 1_000_000, (f"p{n}", f"t{n + 1}"): n + 1}
    assert _fit_rates(spark, observed) == pytest.approx(observed, rel=1e-5)


def test_base_rates_for_over_a_thousand_weakly_connected_types(spark):
    # Dense contingency tables are linked by one series each, so every table fits its own marginals independently.
    observed, expected = {}, {}
    for n in range(400):
        table = 1000 * np.random.default_rng(n).integers(1, 100, (3, 3))
        fitted = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
        for (product, issue_type), count in np.ndenumerate(table):
            key = (f"p{n}.{product}", f"t{n}.{issue_type}")
            observed[key], expected[key] = int(count), fitted[product, issue_type]
        observed[f"p{n}.0", f"t{n + 1}.1"] = expected[f"p{n}.0", f"t{n + 1}.1"] = (
            1 + n % 5
        )
    assert _fit_rates(spark, observed) == pytest.approx(expected, rel=1e-5)


def test_base_rates_for_densely_connected_types(spark):
    observed = {
        (f"p{p}", f"t{t}"): 5 + p * t % 7 for p in range(6) for t in range(5) if p != t
    }
    for n, type_pair in enumerate(combinations(range(30), 2)):
        observed |= {
            (f"pair{n}", f"t{issue_type}"): 1 + n * issue_type % 23
            for issue_type in type_pair
        }
    assert _fit_rates(spark, observed) == pytest.approx(
        _proportional_fit(observed), rel=1e-5
    )


def test_forecast_outperforms_run_rate_baseline(spark, medium_tables):
    forecast_pdf = learned.month_end_forecast(spark, medium_tables).toPandas()
    model_mae = (forecast_pdf.predicted_total - forecast_pdf.actual_total).abs().mean()
    baseline_mae = (
        (forecast_pdf.mtd_count * 31 / 14 - forecast_pdf.actual_total).abs().mean()
    )
    assert model_mae <= 0.5 * baseline_mae


def test_forecast_covers_all_series_without_leaking_future_data(spark, awkward_tables):
    rows = records(learned.month_end_forecast(spark, awkward_tables))
    for column, days in (("mtd_count", 14), ("actual_total", 31)):
        series_counts = counts_by_month(awkward_tables, days).items()
        assert _column_by_series(rows, column) == {
            key: counts[JULY] for key, counts in series_counts
        }
    assert all(
        row["mtd_count"] <= row["predicted_total"] < float("inf") for row in rows
    )

    history_df = read_daily(spark, awkward_tables).where(
        F.col("issue_date") <= MID_JULY
    )
    leak_free_predictions = _column_by_series(
        forecast.forecast_month_end(history_df, MID_JULY), "predicted_total"
    )
    assert (
        leak_free_predictions.items()
        < _column_by_series(rows, "predicted_total").items()
    )


def test_forecast_trains_on_old_history(spark):
    def predict_total(late_count: int) -> float:
        early_rows = monthly_rows("retired", range(10, 22), newest=JULY - 40)
        late_rows = [
            (day.replace(day=20), *key, late_count + n) for day, *key, n in early_rows
        ]
        daily_df = make_daily_df(
            spark, [*early_rows, *late_rows, *monthly_rows("new", [28])]
        )
        return _column_by_series(
            forecast.forecast_month_end(daily_df, MID_JULY), "predicted_total"
        )["new", "x"]

    assert predict_total(late_count=200) != pytest.approx(
        predict_total(late_count=0), rel=0.01
    )


def test_forecast_without_history_falls_back_to_run_rate(spark):
    daily_df = make_daily_df(spark, monthly_rows("new", [28]))
    assert forecast.forecast_month_end(
        daily_df, MID_JULY
    ).first().predicted_total == pytest.approx(62)


def test_classifier_meets_holdout_auc_and_brier_score_thresholds(spark, medium_tables):
    scored_pdf = learned.incident_classifier(spark, medium_tables).toPandas()
    positives, negatives = (
        scored_pdf.incident_probability[scored_pdf.is_incident == label]
        for label in (True, False)
    )
    prior_sql = f"SELECT avg(is_incident::INT) AS share FROM {VERDICTS} WHERE month < '2025-05-01'"
    prior = run_reference_sql(medium_tables, prior_sql)[0]["share"]
    brier_score = (
        (scored_pdf.incident_probability - scored_pdf.is_incident) ** 2
    ).mean()
    assert np.greater.outer(positives.to_numpy(), negatives.to_numpy()).mean() >= 0.88
    assert brier_score <= 0.55 * ((prior - scored_pdf.is_incident) ** 2).mean()


def test_classifier_does_not_leak_holdout_labels_or_future_counts(
    spark, awkward_tables
):
    scored_df = learned.incident_classifier(spark, awkward_tables)
    labels_sql = f"""
        SELECT product, issue_type, month AS review_month, is_incident
        FROM {VERDICTS} SEMI JOIN daily_issues USING (product, issue_type)
        WHERE month BETWEEN '2025-05-01' AND '2025-07-01'"""
    assert_same_rows(
        scored_df.drop("incident_probability"),
        run_reference_sql(awkward_tables, labels_sql),
    )

    through_may_df = read_daily(spark, awkward_tables).where(
        "issue_date <= DATE '2025-05-31'"
    )
    flipped_labels_df = read_table(spark, awkward_tables, "spike_reviews").withColumn(
        "is_incident", F.expr("is_incident != (review_month >= DATE '2025-05-01')")
    )
    leak_free_df = incidents.predict_incident_probabilities(
        through_may_df, flipped_labels_df, trailing_months(AS_OF, 3)
    )
    may_dfs = [
        df.where("review_month = DATE '2025-05-01'") for df in (scored_df, leak_free_df)
    ]
    assert _column_by_series(may_dfs[0], "incident_probability") == _column_by_series(
        may_dfs[1], "incident_probability"
    )


def test_classifier_handles_single_class_labels(spark, small_tables):
    reviews_df = read_table(spark, small_tables, "spike_reviews").where(
        "NOT is_incident"
    )
    daily_df = read_daily(spark, small_tables)
    months = trailing_months(AS_OF, 3)
    rows = records(
        incidents.predict_incident_probabilities(daily_df, reviews_df, months)
    )
    (probability,) = {row["incident_probability"] for row in rows}
    assert 0 < probability < 0.05


def test_clusters_are_compact_and_series_are_assigned_to_nearest_centroid(
    spark, medium_tables
):
    clusters_pdf = learned.month_shape_clusters(spark, medium_tables).toPandas()
    points = clusters_pdf[SHARE_COLUMNS].to_numpy()
    centroids = clusters_pdf.groupby("cluster_id")[SHARE_COLUMNS].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.995
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_cluster_shares(spark, awkward_tables):
    window_counts = [
        counts_by_month(awkward_tables, days) for days in (0, 7, 14, 21, 28)
    ]
    expected = {}
    for key in window_counts[0]:
        running_totals = [
            sum(counts[key][month] for month in BASELINE_MONTHS)
            for counts in window_counts
        ]
        if running_totals[-1] >= 50:
            expected[key] = list(np.diff(running_totals) / running_totals[-1])
    actual = index_by_key(
        learned.month_shape_clusters(spark, awkward_tables), "product", "issue_type"
    )
    assert {
        key: [row[name] for name in SHARE_COLUMNS] for key, row in actual.items()
    } == expected


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    daily_df = make_daily_df(
        spark, [*monthly_rows("a", [0, 60]), *monthly_rows("b", [0, 90])]
    )
    clustered_df = shapes.cluster_shapes(
        shapes.weekly_shares(daily_df, BASELINE_MONTHS)
    )
    assert [row["cluster_id"] for row in records(clustered_df)] == [0, 0]
