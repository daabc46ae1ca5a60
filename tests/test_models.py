"""Test models against brute-force references where an exact answer exists, and against held-out data otherwise."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from statistics import fmean, pvariance

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridloom.models import analogues, imputation, queries, report_kinds, robust, shapes
from gridloom.operators.history import get_readings
from gridloom.runtime import run_concurrently
from gridloom.schema import EMISSIONS, RENEWABLES, SLOT_KEY
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import READINGS_SQL, fetch_rows, group_by_first_column
from tests.builders import (
    TIME_LABELS,
    add_file,
    make_dataframe,
    march_date,
    make_report_file,
    make_report_text,
    make_fact_row,
)
from tests.compare import assert_rows, collect_sorted_rows, run_sql


def make_shape_df(spark, points, operator_ids=None):
    n = len(points)
    columns = {
        "source_id": range(n),
        "report_date": [march_date(1)] * n,
        "operator_id": operator_ids or [1] * n,
    }
    return spark.createDataFrame(
        pa.table(columns | {"shape": [list(map(float, point)) for point in points]})
    )


def copy_with_replacements(data_dir, output_dir, replacements: str) -> str:
    add_file(
        output_dir,
        "grid_history",
        run_sql(f"SELECT * REPLACE ({replacements}) FROM grid_history", data_dir),
    )
    return str(output_dir)


def assert_nearest_neighbors(result_df, days, points):
    neighbors_by_key = group_by_first_column(
        ((row[0], row[1]), *row[2:]) for row in collect_sorted_rows(result_df)
    )
    index_by_key = {day[:2]: i for i, day in enumerate(days)}
    for i, (*key, operator_id) in enumerate(days):
        distances = np.linalg.norm(points - points[i], axis=1)
        candidates = [
            j for j, day in enumerate(days) if day[2] == operator_id and j != i
        ]
        matches = [index_by_key[row[2:4]] for row in neighbors_by_key[tuple(key)]]
        assert len(set(matches)) == len(matches) and set(matches) <= set(candidates)
        assert distances[matches] == pytest.approx(np.sort(distances[candidates])[:5])
        assert [row[4] for row in neighbors_by_key[tuple(key)]] == pytest.approx(
            distances[matches]
        )


def test_similar_days_are_nearest_neighbors(spark, medium_dir):
    assert_nearest_neighbors(
        queries.similar_load_days(spark, medium_dir),
        *brute_force.expected_shapes(medium_dir),
    )


def test_exact_search_handles_multiple_cells_duplicates_and_small_operators(spark):
    points = np.random.default_rng(0).normal(size=(300, 3))
    points[:100] = points[0]
    points[100] += 50
    operator_ids = [1] * 296 + [2, 2, 2, 3]
    result_df = analogues.find_similar_days(
        make_shape_df(spark, points, operator_ids), cell_size=40, recall=1
    )
    assert_nearest_neighbors(
        result_df,
        [(i, march_date(1), operator_id) for i, operator_id in enumerate(operator_ids)],
        points,
    )


def test_approximate_search_maintains_recall_at_near_linear_cost(
    spark, medium_dir, monkeypatch
):
    real_shapes = brute_force.expected_shapes(medium_dir)[1]
    original_nearest = analogues._nearest
    comparisons = {}
    for n_days in (1500, 6000):
        counter = spark.sparkContext.accumulator(0)

        def counting_nearest(k, query_rows, candidate_rows, counter=counter):
            counter.add(len(query_rows) * len(candidate_rows))
            return original_nearest(k, query_rows, candidate_rows)

        monkeypatch.setattr(
            analogues,
            "_nearest",
            lambda k, query_rows, candidate_rows: counting_nearest(
                k, query_rows, candidate_rows
            ),
        )
        points = np.random.default_rng(0).multivariate_normal(
            real_shapes.mean(axis=0), np.cov(real_shapes.T), n_days
        )
        neighbors = analogues.find_similar_days(
            make_shape_df(spark, points), cell_size=256
        ).toArrow()
        squared_norms = (points**2).sum(axis=1)
        kth_distances = np.sqrt(
            np.partition(
                squared_norms[:, None] + squared_norms - 2 * points @ points.T, 5
            )[:, 5]
        )
        assert len(neighbors) == 5 * n_days
        assert (
            neighbors["distance"].to_numpy()
            <= kth_distances[neighbors["source_id"]] + 1e-9
        ).mean() >= 0.9
        comparisons[n_days] = counter.value
    assert comparisons[6000] <= 5 * comparisons[1500]


def run_kmeans_with_restarts(points, k=6):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(200):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_clustering_is_deterministic_and_converges_to_low_inertia(
    spark, medium_dir, store_dir
):
    result, rerun_result = run_concurrently(
        spark,
        lambda: collect_sorted_rows(
            queries.load_shape_clusters(spark, medium_dir, store_dir)
        ),
        lambda: collect_sorted_rows(queries.load_shape_clusters(spark, medium_dir)),
    )
    assert_rows(result, rerun_result)
    days, points = brute_force.expected_shapes(medium_dir)
    assert [row[:2] for row in result] == [day[:2] for day in days]
    labels = np.array([row[2] - 1 for row in result])
    reported_distances = np.array([row[3] for row in result])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (np.diff(np.bincount(labels)) <= 0).all()
    assert reported_distances == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (reported_distances**2).sum() <= 1.5 * run_kmeans_with_restarts(points)
    stored_centroids = collect_sorted_rows(
        Warehouse(spark, store_dir).table("shape_centres").read(),
        "cluster_no",
        "centre",
    )
    assert np.array([centroid for _, centroid in stored_centroids]) == pytest.approx(
        centroids
    )


def test_clustering_converges_after_trial_hits_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(shapes, "_TRIAL_STEPS", 1)
    points = np.random.default_rng(0).random((400, 1)) * np.ones(24)
    assignments_df, centroids_df = shapes.cluster_shapes(
        make_shape_df(spark, points), restarts=1
    )
    distances = np.linalg.norm(
        points[:, None]
        - [row[1] for row in collect_sorted_rows(centroids_df, "cluster_no", "centre")],
        axis=2,
    )
    assert (
        distances.argmin(axis=1) + 1
        == [row[2] for row in collect_sorted_rows(assignments_df)]
    ).mean() >= 0.99


def test_emission_rate_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(robust, "LOSS_TOLERANCE", -1)
    monkeypatch.setattr(robust, "_PATIENCE", 1)
    rows = [
        make_fact_row(1, march_date(1), slot, natgas_mw=slot + 1, natgas_co2=slot**2)
        for slot in range(3)
    ]
    with pytest.raises(ArithmeticError):
        robust.fit_gas_emission_rates(make_dataframe(spark, "grid_history", rows))


def test_few_distinct_shapes_give_few_clusters_and_no_components(spark):
    shapes_df = make_shape_df(
        spark, [np.full(24, level) for level in (3, 1, 1, 1, 2, 2)]
    )
    assert [
        row[2:] for row in collect_sorted_rows(shapes.cluster_shapes(shapes_df)[0])
    ] == [(cluster_no, 0) for cluster_no in (3, 1, 1, 1, 2, 2)]
    assert shapes.compute_principal_components(shapes_df).isEmpty()


def test_principal_components_match_eigendecomposition(spark, medium_dir):
    days, points = brute_force.expected_shapes(medium_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T))
    expected = []
    for component_no in (1, 2, 3):
        loadings = eigenvectors[:, -component_no] * np.sign(
            max(eigenvectors[:, -component_no], key=abs)
        )
        expected += [
            (
                component_no,
                hour,
                len(days),
                eigenvalues[-component_no] / eigenvalues.sum(),
                loadings[hour],
            )
            for hour in range(24)
        ]
    assert_rows(queries.load_shape_components(spark, medium_dir).collect(), expected)


def test_sigma_clipping_keeps_error_at_exactly_three_stddevs(spark):
    series = {1: [0] * 9 + [7], 2: [0] * 10 + [7]}
    rows = [
        make_fact_row(
            source_id, march_date(1), slot, demand_actual=0, demand_houraf=error
        )
        for source_id, errors in series.items()
        for slot, error in enumerate(errors)
    ]
    clipped_df = robust.compute_clipped_errors(
        make_dataframe(spark, "grid_history", rows)
    )
    assert_rows(
        clipped_df.collect(), [(1, 10, 10, 0, 0.7, 2.1), (2, 11, 10, 1, 0.0, 0.0)]
    )


def test_level_shifts_match_brute_force(spark, medium_dir):
    def split_into_segments(days):
        levels = [level for _, level in days]
        candidate_splits = range(3, len(days) - 2)
        best_split = min(
            candidate_splits,
            key=lambda k: sum(
                len(side) * pvariance(side) for side in (levels[:k], levels[k:])
            ),
            default=None,
        )
        if (
            best_split
            and abs(fmean(levels[:best_split]) - fmean(levels[best_split:]))
            > fmean(levels) / 10
        ):
            return split_into_segments(days[:best_split]) + split_into_segments(
                days[best_split:]
            )
        return [(days[0][0], days[-1][0], len(days), fmean(levels))]

    sql = f"SELECT source_id, report_date, avg(demand_actual) FROM {READINGS_SQL} WHERE demand_actual > 0"
    days_by_source = group_by_first_column(
        fetch_rows(
            f"{sql} GROUP BY ALL HAVING count(*) >= 240 ORDER BY ALL", medium_dir
        )
    )
    expected = [
        (source_id, *segment)
        for source_id, days in days_by_source.items()
        for segment in split_into_segments(days)
    ]
    assert_rows(queries.demand_level_shifts(spark, medium_dir).collect(), expected)


def test_level_shifts_pick_earliest_tied_split_and_ignore_exactly_ten_percent(spark):
    series = {1: [100, 100, 100, 150, 200, 200, 200], 2: [95, 95, 95, 105, 105, 105]}
    rows = [
        make_fact_row(source_id, march_date(day), slot, demand_actual=level)
        for source_id, levels in series.items()
        for day, level in enumerate(levels, 1)
        for slot in range(240 + day)
    ]
    segments_df = robust.detect_level_shifts(
        make_dataframe(spark, "grid_history", rows)
    )
    assert collect_sorted_rows(
        segments_df, "source_id", "day(first_date)", "n_days"
    ) == [(1, 1, 3), (1, 4, 4), (2, 1, 6)]


def test_emission_rate_loss_is_within_tolerance_of_brute_force_optimum(spark):
    rng = np.random.default_rng(0)
    gas_mw = rng.integers(1, 5000, 80)
    points_by_operator = {
        1: (
            gas_mw,
            np.where(rng.random(80) < 0.2, -999, gas_mw * 0.4 + rng.normal(size=80)),
        ),
        2: (
            np.append(gas_mw[:40] % 9 + 1000, 2**31 - 1),
            np.append(gas_mw[:40] % 7, 5),
        ),
        3: (gas_mw % 2 + 1, rng.standard_cauchy(80) * 100),
        4: (gas_mw, np.full(80, 7)),
        5: (np.array([1, 2]), np.array([-(2**31), 2**31 - 1])),
        6: (np.array([5, 5]), np.array([1, 2])),
    }
    rows = [
        make_fact_row(
            operator_id,
            march_date(1),
            slot,
            operator_id=operator_id,
            natgas_mw=int(x),
            natgas_co2=int(y),
        )
        for operator_id, points in points_by_operator.items()
        for slot, (x, y) in enumerate(zip(*points))
    ]
    fits = collect_sorted_rows(
        robust.fit_gas_emission_rates(make_dataframe(spark, "grid_history", rows))
    )
    assert [fit[0] for fit in fits] == [1, 2, 3, 4, 5]
    for operator_id, n_readings, slope, intercept, loss in fits:
        x, y = (
            np.trunc(values).astype(float) for values in points_by_operator[operator_id]
        )
        pairs = [(i, j) for i, j in combinations(range(len(x)), 2) if x[i] != x[j]]
        best_loss = min(
            np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
            for i, j in pairs
        )
        assert n_readings == len(x)
        assert loss == pytest.approx(np.abs(y - intercept - slope * x).mean(), abs=1e-5)
        assert loss <= best_loss + max(0.01 * best_loss, 0.01)


def run_with_leakage_check(
    spark, query, data_dir, perturbed_dir, *prediction_cols
) -> pd.DataFrame:
    """Run a query and check for data leakage: perturbing held-out values must not change its predictions."""
    result_pdf, perturbed_pdf = run_concurrently(
        spark,
        lambda: query(spark, data_dir).toArrow().to_pandas(),
        lambda: query(spark, perturbed_dir).toArrow().to_pandas(),
    )
    columns = [*SLOT_KEY, *prediction_cols]
    assert np.isfinite(result_pdf[list(prediction_cols)]).all(axis=None)
    assert_rows(
        result_pdf[columns].itertuples(index=False),
        perturbed_pdf[columns].itertuples(index=False),
    )
    return result_pdf


def test_corrected_forecast_outperforms_published_forecast(spark, medium_dir, tmp_path):
    holdout_condition = """(source_id, report_date) IN (
        SELECT (source_id, unnest(list_sort(list(DISTINCT report_date))[-2:])) FROM grid_history
        GROUP BY source_id HAVING count(DISTINCT report_date) >= 7)"""
    perturbed_dir = copy_with_replacements(
        medium_dir,
        tmp_path,
        f"demand_actual + IF({holdout_condition}, demand_actual // 9, 0) AS demand_actual",
    )
    pdf = run_with_leakage_check(
        spark,
        queries.corrected_day_ahead_forecast,
        medium_dir,
        perturbed_dir,
        "predicted_mw",
    )
    corrected_mape, published_mape = (
        (pdf[name] / pdf.demand_actual - 1).abs().mean()
        for name in ("predicted_mw", "demand_dayaf")
    )
    assert len(pdf) >= 2000 and corrected_mape <= 0.6 * published_mape


def test_prediction_intervals_are_narrow_with_90_percent_coverage(
    spark, medium_dir, tmp_path
):
    perturbed_dir = copy_with_replacements(
        medium_dir,
        tmp_path,
        "demand_actual * IF(day_no % 5 = 0, 2, 1) AS demand_actual",
    )
    pdf = run_with_leakage_check(
        spark,
        queries.demand_forecast_intervals,
        medium_dir,
        perturbed_dir,
        "low_mw",
        "high_mw",
    )
    assert 0.87 <= pdf.demand_actual.between(pdf.low_mw, pdf.high_mw).mean() <= 0.93
    assert ((pdf.high_mw - pdf.low_mw) / pdf.demand_houraf).between(0, 0.04).all()


def test_curtailment_estimates_outperform_mean_baseline(spark, medium_dir, tmp_path):
    perturbed_dir = copy_with_replacements(
        medium_dir,
        tmp_path,
        "solar_curtail_mw + IF(day_no % 5 = 0, 50, 0) AS solar_curtail_mw",
    )
    pdf = run_with_leakage_check(
        spark,
        queries.estimate_pending_curtailment,
        medium_dir,
        perturbed_dir,
        "estimated_mw",
    )
    assert (pdf.estimated_mw >= 0).all() and (
        pdf.actual_mw.isna() == (pdf.row_role == "pending")
    ).all()
    test_pdf = pdf[pdf.row_role == "test"].merge(
        run_sql(f"FROM {READINGS_SQL}", medium_dir).to_pandas(), on=SLOT_KEY
    )
    actual = test_pdf.actual_mw / test_pdf.demand_actual
    estimated = test_pdf.estimated_mw / test_pdf.demand_actual
    assert ((estimated - actual) ** 2).mean() <= 0.8 * actual.var()


def test_curtailment_risk_meets_midday_auc_threshold(spark, medium_dir, tmp_path):
    perturbed_dir = copy_with_replacements(
        medium_dir,
        tmp_path,
        "solar_curtail_mw + IF(day_no % 5 = 0, 50, 0) AS solar_curtail_mw",
    )
    pdf = run_with_leakage_check(
        spark, queries.solar_curtailment_risk, medium_dir, perturbed_dir, "risk"
    )
    assert pdf.risk.between(0, 1).all()
    midday_pdf = pdf[pdf.hour_no.between(10, 14)]
    margins = np.subtract.outer(
        midday_pdf.risk[midday_pdf.curtailed].to_numpy(),
        midday_pdf.risk[~midday_pdf.curtailed].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.8


def test_curtailment_risk_does_not_use_measures_from_last_hour(
    spark, medium_dir, tmp_path
):
    perturbed_dir = copy_with_replacements(
        medium_dir,
        tmp_path,
        "IF(day_no % 5 = 0 AND hour_no >= 11, 0, solar_mw) AS solar_mw",
    )
    run_with_leakage_check(
        spark,
        lambda *args: queries.solar_curtailment_risk(*args).filter("hour_no < 12"),
        medium_dir,
        perturbed_dir,
        "risk",
    )


def test_imputation_recovers_masked_evening_demand(spark, medium_dir, tmp_path):
    mask_condition = "day_no % 4 = 0 AND hour_no BETWEEN 16 AND 21"
    masked_dir = copy_with_replacements(
        medium_dir,
        tmp_path,
        f"IF({mask_condition}, NULL, demand_actual) AS demand_actual",
    )
    ground_truth_pdf = run_sql(
        f"FROM {READINGS_SQL} WHERE {mask_condition} AND demand_actual > 0", medium_dir
    ).to_pandas()
    pdf = ground_truth_pdf.merge(
        queries.impute_missing_demand(spark, masked_dir).toArrow().to_pandas(),
        on=SLOT_KEY,
    )
    assert len(pdf) == len(ground_truth_pdf)
    assert (pdf.imputed_mw / pdf.demand_actual - 1).abs().mean(skipna=False) <= 0.02


def test_imputation_requires_only_one_reading_per_source(spark):
    observed_df = get_readings(
        make_dataframe(
            spark,
            "grid_history",
            [make_fact_row(1, march_date(1), 0, demand_actual=40)],
        )
    )
    missing_df = get_readings(
        make_dataframe(
            spark,
            "grid_history",
            [
                make_fact_row(1, march_date(5), 200),
                make_fact_row(2, march_date(5), 200),
            ],
        )
    )
    assert_rows(
        collect_sorted_rows(
            imputation.impute_demand(observed_df, missing_df), "source_id", "imputed_mw"
        ),
        [(1, 40.0), (2, None)],
    )


def test_report_kinds_are_classified_from_content(spark, medium_dir):
    outcomes = Counter(
        row.kind == row.predicted_kind
        for row in queries.report_kind_from_content(spark, medium_dir).collect()
    )
    assert outcomes.total() >= 50 and outcomes[True] >= 0.95 * outcomes.total()


def test_classifier_distinguishes_files_differing_only_in_last_series(spark):
    rising_csv = make_report_text(6, TIME_LABELS[:4])
    flat_csv = rising_csv.replace("5001,5002,5003", "5000,5000,5000")
    rows = [
        make_report_file(1, march_date(1), EMISSIONS, csv_text=rising_csv),
        make_report_file(1, march_date(1), RENEWABLES, csv_text=flat_csv),
    ]
    features_df = report_kinds.extract_content_features(
        make_dataframe(spark, "report_files", rows * 3)
    )
    assert (
        report_kinds.predict_kinds(features_df, features_df)
        .filter("kind = predicted_kind")
        .count()
        == 6
    )


def test_predicted_kind_is_null_without_training_files(spark, small_dir):
    features_df = report_kinds.extract_content_features(
        read_table(spark, small_dir, "report_files")
    )
    assert set(
        collect_sorted_rows(
            report_kinds.predict_kinds(features_df.limit(0), features_df),
            "predicted_kind",
        )
    ) == {(None,)}


def test_injected_anomaly_ranks_first_for_its_source(spark, medium_dir, tmp_path):
    sql = "SELECT source_id, quantile_disc(report_date, 0.5) FROM grid_history GROUP BY 1 ORDER BY count(*) DESC"
    source_id, day = fetch_rows(sql, medium_dir)[0]
    anomaly_condition = f"source_id = {source_id} AND report_date = DATE '{day}'"
    scores_df = queries.unusual_grid_days(
        spark,
        copy_with_replacements(
            medium_dir,
            tmp_path,
            f"natgas_co2 * IF({anomaly_condition}, 10, 1) AS natgas_co2",
        ),
    )
    top_df = scores_df.filter(f"source_id = {source_id} AND source_rank = 1")
    assert collect_sorted_rows(top_df, "report_date", "main_trait") == [
        (day, "carbon_intensity")
    ]
