"""Test that models recover known patterns from a small synthetic dataset containing dirty rows."""

from __future__ import annotations

import math
from random import Random

import pytest

from gridloom.models import queries
from gridloom.runtime import run_concurrently
from gridloom.schema import EMISSIONS, RENEWABLES
from tests.builders import (
    TIME_LABELS,
    march_date,
    make_report_file,
    make_fact_row,
    write_tables,
)

MODEL_QUERIES = [
    queries.corrected_day_ahead_forecast,
    queries.demand_forecast_intervals,
    queries.estimate_pending_curtailment,
    queries.solar_curtailment_risk,
    queries.impute_missing_demand,
    queries.load_shape_components,
    queries.unusual_grid_days,
    queries.report_kind_from_content,
]


def true_demand(day: int, slot: int) -> int:
    """Return ground-truth demand: a flat base load plus an evening peak that is higher at weekends."""
    peak = 4000 if march_date(day).weekday() >= 5 else 2000
    return 10_000 + int(peak * math.exp(-(((slot - 228) / 18) ** 2)))


def make_synthetic_history() -> list[dict]:
    """Build history rows where the day-ahead forecast is 10% too high and solar above 3,000 MW is curtailed."""
    rng, rows = Random(0), []
    for day in range(1, 13):
        for slot in range(288):
            demand = true_demand(day, slot)
            solar = int(
                max(0, math.sin((slot - 72) * math.pi / 144)) * (3600 + 300 * (day % 4))
            )
            row = make_fact_row(
                1,
                march_date(day),
                slot,
                demand_actual=demand,
                solar_mw=solar,
                wind_mw=0,
                wind_curtail_mw=0.0,
            )
            row["demand_dayaf"] = int(1.1 * demand)
            row["demand_houraf"] = int(demand * rng.gauss(1, 0.004))
            row["solar_curtail_mw"] = (
                float(max(solar - 3000, 0)) if day < 12 else math.nan
            )
            row["imports_mw"] = 6000 if day == 7 else 1000
            rows.append(row)
    for row in rows[5 * 288 + 200 : 5 * 288 + 260]:
        row["demand_actual"] = None
    rows[400]["demand_dayaf"], rows[500]["solar_mw"], rows[1300]["wind_mw"] = (
        1,
        -999,
        None,
    )
    duplicates = [row | {"demand_actual": 1} for row in rows[::7]]
    sparse_source_rows = [
        make_fact_row(
            2,
            march_date(5),
            150,
            demand_actual=50,
            wind_curtail_mw=0.0,
            solar_curtail_mw=0.0,
        )
    ]
    return [
        *rows,
        *duplicates,
        *sparse_source_rows,
        make_fact_row(1, march_date(1), 0, interval_no=13, demand_actual=9),
    ]


def make_synthetic_reports() -> list[dict]:
    """Build two report kinds with six series each, with low and high relative variance. The last file is mislabeled."""
    base_by_spec = {EMISSIONS: 90_000, RENEWABLES: 0}
    files = [
        make_report_file(1, march_date(day), spec, base=base)
        for day in range(1, 6)
        for spec, base in base_by_spec.items()
    ]
    return [
        *files,
        make_report_file(1, march_date(6), EMISSIONS, TIME_LABELS[:200], base=0),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("planted")
    data_dir = write_tables(
        tmp_dir,
        grid_history=make_synthetic_history(),
        report_files=make_synthetic_reports(),
    )
    tables = run_concurrently(
        spark,
        *(
            lambda model=model: model(spark, data_dir).toArrow()
            for model in MODEL_QUERIES
        ),
    )
    return {model: table.to_pandas() for model, table in zip(MODEL_QUERIES, tables)}


def test_constant_forecast_bias_is_removed_on_last_two_days(results):
    pdf = results[queries.corrected_day_ahead_forecast]
    assert set(pdf.report_date) == {march_date(11), march_date(12)} and len(pdf) == 576
    assert pdf.predicted_mw.to_numpy() == pytest.approx(
        pdf.demand_actual.to_numpy(), rel=1e-3
    )


def test_prediction_interval_width_matches_injected_noise(results):
    pdf = results[queries.demand_forecast_intervals]
    assert ((pdf.high_mw - pdf.low_mw) / pdf.demand_houraf).mean() == pytest.approx(
        2 * 1.645 * 0.004, rel=0.1
    )


def test_unpublished_curtailment_is_estimated(results):
    pdf = results[queries.estimate_pending_curtailment]
    test_pdf = pdf[pdf.row_role == "test"]
    pending_pdf = pdf[pdf.row_role == "pending"]
    assert (
        test_pdf.estimated_mw - test_pdf.actual_mw
    ).abs().sum() <= 0.15 * test_pdf.actual_mw.sum()
    assert set(pending_pdf.report_date) == {
        march_date(12)
    } and pending_pdf.estimated_mw.max() == pytest.approx(600, abs=150)


def test_risk_separates_curtailed_slots_and_is_never_null(results):
    pdf = results[queries.solar_curtailment_risk]
    assert len(pdf) == 577 and pdf.risk.between(0, 1).all()
    assert ((pdf.risk > 0.5) == pdf.curtailed).mean() >= 0.97


def test_missing_evening_peak_is_imputed(results):
    pdf = (
        results[queries.impute_missing_demand]
        .query("source_id == 1")
        .sort_values(["hour_no", "interval_no"])
    )
    assert pdf.imputed_mw.tolist() == pytest.approx(
        [true_demand(6, slot) for slot in range(200, 260)], rel=0.01
    )


def test_two_distinct_shapes_yield_no_principal_components(results):
    assert results[queries.load_shape_components].empty


def test_import_surge_is_anomalous_but_data_gap_is_not(results):
    scores_pdf = (
        results[queries.unusual_grid_days]
        .query("source_id == 1")
        .set_index("report_date")
    )
    surge_day = scores_pdf.loc[march_date(7)]
    gap_day = scores_pdf.loc[march_date(6)]
    assert (surge_day.rank_no, surge_day.main_trait) == (1, "import_share")
    assert surge_day.score > 10 * gap_day.score


def test_days_are_ranked_by_descending_anomaly_score(results):
    scores_pdf = results[queries.unusual_grid_days].sort_values("rank_no")
    assert (
        scores_pdf.rank_no.tolist() == list(range(1, 14))
        and scores_pdf.score.is_monotonic_decreasing
    )


def test_mislabeled_report_is_detected(results):
    mismatched_pdf = results[queries.report_kind_from_content].query(
        "kind != predicted_kind"
    )
    assert list(zip(mismatched_pdf.report_date, mismatched_pdf.predicted_kind)) == [
        (march_date(6), "renewables")
    ]


def test_curtailment_estimates_are_zero_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        grid_history=[
            make_fact_row(1, march_date(1), 150, demand_actual=50, solar_mw=90)
        ],
    )
    assert [
        row.estimated_mw
        for row in queries.estimate_pending_curtailment(spark, data_dir).collect()
    ] == [0]
