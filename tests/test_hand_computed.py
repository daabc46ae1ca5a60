"""Check each analysis against hand-computed results, covering ties, midnight boundaries and exact thresholds."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import pytest

from gridloom.analytics.queries import storage_for_curtailment
from gridloom.catalog import JOBS
from gridloom.schema import EMISSIONS, SUPPLY
from tests import prefetch
from tests import builders as make
from tests.builders import TIME_LABELS, slot_timestamp, march_date
from tests.compare import assert_rows

DAY, NEXT_DAY = march_date(1), march_date(2)


class Case(NamedTuple):
    history: list[dict]
    columns: str
    expected: list[tuple]
    where: str = "true"
    tables: dict | None = None


def series(first_slot: int = 0, source_id: int = 1, **measures) -> list[dict]:
    """Build fact rows for consecutive slots, starting at `first_slot` relative to `DAY`.

    Each measure is either a list of per-row values or a scalar applied to every row.
    """
    n_rows = max(
        (len(values) for values in measures.values() if isinstance(values, list)),
        default=1,
    )
    columns = {
        name: values if isinstance(values, list) else [values] * n_rows
        for name, values in measures.items()
    }
    return [
        make.make_fact_row(
            source_id,
            DAY,
            first_slot + n,
            **{name: values[n] for name, values in columns.items()},
        )
        for n in range(n_rows)
    ]


def make_emissions(tonnes) -> dict:
    return dict.fromkeys(EMISSIONS.measures, 0) | {"imports_co2": tonnes}


def make_curtailment(mw) -> dict:
    return {"wind_curtail_mw": mw, "solar_curtail_mw": 0}


CASES = {
    "hourly_rollup": Case(
        series(10, demand_actual=[1, 2, 9], **make_curtailment([6, None, None]))
        + series(10, demand_actual=500),
        "hour_no, n_readings, n_pending, demand_actual, wind_curtail_mw",
        [(0, 2, 1, 1.5, 6.0), (1, 1, 1, 9.0, None)],
    ),
    "daily_peaks": Case(
        series(demand_actual=[8, 8, 2, None], demand_net=[1, 1, 5, 5]),
        "peak_mw, peak_time, net_peak_time, net_low_time, peak_shift_minutes, load_factor",
        [
            (
                8,
                slot_timestamp(DAY),
                slot_timestamp(DAY, 2),
                slot_timestamp(DAY),
                10,
                0.75,
            )
        ],
    ),
    "forecast_accuracy": Case(
        series(demand_actual=[10, 20, 0], demand_dayaf=[11, 13, 5]),
        "forecast, n_readings, bias_mw, mae_mw, rmse_mw, mape",
        [("day_ahead", 2, -3.0, 4.0, 5.0, 0.225)],
    ),
    "net_load_ramps": Case(
        series(285, demand_net=[0, 4, 8, 1]),
        "report_date, span_minutes, n_ramps, max_ramp_mw, max_start, min_ramp_mw, min_start",
        [(DAY, 5, 3, 4, slot_timestamp(DAY, 285), -7, slot_timestamp(DAY, 287))],
    ),
    "net_load_profile": Case(
        series(288, demand_actual=20, demand_net=list(range(1, 11))),
        "day_type, n_readings, mean_net_mw, net_p10, net_p50, net_p90",
        [("weekend", 10, 5.5, 1, 5, 9)],
    ),
    "load_duration_curve": Case(
        series(demand_actual=[12, 36, 24, 24]),
        "time_percent, level_mw, excess_mwh",
        [(25, 36, 0.0), (26, 24, 1.0), (75, 24, 1.0), (76, 12, 4.0)],
        where="time_percent IN (25, 26, 75, 76)",
    ),
    "coincident_peak": Case(
        series(demand_actual=[6, 9])
        + series(0, 2, demand_actual=[4, None])
        + series(1, 3, demand_actual=1),
        "source_id, peak_time, system_peak_mw, own_peak_mw, coincident_mw, peak_share",
        [
            (1, slot_timestamp(DAY), 10, 9, 6, 0.6),
            (2, slot_timestamp(DAY), 10, 4, 4, 0.4),
            (3, slot_timestamp(DAY), 10, 1, None, None),
        ],
    ),
    "top_net_load_slots": Case(
        series(demand_net=[3, 5, 7]) + series(0, 2, demand_net=2, wind_mw=4),
        "rank_no, slot_time, n_sources, net_mw, wind_mw",
        [
            (1, slot_timestamp(DAY, 2), 1, 7, None),
            (2, slot_timestamp(DAY), 2, 5, 4),
            (3, slot_timestamp(DAY, 1), 1, 5, None),
        ],
    ),
    "rolling_demand_trend": Case(
        series(-2, demand_actual=[6, 18, 36]) + series(6 * 288, demand_actual=24),
        "report_date, mean_mw, week_mean_mw, n_week_days, week_ratio, month_to_date_mwh",
        [
            (date(2024, 2, 29), 12.0, 12.0, 1, None, 2.0),
            (DAY, 36.0, 20.0, 2, None, 3.0),
            (march_date(7), 24.0, 30.0, 2, 2.0, 5.0),
        ],
    ),
    "energy_mix_rollup": Case(
        series(natgas_mw=36, imports_mw=-12)
        + series(0, 2, operator_id=2, natgas_mw=12, imports_mw=-12),
        "group_level, market_area, operator_id, energy_mwh, mix_share",
        [
            ("all", None, None, 4.0, 2.0),
            ("area", "unknown", None, 4.0, 2.0),
            ("operator", "unknown", 1, 3.0, 1.5),
            ("operator", "unknown", 2, 1.0, None),
        ],
        where="fuel = 'natgas_mw'",
    ),
    "carbon_intensity_hourly": Case(
        series(demand_actual=[12, 36, 99], **make_emissions([12, 0, None])),
        "n_readings, co2_tonnes, demand_mwh, tonnes_per_mwh",
        [(2, 1.0, 4.0, 0.25)],
    ),
    "cleanest_daily_window": Case(
        series(250, demand_actual=2, **make_emissions([39] + [1] * 37 + [0] * 5)),
        "report_date, window_start, window_intensity, day_intensity, n_windows",
        [(DAY, slot_timestamp(DAY, 251), 0.5, 1.0, 3)],
    ),
    "marginal_emission_factors": Case(
        series(276, demand_net=[0, 0], **make_emissions(0))
        + series(288, demand_net=[10, 30], **make_emissions([7, 17])),
        "hour_no, n_pairs, slope, r_squared",
        [(0, 2, 0.5, 1.0)],
    ),
    "curtailment_rate_monthly": Case(
        series(wind_mw=[36, -5, 50], **make_curtailment([12, -3, None])),
        "fuel, n_known, n_unknown, curtailed_mwh, produced_mwh, curtailment_rate",
        [("solar", 0, 3, None, None, None), ("wind", 2, 1, 1.0, 3.0, 0.25)],
    ),
    "curtailment_episodes": Case(
        series(
            287,
            battery_mw=[-1, 1, -1, None, -1],
            **make_curtailment([6, 18, None, 12, 0]),
        ),
        "episode_start, episode_end, n_slots, curtailed_mwh, peak_mw, n_charging",
        [
            (slot_timestamp(DAY, 287), slot_timestamp(NEXT_DAY), 2, 2.0, 18.0, 1),
            (slot_timestamp(NEXT_DAY, 2), slot_timestamp(NEXT_DAY, 2), 1, 1.0, 12.0, 0),
        ],
    ),
    "avoidable_emissions": Case(
        series(natgas_mw=12, natgas_co2=6, **make_curtailment([12, 48]))
        + series(0, 2, natgas_mw=12, natgas_co2=18, **make_curtailment(-1)),
        "curtailed_mwh, displaceable_mwh, gas_tonnes, avoidable_tonnes",
        [(5.0, 2.0, 2.5, 1.5)],
    ),
    "storage_for_curtailment": Case(
        series(-60, natgas_mw=12, **make_curtailment([30] * 60 + [None, 0, 0])),
        "month(month_start), power_mw, curtailed_mwh, charged_mwh, discharged_mwh, saved_share",
        [(2, 25, 150.0, 100.0, 0.0, 2 / 3), (2, 100, 150.0, 150.0, 0.0, 1.0)]
        + [(3, power_mw, 0.0, 0.0, 2.0, None) for power_mw in (25, 100)],
        where="power_mw < 400",
    ),
    "renewable_share_records": Case(
        series(286, demand_actual=4, renewable_mw=[1, 1, 1])
        + series(576, demand_actual=4, renewable_mw=5),
        "report_date, best_share, best_time, previous_share, previous_date",
        [
            (DAY, 0.25, slot_timestamp(DAY, 286), None, None),
            (march_date(3), 1.25, slot_timestamp(march_date(3)), 0.25, DAY),
        ],
    ),
    "battery_daily_cycles": Case(
        series(283, battery_mw=[-12, 0, None, 36, -12, 12]),
        "report_date, charged_mwh, discharged_mwh, n_reversals, depth_mwh",
        [(DAY, 2.0, 3.0, 2, 3.0), (NEXT_DAY, 0.0, 1.0, 0, 1.0)],
    ),
    "wind_diversity": Case(
        series(wind_mw=[1, 2, 7])
        + series(0, 2, wind_mw=[9, 5])
        + series(0, 3, wind_mw=[4, 4]),
        "source_id, n_readings, n_shared, correlation",
        [(1, 3, 2, -1.0), (2, 2, 2, -1.0), (3, 2, 2, None)],
    ),
    "history_gaps": Case(
        series(286) + series(577) + series(578),
        "gap_start, gap_end, n_slots, n_whole_days",
        [(slot_timestamp(DAY, 287), slot_timestamp(march_date(3)), 290, 1)],
    ),
    "fill_short_gaps": Case(
        series(286, demand_actual=[10, None])
        + series(289, demand_actual=40)
        + series(303, demand_actual=0),
        "slot_time, demand_filled, gap_slots, had_row",
        [
            (slot_timestamp(DAY, 287), 20.0, 2, True),
            (slot_timestamp(NEXT_DAY), 30.0, 2, False),
        ],
    ),
    "flatline_runs": Case(
        series(280, demand_actual=[5] * 12 + [6] * 11, wind_mw=0),
        "measure, run_start, run_end, n_slots, stuck_value",
        [
            (
                "demand_actual",
                slot_timestamp(DAY, 280),
                slot_timestamp(NEXT_DAY, 3),
                12,
                5,
            )
        ],
    ),
    "demand_spikes": Case(
        series(282, demand_actual=[100] * 6 + [120])
        + series(282, 2, demand_actual=[100] * 6 + [121]),
        "source_id, slot_time, local_median, n_neighbours",
        [(2, slot_timestamp(NEXT_DAY), 100.0, 6)],
    ),
    "balance_checks": Case(
        series(
            demand_actual=300,
            **dict.fromkeys(SUPPLY.measures, 0) | {"coal_mw": [303, 296, None]},
        ),
        "check_name, n_checked, n_failed, max_gap",
        [("net_demand", 0, 0, None), ("renewables", 0, 0, None), ("supply", 2, 1, 4)],
    ),
    "declared_type_overflow": Case(
        series(battery_mw=[-129, -128, 127, None], coal_mw=[0, 255, 256, 256]),
        "measure, n_null, n_below, n_above, narrowest_type",
        [("battery_mw", 1, 1, 0, "int16"), ("coal_mw", 0, 0, 2, "uint16")],
        where="measure IN ('battery_mw', 'coal_mw')",
    ),
    "daily_grid_report": Case(
        [],
        "n_slots, demand_mwh, renewable_mwh, curtailed_mwh, peak_mw, peak_slot, n_flawed_files",
        [(3, 500.25, 0.25, None, 2002, 2, 5)],
        tables={"report_files": make.make_daily_reports(1, DAY, TIME_LABELS[:3])},
    ),
    "operator_scorecard": Case(
        series(**make_curtailment([0] * 27 + [None] * 9)) + series(),
        "n_sources, n_files, ok_share, median_delay_s, n_stored_days, coverage, pending_share",
        [(0, 0, None, None, 0, None, None), (1, 2, 0.5, 1500.0, 1, 0.125, 0.25)],
        tables={
            "grid_operators": [{"operator_name": "Busy"}, {"operator_name": "Idle"}],
            "ingest_state": [make.make_source_state(1)],
            "report_files": [
                make.make_report_file(1, DAY, SUPPLY),
                make.make_report_file(
                    1, DAY, SUPPLY, TIME_LABELS[:9], landed_at=slot_timestamp(DAY, 286)
                ),
            ],
        },
    ),
}


@pytest.fixture(scope="module")
def hand_results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by_hand")

    def run_case(name):
        case = CASES[name]
        data_dir = make.write_tables(
            root / name, grid_history=case.history, **case.tables or {}
        )
        return (
            JOBS[name](spark, data_dir)
            .filter(case.where)
            .selectExpr(*case.columns.split(", "))
            .collect()
        )

    yield from prefetch.prefetch_cases(request, run_case)


@pytest.mark.parametrize("case", CASES)
def test_analysis_matches_hand_computed_result(case, hand_results):
    assert_rows(hand_results[case].result(), CASES[case].expected)
