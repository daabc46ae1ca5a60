"""Simulation of how much curtailed energy battery storage could have recovered.

A battery's charge level depends on all earlier slots, but any range of slots reduces to a clamped sum:
add the net flow, then clamp to the closing levels of a battery that started empty and one that started
full. Months are summarized this way in parallel, chained per source, and then replayed from their
actual opening charge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom.functions import named_columns, safe_ratio
from gridloom.functions.clock import slot_total_to_energy, month_start
from gridloom.operators.history import IS_PENDING, get_readings
from gridloom.schema import SLOTS_PER_HOUR

_BATTERY_KEY = ["source_id", "power_mw"]


def _collect_monthly_flows(
    history: DataFrame, powers_mw: Sequence[int], hours: int
) -> DataFrame:
    """Collect time-ordered slot flows in MW per battery and month. Positive flows charge, negative flows discharge."""
    slot_flows_df = (
        get_readings(history)
        .filter(f"NOT {IS_PENDING}")
        .select(
            "source_id",
            "tick",
            *named_columns(
                month_start=month_start("report_date"),
                surplus="greatest(wind_curtail_mw, 0) + greatest(solar_curtail_mw, 0)",
                flow="IF(surplus > 0, surplus, -greatest(natgas_mw, 0))",
            ),
        )
    )
    return (
        slot_flows_df.groupBy("source_id", "month_start")
        .agg(
            *named_columns(
                surplus="sum(surplus)",
                offered="sort_array(collect_list(struct(tick, flow))).flow",
            )
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, powers_mw))})) AS power_mw"
        )
        .selectExpr(
            "* EXCEPT (offered)",
            "transform(offered, flow -> least(greatest(flow, -power_mw), power_mw)) AS flows",
            f"double(power_mw * {hours * SLOTS_PER_HOUR}) AS capacity",
        )
    )


def _next_charge_level_expr(level_expr: str) -> str:
    return f"least(greatest({level_expr} + flow, 0D), capacity)"


def _compute_opening_levels(monthly_flows: DataFrame) -> DataFrame:
    """Compute each battery's monthly `opening` charge in MW-slots. Only one small summary per month is collected."""
    merge_fn = f"(level, flow) -> {_next_charge_level_expr('level')}"
    closing_from_empty = f"aggregate(flows, 0D, {merge_fn})"
    closing_from_full = f"aggregate(flows, capacity, {merge_fn})"
    net_flow = "aggregate(flows, 0D, (total, flow) -> total + flow)"
    month_summary = f"struct(month_start, {net_flow} AS net, {closing_from_empty} AS low, {closing_from_full} AS high)"
    closing_level = (
        "least(greatest(element_at(levels, -1) + effect.net, effect.low), effect.high)"
    )
    levels_expr = f"aggregate(effects, array(0D), (levels, effect) -> array_append(levels, {closing_level}))"
    return (
        monthly_flows.groupBy(*_BATTERY_KEY)
        .agg(*named_columns(effects=f"sort_array(collect_list({month_summary}))"))
        .selectExpr("*", f"{levels_expr} AS levels")
        .selectExpr(
            *_BATTERY_KEY,
            "levels",
            "posexplode(effects.month_start) AS (month_no, month_start)",
        )
        .selectExpr(*_BATTERY_KEY, "month_start", "levels[month_no] AS opening")
    )


def simulate_battery_savings(
    history: DataFrame, powers_mw: Sequence[int] = (25, 100, 400), hours: int = 4
) -> DataFrame:
    """Simulate a lossless battery and return the energy charged and discharged per source, month and power rating.

    The battery starts empty, charges while wind or solar is curtailed, and otherwise discharges to displace gas.
    Its charge carries over across month boundaries and missing or pending slots.
    """
    monthly_flows_df = _collect_monthly_flows(history, powers_mw, hours)
    next_state = f"""named_struct(
        'level', {_next_charge_level_expr("sums.level")},
        'charged', sums.charged + least(greatest(flow, 0D), capacity - sums.level),
        'discharged', sums.discharged + least(greatest(0D - flow, 0D), sums.level))"""
    initial_state = "named_struct('level', opening, 'charged', 0D, 'discharged', 0D)"
    final_state = f"aggregate(flows, {initial_state}, (sums, flow) -> {next_state})"
    simulated_df = monthly_flows_df.join(
        _compute_opening_levels(monthly_flows_df), [*_BATTERY_KEY, "month_start"]
    ).selectExpr("*", f"{final_state} AS moved")
    return simulated_df.select(
        "source_id",
        "month_start",
        "power_mw",
        *named_columns(
            curtailed_mwh=slot_total_to_energy("surplus"),
            charged_mwh=slot_total_to_energy("moved.charged"),
            discharged_mwh=slot_total_to_energy("moved.discharged"),
            saved_share=safe_ratio("moved.charged", "surplus"),
        ),
    )
