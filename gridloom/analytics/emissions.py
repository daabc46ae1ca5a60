"""Emissions analytics: average and marginal carbon intensity, and the lowest-intensity window of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import (
    safe_correlation,
    named_columns,
    sum_columns,
    has_multiple_values,
)
from gridloom.functions.clock import slot_total_to_energy, tick_to_timestamp
from gridloom.operators.history import get_readings, partition_readings_by_day
from gridloom.operators.timeline import IS_HOST_DAY, PADDED_DAY_WINDOW, DAY_WINDOW
from gridloom.schema import DAY_KEY, EMISSIONS, SLOTS_PER_HOUR


def _with_total_co2(df: DataFrame) -> DataFrame:
    """Add `co2`, the sum of the six CO2 measures, and drop readings where any of them is null."""
    return df.selectExpr("*", f"{sum_columns(EMISSIONS.measures)} AS co2").filter(
        "co2 IS NOT NULL"
    )


def compute_hourly_intensity(history: DataFrame) -> DataFrame:
    """Compute each operator's hourly emissions and carbon intensity per MWh of demand."""
    return (
        _with_total_co2(get_readings(history))
        .filter("demand_actual > 0")
        .groupBy("operator_id", "report_date", "hour_no")
        .agg(
            *named_columns(
                n_readings="count(*)",
                co2_tonnes=slot_total_to_energy("sum(co2)"),
                import_tonnes=slot_total_to_energy("sum(imports_co2)"),
                demand_mwh=slot_total_to_energy("sum(demand_actual)"),
                tonnes_per_mwh="sum(co2) / sum(demand_actual)",
            )
        )
    )


def cleanest_window(history: DataFrame, hours: int = 3) -> DataFrame:
    """Find each day's contiguous window of `hours` hours with the lowest carbon intensity.

    Window sums are the difference of two cumulative sums, so the cost is independent of window length.
    """
    end_offset = hours * SLOTS_PER_HOUR - 1
    over_cumulative = f"OVER ({DAY_WINDOW} ROWS UNBOUNDED PRECEDING)"
    cumulative_df = (
        _with_total_co2(partition_readings_by_day(history))
        .filter("demand_actual > 0")
        .select(
            "*",
            *named_columns(
                co2_so_far=f"sum(co2) {over_cumulative}",
                demand_actual_so_far=f"sum(demand_actual) {over_cumulative}",
            ),
        )
    )
    window_co2, window_demand = (
        f"(lead({name}_so_far, {end_offset}) OVER ({DAY_WINDOW}) - {name}_so_far + {name})"
        for name in ("co2", "demand_actual")
    )
    is_contiguous = (
        f"lead(tick, {end_offset}) OVER ({DAY_WINDOW}) = tick + {end_offset}"
    )
    return (
        cumulative_df.selectExpr(
            "*",
            f"IF({is_contiguous}, {window_co2} / {window_demand}, NULL) AS intensity",
        )
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                window_start=tick_to_timestamp(
                    "min_by(tick, (intensity, tick)) FILTER (WHERE intensity IS NOT NULL)"
                ),
                window_intensity="min(intensity)",
                day_intensity="sum(co2) / sum(demand_actual)",
                n_windows="int(count(intensity))",
            )
        )
        .filter("n_windows > 0")
    )


def compute_marginal_factors(history: DataFrame) -> DataFrame:
    """Estimate marginal CO2 per MWh of net demand from hour-over-hour changes, by operator and hour of day."""
    over_hour_ago = f"OVER ({PADDED_DAY_WINDOW} RANGE BETWEEN {SLOTS_PER_HOUR} PRECEDING AND {SLOTS_PER_HOUR} PRECEDING)"
    delta_exprs = {
        "x": f"double(demand_net) - max(demand_net) {over_hour_ago}",
        "y": f"double(co2) - max(co2) {over_hour_ago}",
    }
    deltas_df = (
        _with_total_co2(partition_readings_by_day(history, before=SLOTS_PER_HOUR))
        .filter("demand_net IS NOT NULL")
        .select("*", *named_columns(**delta_exprs))
        .filter(f"{IS_HOST_DAY} AND x IS NOT NULL")
    )
    return deltas_df.groupBy("operator_id", "hour_no").agg(
        *named_columns(
            n_pairs="count(*)",
            slope=f"IF({has_multiple_values('x')}, IF({has_multiple_values('y')}, regr_slope(y, x), 0), NULL)",
            r_squared=f"pow({safe_correlation('x', 'y')}, 2)",
        )
    )
