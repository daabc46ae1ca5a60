"""Supply analytics: fuel mix, renewable record highs, battery usage and wind diversity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import safe_correlation, named_columns, safe_ratio, sum_columns
from gridloom.functions.clock import (
    slot_total_to_energy,
    month_start,
    tick_to_timestamp,
)
from gridloom.operators.history import get_readings, partition_readings_by_day
from gridloom.operators.timeline import DAY_WINDOW
from gridloom.schema import DAY_KEY, SUPPLY


def compute_energy_mix(history: DataFrame, operators: DataFrame) -> DataFrame:
    """Aggregate monthly energy by fuel at the operator, market area and system levels."""
    fuels = SUPPLY.measures
    fuel_sums = named_columns(**{fuel: f"coalesce(sum({fuel}), 0)" for fuel in fuels})
    operator_totals = (
        get_readings(history)
        .groupBy("operator_id", *named_columns(month_start=month_start("report_date")))
        .agg(*fuel_sums)
        .join(operators, "operator_id", "left")
        .fillna({"market_area": "unknown"})
    )
    group_cols = ["month_start", "market_area", "operator_id"]
    level_expr = "IF(grouping(market_area) = 1, 'all', IF(grouping(operator_id) = 1, 'area', 'operator'))"
    totals = operator_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(*fuel_sums, *named_columns(group_level=level_expr))
    key_cols = ["group_level", "market_area", "operator_id", "month_start"]
    return (
        totals.selectExpr("*", f"{sum_columns(fuels)} AS all_fuels")
        .unpivot([*key_cols, "all_fuels"], fuels, "fuel", "total")
        .select(
            *key_cols,
            "fuel",
            *named_columns(
                energy_mwh=slot_total_to_energy("total"),
                mix_share=safe_ratio("total", "all_fuels"),
            ),
        )
    )


def find_renewable_record_highs(history: DataFrame) -> DataFrame:
    """Return the days on which the renewable share of a source's demand reached a record high."""
    daily_peaks = (
        partition_readings_by_day(history)
        .filter("demand_actual > 0 AND renewable_mw IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                best="max(struct(renewable_mw / demand_actual AS share, -tick AS earliness))"
            )
        )
        .select(
            *DAY_KEY,
            *named_columns(
                best_share="best.share", best_time=tick_to_timestamp("-best.earliness")
            ),
        )
    )
    date_window = "PARTITION BY source_id ORDER BY report_date"
    previous_max = f"max(best_share) OVER ({date_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    record_highs = daily_peaks.selectExpr("*", f"{previous_max} AS standing").filter(
        "standing IS NULL OR best_share > standing"
    )
    return record_highs.select(
        *daily_peaks.columns,
        *named_columns(
            previous_share="standing",
            previous_date=f"lag(report_date) OVER ({date_window})",
        ),
    )


def battery_cycles(history: DataFrame) -> DataFrame:
    """Compute daily battery charge and discharge energy, direction reversals and implied storage depth."""
    running_window = f"OVER ({DAY_WINDOW} ROWS UNBOUNDED PRECEDING)"
    preceding_window = (
        f"OVER ({DAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        partition_readings_by_day(history)
        .filter("battery_mw IS NOT NULL")
        .selectExpr(
            *DAY_KEY,
            "tick",
            "battery_mw",
            "IF(battery_mw = 0, NULL, battery_mw < 0) AS charging",
        )
        .select(
            "*",
            *named_columns(
                level=f"sum(battery_mw) {running_window}",
                was_charging=f"last(charging, true) {preceding_window}",
            ),
        )
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                charged_mwh=slot_total_to_energy("-sum(least(battery_mw, 0))"),
                discharged_mwh=slot_total_to_energy("sum(greatest(battery_mw, 0))"),
                n_reversals="int(count_if(charging != was_charging))",
                depth_mwh=slot_total_to_energy(
                    "greatest(max(level), 0) - least(min(level), 0)"
                ),
            )
        )
    )


def wind_diversity(history: DataFrame) -> DataFrame:
    """Correlate each source's wind output with the mean of its operator's other sources.

    The leave-one-out mean is derived by subtracting the source's value from the operator's total,
    which avoids a pairwise join of sources.
    """
    wind_readings = get_readings(history).filter("wind_mw IS NOT NULL")
    fleet_totals = wind_readings.groupBy("operator_id", "tick").agg(
        *named_columns(fleet_mw="sum(wind_mw)", n_others="count(*) - 1")
    )
    correlation_inputs = {
        "own_mw": "IF(n_others > 0, wind_mw, NULL)",
        "others_mw": safe_ratio("fleet_mw - wind_mw", "n_others"),
    }
    return (
        wind_readings.join(fleet_totals, ["operator_id", "tick"])
        .select("*", *named_columns(**correlation_inputs))
        .groupBy("operator_id", "source_id")
        .agg(
            *named_columns(
                n_readings="count(*)",
                n_shared="count(own_mw)",
                correlation=safe_correlation("own_mw", "others_mw"),
            )
        )
    )
