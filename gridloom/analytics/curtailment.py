"""Wind and solar curtailment analytics: rates, episodes and avoidable emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import named_columns, safe_ratio
from gridloom.functions.clock import (
    slot_total_to_energy,
    month_start,
    tick_to_timestamp,
)
from gridloom.operators.backfill import backfill
from gridloom.operators.history import (
    IS_PENDING,
    get_readings,
    partition_readings_by_day,
)
from gridloom.operators.timeline import merge_runs


def compute_monthly_curtailment_rate(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the monthly share of available wind and solar energy that was curtailed, after a backfill.

    Readings with null curtailment or output are counted separately, never treated as 0.
    """
    fuel_readings_df = backfill(partition_readings_by_day(history), feed).selectExpr(
        "source_id",
        f"{month_start('report_date')} AS month_start",
        "stack(2, 'wind', wind_curtail_mw, wind_mw, 'solar', solar_curtail_mw, solar_mw) "
        "AS (fuel, curtailed, produced)",
    )
    is_known = "curtailed IS NOT NULL AND produced IS NOT NULL"
    monthly_df = fuel_readings_df.groupBy("source_id", "month_start", "fuel").agg(
        *named_columns(
            n_known=f"count_if({is_known})",
            n_unknown=f"count_if(NOT ({is_known}))",
            curtailed_mwh=slot_total_to_energy(
                f"sum(greatest(curtailed, 0)) FILTER (WHERE {is_known})"
            ),
            produced_mwh=slot_total_to_energy(
                f"sum(greatest(produced, 0)) FILTER (WHERE {is_known})"
            ),
        )
    )
    return monthly_df.selectExpr(
        "*",
        f"{safe_ratio('curtailed_mwh', 'curtailed_mwh + produced_mwh')} AS curtailment_rate",
    )


def find_curtailment_episodes(history: DataFrame) -> DataFrame:
    """Find runs of consecutive curtailed slots, with their energy, peak, and counts of charging and exporting slots."""
    curtailed_slots_df = (
        get_readings(history)
        .select(
            "source_id",
            *named_columns(
                first_tick="tick",
                last_tick="tick",
                n_slots="1L",
                total_mw="wind_curtail_mw + solar_curtail_mw",
                peak_mw="total_mw",
                n_charging="IF(battery_mw < 0, 1L, 0L)",
                n_exporting="IF(imports_mw < 0, 1L, 0L)",
            ),
        )
        .filter("total_mw > 0")
    )
    episodes_df = merge_runs(
        curtailed_slots_df,
        ["source_id"],
        total_mw="sum",
        peak_mw="max",
        n_charging="sum",
        n_exporting="sum",
    )
    return episodes_df.selectExpr(
        "source_id",
        f"{tick_to_timestamp('first_tick')} AS episode_start",
        f"{tick_to_timestamp('last_tick')} AS episode_end",
        "n_slots",
        f"{slot_total_to_energy('total_mw')} AS curtailed_mwh",
        "peak_mw",
        "n_charging",
        "n_exporting",
    )


def avoidable_emissions(history: DataFrame) -> DataFrame:
    """Compute the daily gas emissions that curtailed power could have displaced across an operator's sources."""
    operator_totals_df = (
        get_readings(history)
        .filter(f"NOT {IS_PENDING} AND natgas_mw > 0 AND natgas_co2 IS NOT NULL")
        .groupBy("operator_id", "report_date", "tick")
        .agg(
            *named_columns(
                curtailed="sum(greatest(wind_curtail_mw, 0) + greatest(solar_curtail_mw, 0))",
                gas="sum(natgas_mw)",
                gas_co2="sum(natgas_co2)",
            )
        )
    )
    return operator_totals_df.groupBy("operator_id", "report_date").agg(
        *named_columns(
            curtailed_mwh=slot_total_to_energy("sum(curtailed)"),
            displaceable_mwh=slot_total_to_energy("sum(least(curtailed, gas))"),
            gas_tonnes=slot_total_to_energy("sum(gas_co2)"),
            avoidable_tonnes=slot_total_to_energy(
                "sum(least(curtailed, gas) * gas_co2 / gas)"
            ),
        )
    )
