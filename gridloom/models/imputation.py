"""Impute multi-hour demand gaps from each source's average daily profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridloom.functions import named_columns
from gridloom.functions.clock import clock_fields, is_weekend, tick_time_of_day
from gridloom.operators.history import get_distinct_days
from gridloom.runtime import materialize
from gridloom.schema import DAY_KEY, SLOT_KEY, SLOTS_PER_DAY

_TIME_OF_DAY = f"{tick_time_of_day()} AS time_of_day"


def find_demand_gaps(readings: DataFrame) -> DataFrame:
    """Return the slots without positive demand, including those with no row, on days with at least one reading."""
    observed_slots_expr = (
        f"collect_list({tick_time_of_day()}) FILTER (WHERE demand_actual > 0)"
    )
    days = readings.groupBy(*DAY_KEY).agg(*named_columns(known=observed_slots_expr))
    missing_slots = days.selectExpr(
        "*",
        f"explode(array_except(sequence(0, {SLOTS_PER_DAY - 1}), known)) AS time_of_day",
    )
    return missing_slots.select(
        *DAY_KEY,
        *named_columns(
            **clock_fields("time_of_day"),
            tick=f"unix_date(report_date) * {SLOTS_PER_DAY}L + time_of_day",
        ),
    )


def _with_baseline_demand(slots: DataFrame, observed: DataFrame) -> DataFrame:
    """Add `usual_mw`, the source's weighted mean demand at that time of day.

    Days of the same type (weekday or weekend) get the most weight. Days with gaps get almost none, to avoid
    a discontinuity where a gap begins. Times that a source never reported fall back to the global profile.
    """
    weighted_sums = {
        f"{day_type}_{name}": f"sum({value_expr} * IF(has_gap, 0.01D, 1D) * IF({condition}, 1D, 0.05D))"
        for day_type, condition in (
            ("weekend", is_weekend("report_date")),
            ("weekday", f"NOT {is_weekend('report_date')}"),
        )
        for name, value_expr in (("total", "demand_actual"), ("weight", "1"))
    }
    profiles = materialize(
        observed.selectExpr("*", _TIME_OF_DAY)
        .groupBy("source_id", "time_of_day")
        .agg(*named_columns(**weighted_sums))
        .selectExpr(
            "source_id",
            "time_of_day",
            "weekend_total / weekend_weight AS weekend_mw",
            "weekday_total / weekday_weight AS weekday_mw",
        )
    )
    levels = profiles.groupBy("source_id").agg(
        *named_columns(level_mw="avg(weekday_mw)")
    )
    global_profile = (
        profiles.join(levels, "source_id")
        .groupBy("time_of_day")
        .agg(*named_columns(shape="avg(weekday_mw / level_mw)"))
    )
    source_baseline_expr = f"IF({is_weekend('report_date')}, weekend_mw, weekday_mw)"
    # Safe to broadcast: the global profile has one row per time of day.
    return (
        slots.selectExpr("*", _TIME_OF_DAY)
        .join(levels, "source_id", "left")
        .join(profiles, ["source_id", "time_of_day"], "left")
        .join(broadcast(global_profile), "time_of_day", "left")
        .selectExpr(
            *slots.columns,
            f"coalesce({source_baseline_expr}, level_mw * coalesce(shape, 1D)) AS usual_mw",
        )
    )


def impute_demand(readings: DataFrame, gaps: DataFrame) -> DataFrame:
    """Estimate `imputed_mw` for each slot of `gaps` (slot key and `tick`) from the other readings.

    The baseline profile is scaled by the ratio of actual to baseline demand, linearly interpolated
    between the two edges of the gap. The estimate is null if the source has no readings.
    """
    observed = materialize(
        readings.filter("demand_actual > 0")
        .join(
            get_distinct_days(gaps).selectExpr("*", "true AS has_gap"), DAY_KEY, "left"
        )
        .selectExpr(*DAY_KEY, "tick", "demand_actual", "has_gap")
    )
    slots = observed.filter("has_gap").unionByName(
        gaps.select(*SLOT_KEY, "tick"), allowMissingColumns=True
    )

    day_partition = "PARTITION BY source_id, report_date"
    # A rolling median keeps one faulty value at the edge of a gap from skewing the whole interpolation.
    rolling_window = (
        f"OVER ({day_partition} ORDER BY tick ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    )
    anchor_expr = "struct(tick, get(nearby, int(size(nearby) / 2)) AS factor)"
    with_anchors = (
        _with_baseline_demand(slots, observed)
        .selectExpr(
            "*",
            f"sort_array(collect_list(demand_actual / usual_mw) {rolling_window}) AS nearby",
        )
        .selectExpr("*", f"nvl2(demand_actual, {anchor_expr}, NULL) AS anchor")
    )
    with_gap_edges = with_anchors.select(
        "*",
        *named_columns(
            before=f"last(anchor, true) OVER ({day_partition} ORDER BY tick ROWS UNBOUNDED PRECEDING)",
            after=f"last(anchor, true) OVER ({day_partition} ORDER BY tick DESC ROWS UNBOUNDED PRECEDING)",
        ),
    )
    interpolation_expr = "before.factor + (after.factor - before.factor) * (tick - before.tick) / (after.tick - before.tick)"
    return with_gap_edges.filter("demand_actual IS NULL").selectExpr(
        *SLOT_KEY,
        f"usual_mw * coalesce({interpolation_expr}, before.factor, after.factor, 1D) AS imputed_mw",
    )
