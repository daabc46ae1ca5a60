"""Data quality checks for stored time series: gaps, flatlines, spikes, imbalances and out-of-range values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from gridloom.functions import with_pushdown_barrier, named_columns, sum_columns
from gridloom.functions.clock import tick_to_timestamp
from gridloom.operators.history import partition_readings_by_day, filter_valid_rows
from gridloom.operators.timeline import IS_HOST_DAY, PADDED_DAY_WINDOW, merge_runs
from gridloom.schema import (
    DAY_KEY,
    RENEWABLES,
    REPORT_MEASURES,
    REPORTS,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    SUPPLY,
)

FLATLINE_MEASURES = ("demand_actual", "demand_net", "wind_mw")

# Narrow integer types with their ranges, smallest first.
INTEGER_RANGES = {
    "uint8": (0, 255),
    "int8": (-128, 127),
    "uint16": (0, 65535),
    "int16": (-32768, 32767),
}

# The data type that consumers of the CSV export use to load each measure.
DECLARED_TYPES = dict.fromkeys(REPORT_MEASURES, "uint16") | {
    "battery_mw": "int8",
    "imports_mw": "int16",
    "coal_mw": "uint8",
    "other_mw": "uint8",
    "imports_co2": "int16",
    "biomass_co2": "uint8",
    "geothermal_co2": "uint8",
    "coal_co2": "uint8",
}

# Check name -> (reported value, the same quantity computed from other reports).
BALANCE_CHECKS = {
    "net_demand": ("demand_net", "bigint(demand_actual) - solar_mw - wind_mw"),
    "renewables": ("renewable_mw", sum_columns(RENEWABLES.measures)),
    "supply": ("demand_actual", sum_columns(SUPPLY.measures)),
}


def find_gaps(history: DataFrame) -> DataFrame:
    """Return every range of missing slots between a source's first and last row.

    Each day is reduced to the boundaries of its runs of consecutive slots (usually a single run)
    before it is compared with adjacent days.
    """
    daily_ticks = (
        filter_valid_rows(history)
        .groupBy(*DAY_KEY)
        .agg(*named_columns(ticks="sort_array(collect_set(tick))"))
    )
    run_bounds = daily_ticks.select(
        *DAY_KEY,
        *named_columns(
            starts="filter(ticks, (t, i) -> get(ticks, i - 1) IS DISTINCT FROM t - 1)",
            ends="filter(ticks, (t, i) -> get(ticks, i + 1) IS DISTINCT FROM t + 1)",
        ),
    )
    previous_day_end = (
        "lag(array_max(ends)) OVER (PARTITION BY source_id ORDER BY report_date)"
    )
    gaps = (
        run_bounds.selectExpr("*", f"{previous_day_end} AS previous_end")
        .selectExpr("*", "posexplode(starts) AS (position, resumes)")
        .selectExpr(
            "source_id",
            "coalesce(get(ends, position - 1), previous_end) + 1 AS absent_from",
            "resumes",
        )
        .filter("absent_from < resumes")
    )
    return gaps.select(
        "source_id",
        *named_columns(
            gap_start=tick_to_timestamp("absent_from"),
            gap_end=tick_to_timestamp("resumes - 1"),
            n_slots="resumes - absent_from",
            n_whole_days=f"int(greatest(floor(resumes / {SLOTS_PER_DAY}) - ceil(absent_from / {SLOTS_PER_DAY}), 0))",
        ),
    )


def fill_short_gaps(history: DataFrame, max_slots: int = SLOTS_PER_HOUR) -> DataFrame:
    """Linearly interpolate demand across gaps of up to `max_slots` slots."""
    lead_window = f"OVER ({PADDED_DAY_WINDOW})"
    readings = partition_readings_by_day(history, before=max_slots, after=max_slots + 1)
    with_bounds = readings.selectExpr(
        "*", "nvl2(demand_actual, tick, NULL) AS known_tick"
    ).select(
        "*",
        *named_columns(
            next_tick=f"lead(tick) {lead_window}",
            left_tick=f"last(known_tick, true) OVER ({PADDED_DAY_WINDOW} ROWS UNBOUNDED PRECEDING)",
            left_mw=f"double(last(demand_actual, true) OVER ({PADDED_DAY_WINDOW} ROWS UNBOUNDED PRECEDING))",
            right_tick=f"lead(known_tick) IGNORE NULLS {lead_window}",
            right_mw=f"lead(demand_actual) IGNORE NULLS {lead_window}",
        ),
    )
    # Each reading is exploded into its own slot plus the missing slots before the next reading.
    gap_readings = with_bounds.filter(
        f"{IS_HOST_DAY} AND right_tick - left_tick - 1 BETWEEN 1 AND {max_slots}"
    )
    slots = gap_readings.selectExpr(
        "*", "explode(sequence(tick, next_tick - 1)) AS slot_tick"
    )
    return slots.filter("slot_tick > left_tick").select(
        "source_id",
        *named_columns(
            slot_time=tick_to_timestamp("slot_tick"),
            demand_filled="left_mw + (right_mw - left_mw) * (slot_tick - left_tick) / (right_tick - left_tick)",
            gap_slots="int(right_tick - left_tick - 1)",
            had_row="slot_tick = tick",
        ),
    )


def find_flatlines(history: DataFrame, min_slots: int = SLOTS_PER_HOUR) -> DataFrame:
    """Find runs of at least `min_slots` identical, non-zero values in measures that are expected to vary.

    Every value in such a run equals the reading `min_slots // 2` rows before or after it. This cheap
    prefilter eliminates nearly all values before the runs are merged.
    """
    half_run = min_slots // 2
    candidate_exprs = {
        name: f"IF({name} IN (lag({name}, {half_run}) OVER ({PADDED_DAY_WINDOW}), lead({name}, {half_run}) OVER ({PADDED_DAY_WINDOW})), {name}, NULL)"
        for name in FLATLINE_MEASURES
    }
    candidate_slots = (
        partition_readings_by_day(history, before=max(half_run, 1), after=half_run)
        .select(*DAY_KEY, "host_day", "tick", *named_columns(**candidate_exprs))
        .filter(IS_HOST_DAY)
        .unpivot(
            ["source_id", "tick"], list(FLATLINE_MEASURES), "measure", "stuck_value"
        )
        .filter("stuck_value != 0")
        .selectExpr("*", "tick AS first_tick", "tick AS last_tick", "1L AS n_slots")
    )
    return merge_runs(
        candidate_slots, ["source_id", "stuck_value", "measure"], min_slots=min_slots
    ).selectExpr(
        "source_id",
        "measure",
        f"{tick_to_timestamp('first_tick')} AS run_start",
        f"{tick_to_timestamp('last_tick')} AS run_end",
        "n_slots",
        "stuck_value",
    )


def demand_spikes(
    history: DataFrame, reach: int = 6, min_neighbours: int = 6
) -> DataFrame:
    """Find demand values that deviate by more than 20% from the median of the `reach` slots on either side."""
    readings = partition_readings_by_day(history, before=reach, after=reach).filter(
        "demand_actual IS NOT NULL"
    )
    window_offsets = [
        (function, offset)
        for function in ("lag", "lead")
        for offset in range(1, reach + 1)
    ]
    neighbour_exprs = [
        f"{function}({column}, {offset}) OVER ({PADDED_DAY_WINDOW}) AS {column}_{i}"
        for i, (function, offset) in enumerate(window_offsets)
        for column in ("tick", "demand_actual")
    ]
    neighbours = ", ".join(
        f"IF(abs(tick_{i} - tick) <= {reach}, demand_actual_{i}, NULL)"
        for i in range(len(window_offsets))
    )
    # A value within 20% of both its smallest and largest neighbour can't be a spike, so skip its median.
    within_tolerance = f"5L * demand_actual BETWEEN 4L * greatest({neighbours}) AND 6L * least({neighbours})"
    candidates = (
        readings.selectExpr("*", *neighbour_exprs)
        .filter(f"{IS_HOST_DAY} AND NOT ({within_tolerance})")
        .selectExpr(
            "source_id",
            "tick",
            "demand_actual",
            with_pushdown_barrier(around=f"array({neighbours})"),
        )
        .selectExpr("*", "sort_array(array_compact(around)) AS ordered")
    )
    middle_pair_sum = "double(get(ordered, int((size(ordered) - 1) / 2))) + get(ordered, int(size(ordered) / 2))"
    return candidates.selectExpr(
        "source_id",
        f"{tick_to_timestamp('tick')} AS slot_time",
        "demand_actual",
        f"({middle_pair_sum}) / 2 AS local_median",
        "size(ordered) AS n_neighbours",
    ).filter(
        f"n_neighbours >= {min_neighbours} AND abs(demand_actual - local_median) * 5 > abs(local_median)"
    )


def balance_checks(history: DataFrame) -> DataFrame:
    """Count, per day and check, the readings where the reports disagree by more than 1%."""
    check_exprs, aggregates, stack_rows = {}, {}, []
    for check, (reported, computed) in BALANCE_CHECKS.items():
        abs_diff = f"abs({reported} - ({computed}))"
        check_exprs |= {
            f"{check}_off_by": abs_diff,
            f"{check}_fails": f"{abs_diff} * 100 > abs(bigint({reported}))",
        }
        metrics = {
            f"{check}_checked": f"count({check}_off_by)",
            f"{check}_failed": f"count_if({check}_fails)",
            f"{check}_gap": f"max({check}_off_by)",
        }
        aggregates |= metrics
        stack_rows.append(", ".join([f"'{check}'", *metrics]))
    # Evaluate the checks before repartitioning, so only their results are shuffled and sorted.
    daily_metrics = (
        partition_readings_by_day(history.select("*", *named_columns(**check_exprs)))
        .groupBy(*DAY_KEY)
        .agg(*named_columns(**aggregates))
    )
    return daily_metrics.selectExpr(
        *DAY_KEY,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_name, n_checked, n_failed, max_gap)",
    )


def _summarize_ranges(history: DataFrame, measures: list[str]) -> DataFrame:
    struct_exprs = []
    for name in measures:
        low, high = INTEGER_RANGES[DECLARED_TYPES[name]]
        struct_exprs.append(
            f"""struct('{name}' AS measure, '{DECLARED_TYPES[name]}' AS declared_type,
                count(*) - count({name}) AS n_null, count_if({name} < {low}) AS n_below,
                count_if({name} > {high}) AS n_above, min({name}) AS min_value, max({name}) AS max_value)"""
        )
    summaries = history.groupBy("source_id").agg(
        *named_columns(measures=f"array({', '.join(struct_exprs)})")
    )
    return summaries.selectExpr("source_id", "inline_outer(measures)")


def detect_type_overflow(history: DataFrame) -> DataFrame:
    """Count values that overflow the declared type, per source and measure, and find the narrowest type that fits.

    Each report's measures are aggregated separately. Every column is still read only once, and no
    aggregate is too wide for whole-stage code generation.
    """
    summaries = reduce(
        DataFrame.union, (_summarize_ranges(history, spec.measures) for spec in REPORTS)
    )
    when_clauses = " ".join(
        f"WHEN min_value >= {low} AND max_value <= {high} THEN '{name}'"
        for name, (low, high) in INTEGER_RANGES.items()
    )
    return summaries.selectExpr(
        "*",
        f"CASE {when_clauses} WHEN min_value IS NOT NULL THEN 'int32' END AS narrowest_type",
    )
