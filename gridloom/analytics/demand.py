"""Demand and net demand analytics: peaks, ramps, profiles, trends and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import named_columns, safe_ratio
from gridloom.functions.clock import (
    slot_total_to_energy,
    is_weekend,
    minutes_between,
    month_start,
    tick_to_timestamp,
)
from gridloom.operators.history import (
    IS_PENDING,
    get_readings,
    partition_readings_by_day,
)
from gridloom.operators.ordering import build_cumulative_histogram
from gridloom.operators.timeline import (
    IS_HOST_DAY,
    PADDED_DAY_WINDOW,
    earliest_time_of_max,
    earliest_time_of_min,
)
from gridloom.schema import DAY_KEY, MEASURES
from gridloom.sources.splits import estimate_task_count

RAMP_SPANS_MINUTES = (5, 60, 180)
PROFILE_PERCENTILES = (10, 50, 90)


def hourly_means(history: DataFrame) -> DataFrame:
    """Compute the hourly mean of every measure. Nulls are ignored, never treated as 0."""
    count_exprs = {
        "n_readings": "int(count(*))",
        "n_pending": f"int(count_if({IS_PENDING}))",
    }
    mean_exprs = {name: f"avg({name})" for name in MEASURES}
    return (
        partition_readings_by_day(history)
        .groupBy(*DAY_KEY, "hour_no")
        .agg(*named_columns(**count_exprs, **mean_exprs))
    )


def daily_peaks(history: DataFrame) -> DataFrame:
    """Compute the daily demand peak, net demand peak and trough, and load factor."""
    daily_df = (
        partition_readings_by_day(history)
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                peak_mw="max(demand_actual)",
                peak_time=earliest_time_of_max("demand_actual"),
                net_peak_mw="max(demand_net)",
                net_peak_time=earliest_time_of_max("demand_net"),
                net_low_mw="min(demand_net)",
                net_low_time=earliest_time_of_min("demand_net"),
                mean_mw="avg(demand_actual)",
            )
        )
    )
    return daily_df.selectExpr(
        "* EXCEPT (mean_mw)",
        f"{minutes_between('peak_time', 'net_peak_time')} AS peak_shift_minutes",
        f"{safe_ratio('mean_mw', 'peak_mw')} AS load_factor",
    )


def forecast_accuracy(history: DataFrame) -> DataFrame:
    """Compute bias and error metrics for the day-ahead and hour-ahead forecasts, by operator and hour of day."""
    forecasts_df = (
        get_readings(history)
        .filter("demand_actual > 0")
        .selectExpr(
            "operator_id",
            "hour_no",
            "demand_actual",
            "stack(2, 'day_ahead', demand_dayaf, 'hour_ahead', demand_houraf) AS (forecast, forecast_mw)",
        )
    )
    return (
        forecasts_df.filter("forecast_mw IS NOT NULL")
        .selectExpr("*", "double(forecast_mw) - demand_actual AS error")
        .groupBy("operator_id", "hour_no", "forecast")
        .agg(
            *named_columns(
                n_readings="count(*)",
                bias_mw="avg(error)",
                mae_mw="avg(abs(error))",
                rmse_mw="sqrt(avg(error * error))",
                mape="avg(abs(error) / demand_actual)",
            )
        )
    )


def net_load_ramps(
    history: DataFrame, spans_minutes: tuple[int, ...] = RAMP_SPANS_MINUTES
) -> DataFrame:
    """Compute the daily maximum and minimum net demand ramp for each span. A ramp may end on the next day."""
    slots_by_span = {span: span // 5 for span in spans_minutes}
    readings_df = partition_readings_by_day(
        history, after=max(slots_by_span.values())
    ).filter("demand_net IS NOT NULL")
    lead_exprs = {
        f"after_{span}": f"max(demand_net) OVER ({PADDED_DAY_WINDOW} RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING)"
        for span, offset in slots_by_span.items()
    }
    stack_args = ", ".join(
        f"{span}, bigint(after_{span}) - demand_net" for span in slots_by_span
    )
    # Include `host_day` in the grouping key so Spark reuses the existing partitioning and avoids a shuffle.
    return (
        readings_df.select("*", *named_columns(**lead_exprs))
        .filter(IS_HOST_DAY)
        .selectExpr(
            *DAY_KEY,
            "host_day",
            "tick",
            f"stack({len(slots_by_span)}, {stack_args}) AS (span_minutes, ramp)",
        )
        .filter("ramp IS NOT NULL")
        .groupBy(*DAY_KEY, "host_day", "span_minutes")
        .agg(
            *named_columns(
                n_ramps="int(count(*))",
                max_ramp_mw="max(ramp)",
                max_start=earliest_time_of_max("ramp"),
                min_ramp_mw="min(ramp)",
                min_start=earliest_time_of_min("ramp"),
            )
        )
        .drop("host_day")
    )


def net_load_profile(history: DataFrame) -> DataFrame:
    """Compute the hourly net demand profile with exact percentiles, by operator, month and day type."""
    group_cols = ["operator_id", "month_start", "day_type", "hour_no"]
    readings_df = (
        get_readings(history)
        .filter("demand_actual IS NOT NULL")
        .selectExpr(
            "*",
            f"{month_start('report_date')} AS month_start",
            f"IF({is_weekend('report_date')}, 'weekend', 'weekday') AS day_type",
        )
    )
    percentile_exprs = {
        f"net_p{percentile}": f"min(value) FILTER (WHERE n_through * 100 >= {percentile} * n_total)"
        for percentile in PROFILE_PERCENTILES
    }
    return (
        build_cumulative_histogram(
            readings_df, group_cols, "demand_net", demand_sum="sum(demand_actual)"
        )
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                n_readings="sum(n)",
                mean_demand_mw="sum(demand_sum) / sum(n)",
                mean_net_mw="sum(n * value) / sum(n)",
                **percentile_exprs,
            )
        )
    )


def load_duration_curve(history: DataFrame) -> DataFrame:
    """Compute, per source, the demand level reached for each percent of the time and the energy above it.

    Values are negated so that the histogram is in descending order of demand. Each distinct value
    is then exploded into the percentages that fall within its rank range.
    """
    unpivoted_df = get_readings(history).unpivot(
        "source_id", ["demand_actual", "demand_net"], "measure", "mw"
    )
    # A curve has at most 288 values per day. Repartition first so each task counts only its own curves' distinct values.
    partitioned_df = unpivoted_df.repartition(
        estimate_task_count(history), "source_id", "measure"
    )
    histogram_df = build_cumulative_histogram(
        partitioned_df, ["source_id", "measure"], "-bigint(mw)"
    ).select(
        "*",
        *named_columns(
            first_percent="100 * (n_through - n) DIV n_total + 1",
            last_percent="100 * n_through DIV n_total",
        ),
    )
    return histogram_df.filter("first_percent <= last_percent").selectExpr(
        "source_id",
        "measure",
        "explode(sequence(int(first_percent), int(last_percent))) AS time_percent",
        "int(-value) AS level_mw",
        f"{slot_total_to_energy('n_through * value - sum_through')} AS excess_mwh",
    )


def coincident_peak(history: DataFrame) -> DataFrame:
    """Compute each operator's monthly system peak and each source's contribution to it."""
    month_key = ["operator_id", "month_start"]
    demand_df = (
        get_readings(history)
        .filter("demand_actual IS NOT NULL")
        .selectExpr(
            "operator_id",
            "source_id",
            "tick",
            "demand_actual",
            f"{month_start('report_date')} AS month_start",
        )
    )
    system_peaks_df = (
        demand_df.groupBy(*month_key, "tick")
        .agg(*named_columns(system_mw="sum(demand_actual)"))
        .groupBy(*month_key)
        .agg(
            *named_columns(
                tick="max_by(tick, (system_mw, -tick))", system_peak_mw="max(system_mw)"
            )
        )
    )
    # Include `tick` in the join key to avoid skew from large operators.
    peak_ticks_df = system_peaks_df.selectExpr(*month_key, "tick", "true AS at_peak")
    source_peaks_df = (
        demand_df.join(peak_ticks_df, [*month_key, "tick"], "left")
        .groupBy(*month_key, "source_id")
        .agg(
            *named_columns(
                own_peak_mw="max(demand_actual)",
                coincident_mw="max(demand_actual) FILTER (WHERE at_peak)",
            )
        )
    )
    return source_peaks_df.join(system_peaks_df, month_key, "left").selectExpr(
        *month_key,
        "source_id",
        f"{tick_to_timestamp('tick')} AS peak_time",
        "system_peak_mw",
        "own_peak_mw",
        "coincident_mw",
        f"{safe_ratio('coincident_mw', 'system_peak_mw')} AS peak_share",
    )


def top_net_load_slots(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each operator's `top_n` slots by net demand, with the supply from each resource."""
    resource_exprs = {
        name: f"sum({name})"
        for name in ("solar_mw", "wind_mw", "battery_mw", "natgas_mw", "imports_mw")
    }
    operator_totals_df = (
        get_readings(history)
        .filter("demand_net IS NOT NULL")
        .groupBy("operator_id", "tick")
        .agg(
            *named_columns(
                n_sources="count(*)", net_mw="sum(demand_net)", **resource_exprs
            )
        )
    )
    return operator_totals_df.selectExpr(
        "operator_id",
        "row_number() OVER (PARTITION BY operator_id ORDER BY net_mw DESC, tick) AS rank_no",
        f"{tick_to_timestamp('tick')} AS slot_time",
        "n_sources",
        "net_mw",
        *resource_exprs,
    ).filter(f"rank_no <= {top_n}")


def compute_rolling_trend(history: DataFrame) -> DataFrame:
    """Compute daily mean demand with its seven-day rolling mean, week-over-week ratio and month-to-date energy."""
    daily_df = (
        partition_readings_by_day(history)
        .filter("demand_actual IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                n="count(*)",
                total="sum(demand_actual)",
                mean_mw="sum(demand_actual) / count(*)",
            )
        )
    )
    date_window = "PARTITION BY source_id ORDER BY unix_date(report_date)"
    over_trailing_week = f"OVER ({date_window} RANGE 6 PRECEDING)"
    over_week_ago = f"OVER ({date_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    over_month_to_date = f"OVER (PARTITION BY source_id, {month_start('report_date')} ORDER BY report_date)"
    return daily_df.select(
        *DAY_KEY,
        "mean_mw",
        *named_columns(
            week_mean_mw=f"sum(total) {over_trailing_week} / sum(n) {over_trailing_week}",
            n_week_days=f"int(count(*) {over_trailing_week})",
            week_ratio=f"try_divide(mean_mw, max(mean_mw) {over_week_ago})",
            month_to_date_mwh=slot_total_to_energy(f"sum(total) {over_month_to_date}"),
        ),
    )
