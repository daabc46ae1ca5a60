"""An exponential smoothing demand baseline, plus bias correction and prediction intervals for published forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridloom.functions import clamp, named_columns
from gridloom.functions.clock import tick_time_of_day
from gridloom.models.shapes import aggregate_hourly_demand
from gridloom.runtime import materialize
from gridloom.schema import SLOTS_PER_DAY

LEVEL_GAIN = 0.05
OFFSET_GAIN = 0.3

# Demand that differs from its forecast by more than this factor is a telemetry fault, not a forecast error.
MAX_PLAUSIBLE_RATIO = 1.25
# Prior for a source's relative hour-ahead error, weighted as one day of readings.
TYPICAL_ERROR = 0.005


def _fit_exponential_smoothing(days: pd.DataFrame) -> pd.DataFrame:
    hourly_means = np.stack(days.sort_values("report_date")["means"].tolist())
    is_observed = ~np.isnan(hourly_means)
    hours = np.nonzero(is_observed)[1].tolist()
    values = hourly_means[is_observed].tolist()
    level, seasonal_offsets = values[0], [0.0] * hourly_means.shape[1]
    for hour, value in zip(hours, values):
        error = value - level - seasonal_offsets[hour]
        level += LEVEL_GAIN * error
        seasonal_offsets[hour] += OFFSET_GAIN * error
    forecast = [level + offset for offset in seasonal_offsets]
    return pd.DataFrame(
        [(days["source_id"].iat[0], days["report_date"].max(), len(values), forecast)]
    )


def forecast_next_day(history: DataFrame) -> DataFrame:
    """Forecast each source's hourly demand for the next day by seasonal exponential smoothing of its full history.

    The recurrence is sequential, so each source's history is first aggregated to one row per calendar day.
    A century of data then takes about 7 MB.
    """
    days = aggregate_hourly_demand(history).drop("operator_id")
    smoothed = days.groupBy("source_id").applyInPandas(
        _fit_exponential_smoothing,
        "source_id bigint, last_date date, n_hours bigint, forecast array<double>",
    )
    return smoothed.selectExpr(
        "*", "posexplode(forecast) AS (hour_no, forecast_mw)"
    ).selectExpr(
        "source_id",
        "hour_no",
        "date_add(last_date, 1) AS forecast_date",
        "n_hours",
        "forecast_mw",
    )


def correct_day_ahead(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `predicted_mw`, the day-ahead forecast scaled by the mean ratio of actual to forecast demand.

    The ratio is learned per source and time of day, and shrunk towards the source's overall
    ratio where history is sparse. Only the ids and the forecast are read from `targets`.
    """
    slot_key = ["source_id", "time_of_day"]
    time_of_day_expr = f"{tick_time_of_day()} AS time_of_day"
    ratios = training.selectExpr(
        "source_id", time_of_day_expr, "demand_actual / demand_dayaf AS ratio"
    ).filter(f"ratio BETWEEN 1 / {MAX_PLAUSIBLE_RATIO}D AND {MAX_PLAUSIBLE_RATIO}D")
    source_ratio_expr = "sum(total) OVER (PARTITION BY source_id) / sum(n) OVER (PARTITION BY source_id)"
    correction_factors = (
        ratios.groupBy(*slot_key)
        .agg(*named_columns(total="sum(ratio)", n="count(*)"))
        .selectExpr(
            *slot_key, f"(total + 0.25 * {source_ratio_expr}) / (n + 0.25) AS factor"
        )
    )
    return (
        targets.selectExpr("*", time_of_day_expr)
        .join(correction_factors, slot_key, "left")
        .selectExpr(
            "* EXCEPT (time_of_day, factor)",
            "demand_dayaf * coalesce(factor, 1D) AS predicted_mw",
        )
    )


def predict_hour_ahead_interval(
    training: DataFrame, targets: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Add `low_mw` and `high_mw`, a prediction interval around the hour-ahead forecast with the given `coverage`.

    Errors are normalized by each source's error scale, then pooled across sources to compute
    quantiles for each hour of the day. Only the ids and the forecast are read from `targets`.
    """
    errors = training.selectExpr(
        "source_id", "hour_no", "demand_actual / demand_houraf - 1 AS error"
    )
    total_error_expr = f"sum(least(abs(error), {10 * TYPICAL_ERROR}D)) + {SLOTS_PER_DAY} * {TYPICAL_ERROR}D"
    scale_expr = f"({total_error_expr}) / (count(*) + {SLOTS_PER_DAY})"
    scales = materialize(
        errors.groupBy("source_id").agg(*named_columns(scale=scale_expr))
    )

    # Bins of width 0.01 over [-20, 20] limit the histogram to 4,001 rows per hour.
    histogram = (
        errors.join(scales, "source_id")
        .groupBy(
            "hour_no",
            *named_columns(
                units=f"rint(100 * {clamp('error / scale', -20, 20)}) / 100"
            ),
        )
        .agg(*named_columns(n="count(*)"))
    )
    cdf_expr = "sum(n) OVER (PARTITION BY hour_no ORDER BY units) / sum(n) OVER (PARTITION BY hour_no)"
    tail_prob = (1 - coverage) / 2
    quantiles = (
        histogram.selectExpr("*", f"{cdf_expr} AS reached")
        .groupBy("hour_no")
        .agg(
            *named_columns(
                low=f"min(units) FILTER (WHERE reached >= {tail_prob}D)",
                high=f"min(units) FILTER (WHERE reached >= {1 - tail_prob}D)",
            )
        )
    )
    # Safe to broadcast: the quantiles have one row per hour of the day.
    return (
        targets.join(scales, "source_id", "left")
        .join(broadcast(quantiles), "hour_no", "left")
        .fillna({"scale": TYPICAL_ERROR, "low": -2.0, "high": 2.0})
        .selectExpr(
            "* EXCEPT (scale, low, high)",
            "demand_houraf * (1 + scale * low) AS low_mw",
            "demand_houraf * (1 + scale * high) AS high_mw",
        )
    )
