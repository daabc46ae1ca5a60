"""Predict curtailment from the share of demand met by wind and solar.

Each source starts curtailing at its own threshold share (`onset`). Sources behave similarly
relative to that threshold, so they share one response curve. All steps are plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridloom.functions import clamp, named_columns, safe_ratio, sum_columns
from gridloom.functions.clock import tick_time_of_day
from gridloom.operators.timeline import DAY_WINDOW
from gridloom.runtime import materialize
from gridloom.schema import SLOTS_PER_HOUR

_VARIABLE_RENEWABLE_SHARE = clamp(
    safe_ratio(sum_columns(["solar_mw", "wind_mw"]), "demand_actual"), 0, 2
)

# Conservative prior: a source with little history is assumed to curtail 75% of what the curve predicts.
_PRIOR_GAIN = 0.75
_PRIOR_WEIGHT = 0.4


def _estimate_curtailment_thresholds(training: DataFrame) -> DataFrame:
    """Estimate each source's `onset`: mean minus stddev of its share while curtailing solar, or its max share if it never did."""
    curtailed_filter = "FILTER (WHERE solar_curtail_mw > 0)"
    threshold_expr = f"coalesce(avg(variable_share) {curtailed_filter} - stddev_pop(variable_share) {curtailed_filter}, max(variable_share))"
    return materialize(
        training.groupBy("source_id").agg(*named_columns(onset=threshold_expr))
    )


def _with_response(
    df: DataFrame, is_training: str, expected_share_expr: str, target_expr: str
) -> DataFrame:
    """Add `response`, the mean of `target_expr` over training rows, binned by distance from the source's threshold.

    Rows with a null distance are binned by hour of day instead.
    """
    bin_expr = clamp(f"floor(({expected_share_expr} - onset) / 0.02D + 1e-9)", -8, 10)
    binned = df.join(
        _estimate_curtailment_thresholds(df.filter(is_training)), "source_id", "left"
    ).selectExpr("*", f"coalesce({bin_expr}, 100 + hour_no) AS bin")
    response_curve = materialize(
        binned.filter(is_training)
        .groupBy("bin")
        .agg(*named_columns(response=f"avg({target_expr})"))
    )
    # Safe to broadcast: the curve has one row per distance bin or hour, 43 at most.
    return (
        binned.join(broadcast(response_curve), "bin", "left")
        .fillna({"response": 0.0})
        .drop("onset", "bin")
    )


def estimate_curtailment(readings: DataFrame, is_training: str) -> DataFrame:
    """Add `estimated_mw` of wind plus solar curtailment, trained on the rows that match `is_training`.

    The shared response curve is scaled by a per-source gain fitted with ridge regression.
    """
    curtailed_fraction_expr = clamp(
        safe_ratio("wind_curtail_mw + solar_curtail_mw", "demand_actual"), 0, 1
    )
    with_shares = readings.selectExpr(
        "*",
        f"{_VARIABLE_RENEWABLE_SHARE} AS variable_share",
        f"{curtailed_fraction_expr} AS fraction",
    )
    with_response = _with_response(
        with_shares, is_training, "variable_share", "fraction"
    )
    gain_expr = f"(sum(response * fraction) + {_PRIOR_WEIGHT * _PRIOR_GAIN}D) / (sum(response * response) + {_PRIOR_WEIGHT}D)"
    gains = materialize(
        with_response.filter(is_training)
        .groupBy("source_id")
        .agg(*named_columns(gain=gain_expr))
    )
    return with_response.join(gains, "source_id", "left").selectExpr(
        *readings.columns,
        f"coalesce(gain, {_PRIOR_GAIN}D) * response * greatest(demand_actual, 0) AS estimated_mw",
    )


def estimate_solar_curtailment_risk(readings: DataFrame, is_training: str) -> DataFrame:
    """Add `risk`, the probability of solar curtailment, using measures lagged by at least an hour.

    The expected share is the latest non-null share as of an hour earlier, plus the source's mean
    change over that hour. Only rows that match `is_training` are used for training.
    """
    slot_key = ["source_id", "time_of_day"]
    lag_window = f"OVER ({DAY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {SLOTS_PER_HOUR} PRECEDING)"
    with_shares = readings.selectExpr(
        "*",
        f"{_VARIABLE_RENEWABLE_SHARE} AS variable_share",
        f"{tick_time_of_day()} AS time_of_day",
    )
    with_lag = materialize(
        with_shares.selectExpr(
            "*", f"last(variable_share, true) {lag_window} AS earlier_share"
        )
    )
    drift_expr = "avg(variable_share - earlier_share)"
    drifts = materialize(
        with_lag.filter(is_training)
        .groupBy(*slot_key)
        .agg(*named_columns(drift=drift_expr))
    )
    predictions = _with_response(
        with_lag.join(drifts, slot_key, "left"),
        is_training,
        "earlier_share + drift",
        "int(solar_curtail_mw > 0)",
    )
    return predictions.selectExpr(*readings.columns, "response AS risk")
