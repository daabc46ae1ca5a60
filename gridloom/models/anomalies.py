"""Multivariate anomaly detection on daily demand, supply and emissions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from gridloom.functions import (
    clamp,
    double_array,
    named_columns,
    safe_ratio,
    sum_columns,
)
from gridloom.operators.history import partition_readings_by_day
from gridloom.operators.ordering import with_range_blocks, with_running_totals
from gridloom.runtime import materialize
from gridloom.schema import DAY_KEY, EMISSIONS, SLOTS_PER_DAY, SUPPLY


def _demand_ratio_expr(value_expr: str) -> str:
    not_null_filter = (
        f"FILTER (WHERE {value_expr} IS NOT NULL AND demand_actual IS NOT NULL)"
    )
    return safe_ratio(
        f"sum({value_expr}) {not_null_filter}", f"sum(demand_actual) {not_null_filter}"
    )


# Computed before the shuffle and sort, so that only a few columns go through them.
_DERIVED_MEASURES = {
    "forecast_gap": "abs(bigint(demand_dayaf) - demand_actual)",
    "total_co2": sum_columns(EMISSIONS.measures),
    "supply_gap": f"abs({sum_columns(SUPPLY.measures)} - demand_actual)",
    "net_gap": "abs(bigint(demand_actual) - solar_mw - wind_mw - demand_net)",
}

# Daily features. All are ratios or logarithms, so deviations are comparable across sources.
# All aggregate over hours, so single spikes, which rule-based checks already catch, don't dominate the ranking.
DAY_FEATURES = {
    "demand_level": "ln(avg(demand_actual))",
    "night_demand": safe_ratio(
        "avg(demand_actual) FILTER (WHERE hour_no BETWEEN 0 AND 5)",
        "avg(demand_actual)",
    ),
    "evening_demand": safe_ratio(
        "avg(demand_actual) FILTER (WHERE hour_no BETWEEN 16 AND 21)",
        "avg(demand_actual)",
    ),
    "forecast_error": _demand_ratio_expr("forecast_gap"),
    "renewable_share": _demand_ratio_expr("renewable_mw"),
    "gas_share": _demand_ratio_expr("natgas_mw"),
    "import_share": _demand_ratio_expr("imports_mw"),
    "carbon_intensity": _demand_ratio_expr("total_co2"),
    "supply_imbalance": _demand_ratio_expr("supply_gap"),
    "net_imbalance": _demand_ratio_expr("net_gap"),
}

# Deviations below this are negligible, even for a near-constant feature.
_MIN_SCALE = 0.005
_CLIP_SCALES = 4


def _compute_feature_deviations(history: DataFrame) -> DataFrame:
    """Centre each day's features on the source's medians. Null features get a deviation of zero.

    Partial days always differ from complete ones, and gaps are checked separately, so
    deviations are down-weighted steeply as a day's coverage falls.
    """
    coverage_aggs = {
        "n_readings": "int(count(*))",
        "weight": f"pow(count(demand_actual) / {SLOTS_PER_DAY}, 3)",
    }
    daily_features = (
        partition_readings_by_day(
            history.select("*", *named_columns(**_DERIVED_MEASURES))
        )
        .groupBy(*DAY_KEY)
        .agg(*named_columns(**coverage_aggs, **DAY_FEATURES))
    )
    deviation_exprs = {
        name: f"coalesce({name} - median({name}) OVER (PARTITION BY source_id), 0D) * weight"
        for name in DAY_FEATURES
    }
    return daily_features.select(
        *DAY_KEY, "n_readings", *named_columns(**deviation_exprs)
    )


def _estimate_precision_matrix(deviations: DataFrame) -> np.ndarray:
    """Estimate the inverse covariance matrix, clipping outliers so that they can't mask each other."""
    raw_scales = deviations.selectExpr(
        *(
            f"percentile(bround(least(abs({name}), 1), 4), 0.68)"
            for name in DAY_FEATURES
        )
    ).first()
    scales = np.maximum(np.nan_to_num(np.array(raw_scales, float)), _MIN_SCALE)
    clip_limits = dict(zip(DAY_FEATURES, (_CLIP_SCALES * scales).tolist()))
    clipped = deviations.select(
        *named_columns(
            **{name: clamp(name, -limit, limit) for name, limit in clip_limits.items()}
        )
    )
    row_idx, col_idx = np.triu_indices(len(DAY_FEATURES))
    feature_names = list(DAY_FEATURES)
    moments = clipped.selectExpr(
        *(
            f"avg({feature_names[i]} * {feature_names[j]})"
            for i, j in zip(row_idx, col_idx)
        )
    ).first()
    covariance = np.zeros((len(feature_names), len(feature_names)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = np.nan_to_num(
        np.array(moments, float)
    )
    return np.linalg.inv(
        covariance + np.diag(np.maximum(0.05 * scales**2, _MIN_SCALE**2))
    )


def _with_global_rank(scored_days: DataFrame) -> DataFrame:
    """Add `rank_no` by descending `score`, avoiding a single-partition sort."""
    sort_cols = ["lowness", *DAY_KEY]
    with_blocks = with_range_blocks(
        scored_days.selectExpr("*", "-score AS lowness", "0 AS everyone"), *sort_cols
    )
    with_counts = with_running_totals(
        with_blocks, ["everyone"], "range_block", ", ".join(sort_cols), days="1"
    )
    return with_counts.selectExpr(*scored_days.columns, "days_before + 1 AS rank_no")


def score_daily_anomalies(history: DataFrame) -> DataFrame:
    """Score every day by its Mahalanobis distance from its source's median features.

    A normal day scores 2 to 3. `rank_no` ranks days by descending score overall, and
    `source_rank` within each source. `main_trait` is the feature that contributes most to
    the score, and `deviation` is its deviation from the source's median.
    """
    deviations = materialize(_compute_feature_deviations(history))
    features_expr = f"array({', '.join(DAY_FEATURES)})"
    precision_expr = (
        f"array({', '.join(map(double_array, _estimate_precision_matrix(deviations)))})"
    )
    product_expr = f"transform({precision_expr}, row -> aggregate(zip_with(row, traits, (w, x) -> w * x), 0D, (a, b) -> a + b))"
    scored = deviations.select(
        *DAY_KEY,
        "n_readings",
        *named_columns(
            traits=features_expr,
            parts=f"zip_with(traits, {product_expr}, (x, pull) -> x * pull)",
            score="bround(sqrt(greatest(aggregate(parts, 0D, (a, b) -> a + b), 0D)), 6)",
            main="int(array_position(parts, array_max(parts))) - 1",
            main_trait=f"array({', '.join(map(repr, DAY_FEATURES))})[main]",
            deviation="traits[main]",
        ),
    )
    return _with_global_rank(scored.drop("traits", "parts", "main")).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY source_id ORDER BY score DESC, report_date) AS source_rank",
    )
