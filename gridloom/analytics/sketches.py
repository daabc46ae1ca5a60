"""Approximate quantiles and distinct counts from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import named_columns
from gridloom.functions.clock import month_start
from gridloom.operators.history import IS_PENDING, get_readings, filter_valid_rows
from gridloom.schema import REPORT_MEASURES

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error below 0.15 percent with 99 percent confidence.
KLL_SIZE = 2048
# An HLL sketch with 2**15 registers has a standard error of 0.6 percent.
HLL_LOG_SIZE = 15


def estimate_measure_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of every report measure per operator in a single pass."""
    sketch_structs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n_values, "
        f"kll_sketch_agg_bigint(bigint({name}), {KLL_SIZE}) AS sketch)"
        for name in REPORT_MEASURES
    )
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        get_readings(history)
        .groupBy("operator_id")
        .agg(*named_columns(summaries=f"array({sketch_structs})"))
        .selectExpr("operator_id", "inline_outer(summaries)")
        .filter("n_values > 0")
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks}))) AS (position, estimate)",
        )
        .selectExpr(
            "operator_id",
            "measure",
            f"array({', '.join(map(str, percentiles))})[position] AS percentile_no",
            "n_values",
            "int(estimate) AS estimate",
        )
    )


def build_daily_slot_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of all slot keys and pending slot keys, per operator and day."""
    return (
        filter_valid_rows(history)
        .selectExpr(
            "operator_id",
            "report_date",
            "xxhash64(source_id, tick) AS slot",
            f"{IS_PENDING} AS pending",
        )
        .groupBy("operator_id", "report_date")
        .agg(
            *named_columns(
                n_rows="count(*)",
                slots=f"hll_sketch_agg(slot, {HLL_LOG_SIZE})",
                pending_slots=f"hll_sketch_agg(IF(pending, slot, NULL), {HLL_LOG_SIZE})",
            )
        )
    )


def estimate_slot_coverage(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct slot counts per operator and month, per operator and overall."""
    group_cols = ["operator_id", "month_start"]
    group_level_expr = "IF(grouping(operator_id) = 1, 'all', IF(grouping(month_start) = 1, 'operator', 'operator_month'))"
    metric_exprs = {
        "n_rows": "sum(n_rows)",
        "approx_slots": "hll_sketch_estimate(hll_union_agg(slots))",
        "approx_pending": "hll_sketch_estimate(hll_union_agg(pending_slots))",
    }
    return (
        daily_sketches.selectExpr("*", f"{month_start('report_date')} AS month_start")
        .rollup(*group_cols)
        .agg(*named_columns(group_level=group_level_expr, **metric_exprs))
        .filter("n_rows > 0")
        .select("group_level", *group_cols, *metric_exprs)
    )
