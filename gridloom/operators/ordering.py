"""Ordered computations within groups that may be too large for one task.

A plain window sends a whole group to one task. These helpers split each group into ordered
blocks, run the window within each block, and carry state between blocks through one summary
row per block. `block_expr` must be non-decreasing in `order_by`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom.functions import named_columns
from gridloom.runtime import materialize


def id_block(column: str) -> str:
    """Return SQL that buckets an integer column into blocks of at most 65,536 distinct values."""
    return f"shiftright({column}, 16)"


def with_range_blocks(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add `range_block`, splitting rows into similar-sized ranges of the group and order columns, even under skew.

    Range boundaries are sampled, so the result is materialized to scratch space to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*sort_cols).selectExpr(
            "*", "spark_partition_id() AS range_block"
        )
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], block_expr: str, order_by: str, value_expr: str
) -> DataFrame:
    """Add `previous`, the lag of a non-null `value_expr` within the group. It is null for the first row."""
    partition_by = ", ".join(keys)
    with_blocks = df.selectExpr("*", f"{block_expr} AS block_no")
    previous_block_values = (
        with_blocks.groupBy(*keys, "block_no")
        .agg(*named_columns(last_value=f"max_by({value_expr}, ({order_by}))"))
        .selectExpr(
            *keys,
            "block_no",
            f"lag(last_value) OVER (PARTITION BY {partition_by} ORDER BY block_no) AS handed_on",
        )
    )
    lag_within_block = f"lag({value_expr}) OVER (PARTITION BY {partition_by}, block_no ORDER BY {order_by})"
    return (
        with_blocks.join(previous_block_values, [*keys, "block_no"])
        .selectExpr("*", f"coalesce({lag_within_block}, handed_on) AS previous")
        .drop("block_no", "handed_on")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], block_expr: str, order_by: str, **amounts: str
) -> DataFrame:
    """For each named amount, add `<name>_before`, its sum over the group's preceding rows, and `<name>_total`."""
    partition_by = ", ".join(keys)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cross_block_window = (
        f"(PARTITION BY {partition_by} ORDER BY block_no {preceding_frame})"
    )
    in_block_window = (
        f"(PARTITION BY {partition_by}, block_no ORDER BY {order_by} {preceding_frame})"
    )

    with_blocks = df.selectExpr("*", f"{block_expr} AS block_no")
    offsets = (
        with_blocks.groupBy(*keys, "block_no")
        .agg(
            *named_columns(
                **{f"{name}_sum": f"sum({amount})" for name, amount in amounts.items()}
            )
        )
        .selectExpr(
            *keys,
            "block_no",
            *(
                f"coalesce(sum({name}_sum) OVER {cross_block_window}, 0) AS {name}_offset"
                for name in amounts
            ),
            *(
                f"sum({name}_sum) OVER (PARTITION BY {partition_by}) AS {name}_total"
                for name in amounts
            ),
        )
    )
    running_total_exprs = [
        f"{name}_offset + coalesce(sum({sql}) OVER {in_block_window}, 0) AS {name}_before"
        for name, sql in amounts.items()
    ]
    return (
        with_blocks.join(offsets, [*keys, "block_no"])
        .selectExpr("*", *running_total_exprs)
        .drop("block_no", *(f"{name}_offset" for name in amounts))
    )


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_expr: str, **aggregates: str
) -> DataFrame:
    """Build a cumulative histogram of integer MW values per group, for computing exact percentiles.

    Returns one row per distinct non-null `value` with its count `n`, any extra `aggregates`, the
    cumulative count and sum (`n_through`, `sum_through`) and the group's `n_total`. The window sees
    only distinct values, so its size is bounded by the measure's range rather than the group's size.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_window = (
        f"OVER ({partition_clause} ORDER BY value ROWS UNBOUNDED PRECEDING)"
    )
    full_window = f"OVER ({partition_clause} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    total_exprs = {
        "n_through": f"sum(n) {cumulative_window}",
        "sum_through": f"sum(n * value) {cumulative_window}",
        "n_total": f"sum(n) {full_window}",
    }
    return (
        df.selectExpr("*", f"{value_expr} AS value")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*named_columns(n="count(*)", **aggregates))
        .select("*", *named_columns(**total_exprs))
    )
