"""Time-series operators that work across day boundaries without moving a whole source into one partition.

Inputs have one row per series and `tick`, so each series has at most 288 rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridloom.functions import named_columns
from gridloom.functions.clock import tick_to_timestamp
from gridloom.schema import SLOTS_PER_DAY

DAY_WINDOW = "PARTITION BY source_id, report_date ORDER BY tick"
PADDED_DAY_WINDOW = "PARTITION BY source_id, host_day ORDER BY tick"
IS_HOST_DAY = "unix_date(report_date) = host_day"


def earliest_time_of_min(value: str) -> str:
    """Return a SQL aggregate for the earliest time of an integer's minimum within one `report_date`.

    The value and time of day are packed into one number so that Spark can use hash aggregation.
    A struct would force sort-based aggregation.
    """
    packed_min = f"min({value} * {SLOTS_PER_DAY}L + pmod(tick, {SLOTS_PER_DAY}))"
    return tick_to_timestamp(
        f"unix_date(report_date) * {SLOTS_PER_DAY}L + pmod({packed_min}, {SLOTS_PER_DAY})"
    )


def earliest_time_of_max(value: str) -> str:
    """Return a SQL aggregate for the earliest time of an integer's maximum within one `report_date`."""
    return earliest_time_of_min(f"-bigint({value})")


def with_day_padding(readings: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Pad each day with the last `before` slots of the previous day and the first `after` slots of the next.

    Window functions over `PADDED_DAY_WINDOW` can then look that far across midnight. Filter on
    `IS_HOST_DAY` afterwards to drop the padding rows.
    """
    first_day, last_day = (
        f"int(floor((tick + {offset}) / {SLOTS_PER_DAY}))"
        for offset in (-after, before)
    )
    return readings.selectExpr(
        "*", f"explode(sequence({first_day}, {last_day})) AS host_day"
    )


def _merge_adjacent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_step: int,
    aggregations: dict[str, str],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_tick"
    return (
        intervals.selectExpr(
            "*",
            f"IF(first_tick - lag(last_tick) OVER ({window}) <= {max_step}, 0, 1) AS starts_run",
        )
        .selectExpr(
            "*", f"sum(starts_run) OVER ({window} ROWS UNBOUNDED PRECEDING) AS run_no"
        )
        .groupBy(*keys, "run_no")
        .agg(
            *named_columns(
                **{
                    column: f"{agg_func}({column})"
                    for column, agg_func in aggregations.items()
                }
            )
        )
        .drop("run_no")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    max_step: int = 1,
    min_slots: int = 1,
    **aggregations: str,
) -> DataFrame:
    """Merge intervals into runs wherever one starts within `max_step` ticks of the previous one's end.

    Intervals and runs have `first_tick`, `last_tick` and `n_slots`; each input interval must lie within one day.
    `aggregations` maps additional columns to `sum`, `min` or `max`. Runs are first computed per day, and
    only those at a day boundary (at most two per day) are merged across days in a second pass.
    """
    aggregations = {
        "first_tick": "min",
        "last_tick": "max",
        "n_slots": "sum",
        **aggregations,
    }
    partition_keys = [*keys, "scope"]
    daily_intervals = intervals.selectExpr(
        "*", f"floor(first_tick / {SLOTS_PER_DAY}) AS scope"
    )
    at_day_boundary = (
        f"pmod(first_tick, {SLOTS_PER_DAY}) < {max_step} "
        f"OR pmod(last_tick, {SLOTS_PER_DAY}) >= {SLOTS_PER_DAY - max_step}"
    )
    daily_runs = (
        _merge_adjacent_intervals(
            daily_intervals, partition_keys, max_step, aggregations
        )
        .filter(f"n_slots >= {min_slots} OR {at_day_boundary}")
        .selectExpr(
            *keys, *aggregations, f"IF({at_day_boundary}, NULL, scope) AS scope"
        )
    )
    return (
        _merge_adjacent_intervals(daily_runs, partition_keys, max_step, aggregations)
        .filter(f"n_slots >= {min_slots}")
        .drop("scope")
    )
