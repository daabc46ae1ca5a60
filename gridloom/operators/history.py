"""Operators for deduplicating, auditing and patching the stored fact table.

Earlier runs may have appended a day twice, so a slot key is not unique. A *reading* is the
first row appended for a valid slot key. A row is *pending* while its curtailment is unknown.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions import named_columns
from gridloom.functions.clock import (
    from_utc,
    hours_between,
    to_tick,
    tick_to_timestamp,
    to_utc,
)
from gridloom.operators.ordering import id_block, with_running_totals
from gridloom.operators.timeline import with_day_padding
from gridloom.schema import (
    CURTAILMENT,
    DAY_KEY,
    MEASURES,
    SLOT_KEY,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
)
from gridloom.sources.splits import repartition_by_key, repartition_if_large

IS_VALID_SLOT = (
    f"(hour_no BETWEEN 0 AND 23 AND interval_no BETWEEN 1 AND {SLOTS_PER_HOUR})"
)
IS_PENDING = "(" + " OR ".join(f"{column} IS NULL" for column in CURTAILMENT) + ")"

# The grid's DST transitions occur at 02:00, skipping hour 2 in spring and repeating hour 1 in autumn.
_SKIPPED_HOUR, _REPEATED_HOUR = 2, 1


def filter_valid_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a valid slot key, including duplicates, and add their `tick`."""
    return history.filter(IS_VALID_SLOT).selectExpr(
        "*", f"{to_tick('report_date')} AS tick"
    )


def _deduplicate_by_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS copy_no")
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def get_readings(history: DataFrame, order: str = "row_id") -> DataFrame:
    """Return the first row for each valid slot key, with its `tick`.

    Spark also applies the rank filter before the shuffle, so each input partition emits only one
    row per slot, regardless of duplicates. A history too large for the session's partition count
    is instead repartitioned by slot across more tasks and deduplicated after the shuffle.
    """
    key = ["source_id", "tick"]
    return _deduplicate_by_key(
        repartition_if_large(filter_valid_rows(history), *key), key, order
    )


def partition_readings_by_day(
    history: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Return the readings, partitioned so that windows and aggregates within a day need no further shuffle.

    With padding (see `timeline.with_day_padding`) the day is `host_day`, otherwise `report_date`.
    Rows are deduplicated first, so a day has at most 288 rows however often it was stored. A history too large
    for the session's partition count is repartitioned by day up front, and without padding needs no second shuffle.
    """
    if before or after:
        return repartition_by_key(
            with_day_padding(get_readings(history), before, after),
            "source_id",
            "host_day",
        )
    valid_rows = filter_valid_rows(history)
    if (by_day := repartition_if_large(valid_rows, *DAY_KEY)) is not valid_rows:
        return _deduplicate_by_key(by_day, ["tick", *DAY_KEY], "row_id")
    return get_readings(history).repartition(*DAY_KEY)


def compute_day_coverage(history: DataFrame, **aggregates: str) -> DataFrame:
    """Compute `n_rows`, the distinct valid slot count `n_slots`, and any extra aggregates per stored day.

    Slots are counted with a bitmap, so each input partition shuffles only one small row per day.
    """
    slot_expr = f"(hour_no * {SLOTS_PER_HOUR} + interval_no - 1)"
    word_indices = range(math.ceil(SLOTS_PER_DAY / 64))
    bitmap_words = [
        f"bit_or(IF(slot DIV 64 = {i}, shiftleft(1L, slot % 64), 0L))"
        for i in word_indices
    ]
    return (
        history.selectExpr("*", f"IF({IS_VALID_SLOT}, {slot_expr}, NULL) AS slot")
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_slots=" + ".join(f"bit_count({word})" for word in bitmap_words),
                **aggregates,
            )
        )
    )


def filter_pending_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a null curtailment value. Nulls in other columns are ignored."""
    return history.filter(IS_PENDING)


def get_distinct_days(df: DataFrame) -> DataFrame:
    """Return the distinct (source, date) pairs."""
    return df.select(*DAY_KEY).distinct()


def compute_day_totals(
    history: DataFrame, *extra_keys: str, **aggregates: str
) -> DataFrame:
    """Compute control totals and any extra aggregates per stored day, including duplicates."""
    return history.groupBy(*DAY_KEY, *extra_keys).agg(
        *named_columns(
            n_rows="count(row_id)",
            n_pending=f"count_if(row_id IS NOT NULL AND {IS_PENDING})",
            demand_sum="sum(demand_actual)",
            wind_sum="sum(wind_curtail_mw)",
            solar_sum="sum(solar_curtail_mw)",
            **aggregates,
        )
    )


def reserve_row_ids(days: DataFrame, last_row_id: int) -> DataFrame:
    """Reserve a day's worth of row ids above `last_row_id` for each distinct day, starting at its `first_id`.

    A row's id is `first_id` plus its slot, so ids are unique across sources and increase with the date.
    """
    # Count days in blocks by date and source hash bucket, so the single-partition window sees only one total per block.
    block_expr = "struct(report_date, pmod(xxhash64(source_id), 256) AS sources)"
    numbered = with_running_totals(
        days.selectExpr("*", "0 AS everyone"),
        ["everyone"],
        block_expr,
        "source_id",
        days="1",
    )
    return numbered.selectExpr(
        *days.columns, f"{last_row_id + 1}L + days_before * {SLOTS_PER_DAY} AS first_id"
    )


def find_rejected_rows(history: DataFrame) -> DataFrame:
    """Return the invalid and duplicate rows, each with a `reason`: `invalid_key`, `identical` or `conflicting`."""
    measures = f"array({', '.join(MEASURES)})"
    readings = get_readings(history).selectExpr(
        *SLOT_KEY, "row_id AS kept_id", f"{measures} AS kept"
    )
    reason = f"CASE WHEN kept IS NULL THEN 'invalid_key' WHEN {measures} = kept THEN 'identical' ELSE 'conflicting' END"
    rejected = (
        repartition_if_large(history, *SLOT_KEY)
        .join(readings, SLOT_KEY, "left")
        .filter("row_id IS DISTINCT FROM kept_id")
    )
    return rejected.selectExpr(*history.columns, f"{reason} AS reason")


def apply_patch(
    df: DataFrame, patch: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` with the patch's non-null values and count the changed cells in `n_changed`.

    The patch must have at most one row per key. No rows are inserted or deleted.
    """
    updates = patch.selectExpr(*key, *(f"{name} AS new_{name}" for name in columns))
    change_flags = ", ".join(
        f"new_{name} IS NOT NULL AND new_{name} IS DISTINCT FROM {name}"
        for name in columns
    )
    return df.join(updates, list(key), "left").selectExpr(
        *(
            f"coalesce(new_{name}, {name}) AS {name}" if name in columns else name
            for name in df.columns
        ),
        f"size(array_remove(array({change_flags}), false)) AS n_changed",
    )


def convert_to_utc(history: DataFrame) -> DataFrame:
    """Compute the UTC timestamp of every row with a valid slot key.

    Nonexistent local times in the spring DST gap become null. Rows with an ambiguous local time
    in autumn alternate between daylight and standard time, in append order.
    """
    timestamped = filter_valid_rows(history).select(
        "row_id",
        "source_id",
        "hour_no",
        *named_columns(
            slot_time=tick_to_timestamp("tick"), earlier=to_utc("slot_time")
        ),
    )
    later_utc = "earlier + INTERVAL '1' HOUR"
    is_ambiguous = expr(
        f"hour_no = {_REPEATED_HOUR} AND {from_utc(later_utc)} = slot_time"
    )
    is_nonexistent = f"hour_no = {_SKIPPED_HOUR} AND {from_utc('earlier')} != slot_time"
    unambiguous_rows = timestamped.filter(~is_ambiguous).selectExpr(
        "*", f"IF({is_nonexistent}, NULL, earlier) AS utc_time"
    )
    ambiguous_rows = with_running_totals(
        timestamped.filter(is_ambiguous),
        ["source_id", "slot_time"],
        id_block("row_id"),
        "row_id",
        copies="1",
    ).selectExpr(
        *timestamped.columns,
        f"IF(copies_before % 2 = 0, earlier, {later_utc}) AS utc_time",
    )
    return unambiguous_rows.unionByName(ambiguous_rows).selectExpr(
        "row_id",
        "source_id",
        "slot_time",
        f"{hours_between('slot_time', 'utc_time')} AS utc_offset_hours",
        "utc_time",
    )
