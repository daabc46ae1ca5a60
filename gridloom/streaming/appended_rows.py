"""Streaming jobs over rows appended to `grid_history`: sliding-window system totals and oversupply alerts.

A source's rows arrive in `row_id` order and are deduplicated to the first row per slot, however late the
duplicates arrive. `dropDuplicates` would keep an arbitrary row within a batch, and its state would grow
by one entry per slot without bound. Deduplication state is stored in month-partitioned tables instead,
and each micro-batch reads only the partitions for its own months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from gridloom.functions import (
    named_columns,
    safe_ratio,
    sum_columns,
    sum_ignoring_nulls,
)
from gridloom.functions.clock import (
    slot_total_to_energy,
    tick_to_timestamp,
    tick_time_of_day,
)
from gridloom.operators.history import (
    get_distinct_days,
    get_readings,
    partition_readings_by_day,
)
from gridloom.operators.timeline import DAY_WINDOW
from gridloom.runtime import run_concurrently, working_tables
from gridloom.schema import DAY_KEY, EMISSIONS, SLOT_KEY
from gridloom.sources.store import collect_distinct_months
from gridloom.sources.tables import stream_table
from gridloom.sources.warehouse import Warehouse
from gridloom.streaming.runner import process_available_batches, upsert

# Hysteresis thresholds on the wind and solar share of demand: open at or above the first, close below the second.
ALERT_OPEN_THRESHOLD = 0.5
ALERT_CLOSE_THRESHOLD = 0.4

_SLOTS_PER_QUARTER_HOUR = 3
_MEASURES = {
    "demand": "demand_actual",
    "renewable": "renewable_mw",
    "co2": sum_ignoring_nulls(EMISSIONS.measures),
}
_SUMS = {name: f"sum({name})" for name in _MEASURES}


def detect_alerts(shares_df: DataFrame) -> DataFrame:
    """Detect alerts in whole days of readings with a `share` column. Between the thresholds, the prior state holds."""
    state_expr = f"CASE WHEN share >= {ALERT_OPEN_THRESHOLD}D THEN true WHEN share < {ALERT_CLOSE_THRESHOLD}D THEN false END"
    return (
        shares_df.filter("share IS NOT NULL")
        .selectExpr(
            "*",
            f"coalesce(last({state_expr}, true) OVER ({DAY_WINDOW}), false) AS is_open",
        )
        .selectExpr(
            "*", f"is_open AND NOT lag(is_open, 1, false) OVER ({DAY_WINDOW}) AS opens"
        )
        .selectExpr("*", f"count_if(opens) OVER ({DAY_WINDOW}) AS alert_no")
        .filter("alert_no > 0")
        .groupBy(*DAY_KEY, "alert_no")
        .agg(
            *named_columns(
                opened_at=tick_to_timestamp("min(tick)"),
                closed_at=tick_to_timestamp("min(IF(is_open, NULL, tick))"),
                n_slots="count_if(is_open)",
                peak_share="max(share)",
            )
        )
    )


def stream_oversupply_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for periods when the wind and solar share of demand makes curtailment likely.

    Returns one row per alert. An alert opens at 50 percent and closes only below 40 to prevent flapping, and
    state resets daily. A late row can change any alert on its day, so each day in a batch is fully recomputed.
    """
    warehouse = Warehouse(spark, store_dir)
    shares_table = warehouse.table("slot_shares")
    alerts_table = warehouse.table("oversupply_alerts")
    share_expr = safe_ratio(sum_columns(["solar_mw", "wind_mw"]), "demand_actual")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = shares_table.read(collect_distinct_months(batch_df)).join(
            get_distinct_days(batch_df), DAY_KEY, "left_semi"
        )
        incoming_df = batch_df.selectExpr(*SLOT_KEY, "row_id", f"{share_expr} AS share")
        with working_tables(spark) as materialize:
            merged_df = materialize(
                partition_readings_by_day(incoming_df.unionByName(existing_df))
            )
            run_concurrently(
                spark,
                lambda: upsert(shares_table, merged_df),
                lambda: upsert(alerts_table, detect_alerts(merged_df)),
            )

    process_available_batches(
        warehouse,
        "oversupply_alerts",
        stream_table(spark, data_dir, "grid_history", files_per_batch),
        process_batch,
    )
    return alerts_table.read().drop("report_date")


def _filter_unseen_slots(batch_df: DataFrame, counted_slots_df: DataFrame) -> DataFrame:
    """Return the first row of each slot not set in the `counted_slots_df` bitmap, with its bit's `word` and `mask`."""
    bit_position_exprs = {
        "word": f"int({tick_time_of_day()} DIV 64)",
        "mask": f"shiftleft(1L, int({tick_time_of_day()} % 64))",
    }
    readings_df = get_readings(batch_df).select(
        *DAY_KEY,
        "operator_id",
        "tick",
        *named_columns(**bit_position_exprs, **_MEASURES),
    )
    day_bitmaps_df = counted_slots_df.join(
        get_distinct_days(batch_df), DAY_KEY, "left_semi"
    )
    seen_df = day_bitmaps_df.groupBy(*DAY_KEY, "word").agg(
        *named_columns(seen="bit_or(slots)")
    )
    return readings_df.join(seen_df, [*DAY_KEY, "word"], "left").filter(
        "coalesce(seen, 0) & mask = 0"
    )


def stream_system_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sliding-window hourly totals for an operator's live dashboard.

    Returns one row per operator and one-hour window, sliding every 15 minutes. Each batch stores a bitmap of
    the slots it counted and their partial sums per quarter hour. A window is the sum of four quarter hours.
    """
    warehouse = Warehouse(spark, store_dir)
    counted_slots_table = warehouse.table("counted_slots")
    totals_table = warehouse.table("quarter_hour_totals")
    quarter_hour_cols = named_columns(
        quarter_start=tick_to_timestamp(f"tick - pmod(tick, {_SLOTS_PER_QUARTER_HOUR})")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Keep replays idempotent: a batch ignores the bits set by its earlier attempt and replaces its own totals.
        prior_slots_df = counted_slots_table.read(
            collect_distinct_months(batch_df)
        ).filter(f"batch_id < {batch_id}")
        with working_tables(spark) as materialize:
            unseen_df = materialize(
                _filter_unseen_slots(batch_df, prior_slots_df)
            ).selectExpr("*", f"{batch_id}L AS batch_id")
            bitmaps_df = unseen_df.groupBy("batch_id", *DAY_KEY, "word").agg(
                *named_columns(slots="bit_or(mask)")
            )
            totals_df = unseen_df.groupBy(
                "batch_id", "operator_id", *quarter_hour_cols
            ).agg(*named_columns(n_readings="count(*)", **_SUMS))
            run_concurrently(
                spark,
                lambda: counted_slots_table.append(bitmaps_df),
                lambda: upsert(totals_table, totals_df),
            )
        counted_slots_table.tidy()

    process_available_batches(
        warehouse,
        "system_totals",
        stream_table(spark, data_dir, "grid_history", files_per_batch),
        process_batch,
    )
    grouped_by_window = totals_table.read().groupBy(
        "operator_id", window("quarter_start", "1 hour", "15 minutes")
    )
    return grouped_by_window.agg(
        *named_columns(n_readings="sum(n_readings)", **_SUMS)
    ).selectExpr(
        "operator_id",
        "window.start AS window_start",
        "n_readings",
        f"{slot_total_to_energy('demand')} AS demand_mwh",
        f"{slot_total_to_energy('renewable')} AS renewable_mwh",
        f"{slot_total_to_energy('co2')} AS co2_tonnes",
    )
