"""Jobs that initialize and repair each source's saved cursor, token and horizon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import cursors
from gridloom.plans.current import read_fact, read_feed, read_state
from gridloom.runtime import materialize, run_concurrently
from gridloom.schema import DEFAULT_RUN_DATE
from gridloom.sources.warehouse import Warehouse


def initialize_cursors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Initialize cursors for new sources and report each source's backlog in days.

    Returns one row per source, with `run_mode` set to `resume`, `first_run` or `bad_start`.
    """
    warehouse = Warehouse(spark, store_dir)
    state = read_state(spark, data_dir, store_dir)
    initialized_state = cursors.with_cursor(state)
    rejected_start_dates = initialized_state.filter(
        "run_mode = 'bad_start'"
    ).selectExpr("source_id", "start_text", "'not_a_date' AS reason")
    run_concurrently(
        spark,
        lambda: warehouse.table("state").rewrite(
            cursors.save_cursor(initialized_state, "cursor_date")
        ),
        lambda: warehouse.table("rejected_start_dates").rewrite(rejected_start_dates),
    )
    return cursors.cursor_status(state, run_date)


def recover_after_crash(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile the saved ingest state with the stored data and repair it.

    Use this on state inherited from a non-atomic loader. Returns one row per source. Run `compact_history`
    if `n_repeated` is positive, and `backfill_curtailment` if `n_overdue` is positive.
    """
    warehouse = Warehouse(spark, store_dir)
    state, history, feed = (
        reader(spark, data_dir, store_dir)
        for reader in (read_state, read_fact, read_feed)
    )
    reconciliation = materialize(cursors.reconcile(state, history, feed))
    repaired_state = cursors.save_horizon(
        cursors.save_cursor(reconciliation, "repaired_cursor"), "repaired_horizon"
    )
    warehouse.table("state").rewrite(repaired_state)
    return reconciliation.selectExpr(
        "source_id",
        "saved_cursor",
        "repaired_cursor",
        "saved_horizon",
        "repaired_horizon",
        "n_overdue",
        "n_repeated",
    )
