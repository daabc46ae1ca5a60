"""Jobs that maintain the stored fact table: appends, backfills, corrections, compaction and export."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions import named_columns
from gridloom.functions.clock import tick_time_of_day
from gridloom.operators import history
from gridloom.operators.fact import parse_measures_by_slot
from gridloom.operators.feed import normalize_hour_base
from gridloom.operators.reports import filter_files_by_days
from gridloom.plans.current import read_fact, read_feed, read_state
from gridloom.plans.fact_table import FactTable, export_folder, reserve_ids
from gridloom.runtime import materialize, run_concurrently
from gridloom.schema import CURTAILMENT, DAY_KEY, REPORT_MEASURES, ROW_KEY, SLOT_KEY
from gridloom.sources import fact_csv
from gridloom.sources.csv_files import read_lines
from gridloom.sources.splits import filter_by_keys, materialize_in_splits
from gridloom.sources.store import collect_distinct_months
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse


def backfill_curtailment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    hour_base: int | None = 0,
) -> DataFrame:
    """Backfill null curtailment in the store with newly published values.

    Returns all stored rows, with `backfilled` flagging those filled by any backfill. `hour_base` is the
    feed's first hour of the day; pass None to detect it per source.
    """
    fact_table = FactTable(Warehouse(spark, store_dir))
    stored_days, feed = run_concurrently(
        spark,
        lambda: fact_table.start_from(read_fact(spark, data_dir)).days(),
        lambda: materialize(
            normalize_hour_base(read_feed(spark, data_dir, store_dir), hour_base)
        ),
    )
    fact_table.backfill(stored_days, feed)
    return fact_table.rows.read().selectExpr(
        "row_id",
        *SLOT_KEY,
        "demand_actual",
        *CURTAILMENT,
        "filled_at IS NOT NULL AS backfilled",
    )


def update_from_redownloads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply publishers' corrections to previously loaded days.

    Non-null corrections overwrite stored values. Returns the changed rows, read back from the store.
    """
    stored_rows = read_fact(spark, data_dir, store_dir)
    files = read_table(spark, data_dir, "report_files")
    days = materialize(
        history.get_distinct_days(files).intersect(
            history.get_distinct_days(stored_rows)
        )
    )
    patch = parse_measures_by_slot(filter_files_by_days(files, days))
    patched_rows = history.apply_patch(
        stored_rows.join(days, DAY_KEY, "left_semi"), patch, SLOT_KEY, REPORT_MEASURES
    )
    fact_table, updated_rows = run_concurrently(
        spark,
        lambda: FactTable(Warehouse(spark, store_dir)).start_from(stored_rows).rows,
        lambda: materialize(patched_rows),
    )
    changed_rows = updated_rows.filter("n_changed > 0")
    changed_days = materialize(history.get_distinct_days(changed_rows))
    if months := collect_distinct_months(changed_days):
        fact_table.replace(updated_rows.join(changed_days, DAY_KEY, "left_semi"))

    rewritten_rows = fact_table.read(months).join(changed_days, DAY_KEY, "left_semi")
    stored_changes = rewritten_rows.join(
        changed_rows.select(*ROW_KEY, "n_changed"), ROW_KEY
    )
    return stored_changes.selectExpr("row_id", *SLOT_KEY, "n_changed", *REPORT_MEASURES)


def compact_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the store and remove rows with invalid slot keys.

    Returns one row per day with dropped and retained row counts. Invalid and conflicting rows are
    quarantined before the rewrite starts, so none can be lost.
    """
    warehouse = Warehouse(spark, store_dir)
    original_rows = read_fact(spark, data_dir, store_dir)
    affected_days = materialize(
        history.compute_day_coverage(original_rows)
        .filter("n_rows > n_slots")
        .select(*DAY_KEY)
    )
    affected_rows = materialize_in_splits(
        filter_by_keys(original_rows, affected_days, DAY_KEY)
    )
    rejected_rows = materialize(history.find_rejected_rows(affected_rows))
    warehouse.table("rejected_fact_rows").replace(
        rejected_rows.filter("reason != 'identical'")
    )
    cleaned_rows = filter_by_keys(affected_rows, rejected_rows, ROW_KEY, "left_anti")
    compacted_rows = warehouse.publish(
        "fact",
        filter_by_keys(original_rows, affected_days, DAY_KEY, "left_anti").unionByName(
            cleaned_rows
        ),
    )

    retained_totals = history.compute_day_totals(compacted_rows).selectExpr(
        *DAY_KEY, "n_rows AS n_after", "demand_sum"
    )
    dropped_counts = rejected_rows.groupBy(*DAY_KEY).agg(
        *named_columns(
            n_invalid="count_if(reason = 'invalid_key')",
            n_identical="count_if(reason = 'identical')",
            n_conflicting="count_if(reason = 'conflicting')",
        )
    )
    count_columns = ["n_invalid", "n_identical", "n_conflicting", "n_after"]
    daily_summary = retained_totals.join(dropped_counts, DAY_KEY, "full").fillna(
        0, count_columns
    )
    return daily_summary.selectExpr(
        *DAY_KEY,
        f"{' + '.join(count_columns)} AS n_before",
        *count_columns,
        "demand_sum",
    )


def _read_archive_lines(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    if archive_dir:
        return fact_csv.file_lines(spark, archive_dir)
    return fact_csv.archive_lines(read_table(spark, data_dir, "history_files"))


def import_history_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Convert legacy fact CSV files to Parquet, quarantining malformed lines.

    Returns one row per parseable line, including duplicates. Reads from `archive_dir` if given, otherwise
    from `history_files`.
    """
    warehouse = Warehouse(spark, store_dir)
    lines = _read_archive_lines(spark, data_dir, archive_dir)
    imported_rows, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("archived_fact", fact_csv.cast_to_schema(lines)),
        lambda: warehouse.table("rejected_archive_lines").rewrite(
            fact_csv.rejected_lines(lines)
        ),
    )
    return imported_rows


def get_archived_readings(lines: DataFrame) -> DataFrame:
    """Return the first archived row for each valid slot key, adding its `slot` within the day."""
    readings = history.get_readings(
        fact_csv.cast_to_schema(lines), order="archive_id, line_no"
    )
    return readings.selectExpr("*", f"{tick_time_of_day()} AS slot")


def _resolve_operators(stored_days: DataFrame, state: DataFrame) -> DataFrame:
    latest_operators = stored_days.groupBy("source_id").agg(
        *named_columns(stored="max_by(operator_id, last_row_id)")
    )
    joined = latest_operators.join(state, "source_id", "full")
    return joined.selectExpr(
        "source_id", "coalesce(stored, operator_id) AS operator_id"
    )


def _report_unassigned_sources(warehouse: Warehouse, days: DataFrame) -> None:
    sources = (
        days.filter("operator_id IS NULL")
        .selectExpr("source_id", "'no_operator' AS reason")
        .distinct()
    )
    if n_sources := warehouse.publish("unassigned_sources", sources).count():
        message = f"{n_sources} sources have no operator, so analyses by operator will leave them out"
        warnings.warn(f"{message}; see the table unassigned_sources", stacklevel=3)


def append_archived_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Append earlier or missing days to the store from legacy CSV files.

    Existing days are never overwritten. Returns control totals for every stored day. Reads from
    `archive_dir` if given, otherwise from `history_files`.

    Archives have no operator, so new rows inherit it from their source's latest row, falling back to the
    source's state. Sources with neither trigger a warning and are listed in `unassigned_sources`.
    """
    warehouse = Warehouse(spark, store_dir)
    fact_table = FactTable(warehouse)
    stored_days, archived_readings = run_concurrently(
        spark,
        lambda: fact_table.start_from(
            read_fact(spark, data_dir, store_dir, optional=True)
        ).days(),
        lambda: materialize(
            get_archived_readings(_read_archive_lines(spark, data_dir, archive_dir))
        ),
    )
    archived_days = materialize(
        archived_readings.groupBy(*DAY_KEY).agg(*named_columns(n_offered="count(*)"))
    )
    operators = _resolve_operators(
        stored_days, read_state(spark, data_dir, store_dir, optional=True)
    )
    missing_days = archived_days.join(stored_days, DAY_KEY, "left_anti")
    new_days = reserve_ids(
        missing_days.join(operators, "source_id", "left"), stored_days
    )
    if not new_days.isEmpty():
        _report_unassigned_sources(warehouse, new_days)
        fact_table.append_days(archived_readings.join(new_days, DAY_KEY))

    return (
        fact_table.days()
        .join(stored_days.selectExpr(*DAY_KEY, "'store' AS origin"), DAY_KEY, "left")
        .join(archived_days, DAY_KEY, "left")
        .selectExpr(
            *DAY_KEY,
            "coalesce(origin, 'archive') AS origin",
            "n_rows",
            "n_pending",
            "demand_sum",
            "IF(origin = 'store', coalesce(n_offered, 0), 0) AS n_ignored",
        )
    )


def export_fact_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the fact table as one CSV file per source, for spreadsheet and pandas users.

    Writes `fact_csv/source_id=<id>/fact.csv` in the store directory, overwriting any previous export.
    Returns the lines read back from the files, with the header as line 0.
    """
    export_dir = fact_csv.write_fact_csv(
        read_fact(spark, data_dir, store_dir),
        export_folder(Warehouse(spark, store_dir)),
    )
    return read_lines(spark, export_dir).drop("file_key")
