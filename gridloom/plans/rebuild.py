"""Rebuild a store from saved files alone, for disaster recovery or migration from another loader."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions import named_columns
from gridloom.functions.clock import date_literal
from gridloom.operators import feed as feeds
from gridloom.operators import history, quality, reports
from gridloom.operators.backfill import backfill
from gridloom.operators.fact import build_fact_for_days
from gridloom.plans.fact_store import get_archived_readings
from gridloom.plans.fact_table import FactTable, reserve_ids
from gridloom.plans.feed_tables import Publications, convert_releases, csv_entries
from gridloom.runtime import materialize, run_concurrently
from gridloom.schema import DAY_KEY, DEFAULT_RUN_DATE, FACT_COLUMNS
from gridloom.sources import fact_csv
from gridloom.sources.landing import scan_reports_of
from gridloom.sources.splits import repartition_if_large
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse


def _load_feed(
    warehouse: Warehouse, data_dir: str, state: DataFrame, files_dir: str
) -> DataFrame:
    """Cache each source's newly released workbook if it is readable, falling back to its feed CSV."""
    publications = Publications.read(
        warehouse.spark, data_dir, state, f"{files_dir}/pages", f"{files_dir}/workbooks"
    )
    refresh = convert_releases(warehouse, state, publications)
    saved_entries = csv_entries(warehouse, f"{files_dir}/feeds")[0].join(
        state, "source_id", "left_semi"
    )
    entries = saved_entries.join(refresh.sources, "source_id", "left_anti").unionByName(
        feeds.entries(refresh.new_feed)
    )
    cache = warehouse.table("feed_cache")
    cache.replace(entries, keys=refresh.sources)
    return cache.read()


def _load_reports(
    warehouse: Warehouse, state: DataFrame, files_dir: str, run_date: date
) -> DataFrame:
    assessed_files = materialize(
        quality.assess_file_quality(scan_reports_of(f"{files_dir}/reports", state))
    )
    warehouse.table("rejected_files").rewrite(
        quality.find_unusable_files(assessed_files)
    )
    warehouse.table("file_quality").replace(assessed_files)
    return assessed_files.filter(
        f"{reports.IS_USABLE} AND report_date < {date_literal(run_date)}"
    )


def _load_archives(warehouse: Warehouse, files_dir: str) -> DataFrame:
    lines = fact_csv.file_lines(warehouse.spark, f"{files_dir}/archives")
    warehouse.table("rejected_archive_lines").rewrite(fact_csv.rejected_lines(lines))
    return materialize(get_archived_readings(lines))


def rebuild_from_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    hour_base: int | None = 0,
    *,
    files_dir: str,
) -> DataFrame:
    """Rebuild the fact table and the feed cache from saved files, ignoring cursors.

    `files_dir` contains the subdirectories `reports`, `archives`, `pages`, `workbooks` and `feeds`. Only
    `ingest_state` is read from the data directory. Complete days before the run date are built from reports,
    and all other days from archives. Pending rows are backfilled from the feed. `hour_base` is the feed's
    first hour of the day; pass None to detect it per source.

    All new days are appended in a single write and existing days are preserved, so the job is idempotent.
    Returns all stored rows, with `row_no` within the day, `origin` and the source's `hour_base`.
    """
    warehouse = Warehouse(spark, store_dir)
    state = read_table(spark, data_dir, "ingest_state")
    fact_table = FactTable(warehouse)
    cached_feed, usable_files, archived_readings = run_concurrently(
        spark,
        lambda: _load_feed(warehouse, data_dir, state, files_dir),
        lambda: _load_reports(warehouse, state, files_dir, run_date),
        lambda: _load_archives(warehouse, files_dir),
    )
    day_origins = materialize(
        reports.summarize_complete_days(usable_files)
        .join(history.get_distinct_days(archived_readings), DAY_KEY, "full")
        .join(state, "source_id")
        .selectExpr(
            *DAY_KEY, "operator_id", "nvl2(file_ids, 'reports', 'archive') AS origin"
        )
    )
    new_days = reserve_ids(
        day_origins.join(fact_table.days(), DAY_KEY, "left_anti"), fact_table.days()
    )
    if not new_days.isEmpty():
        feed = materialize(feeds.normalize_hour_base(cached_feed, hour_base))
        report_days = new_days.filter("origin = 'reports'")
        report_rows = build_fact_for_days(
            feeds.with_covering_release(report_days, feeds.compute_feed_horizons(feed)),
            usable_files,
            feed,
        )
        archive_rows = backfill(
            repartition_if_large(archived_readings, *DAY_KEY).join(
                new_days.filter("origin = 'archive'"), DAY_KEY
            ),
            feed,
        )
        fact_table.append_days(
            report_rows.unionByName(archive_rows, allowMissingColumns=True)
        )

    detected_hour_bases = cached_feed.groupBy("source_id").agg(
        *named_columns(detected=feeds.DETECTED_HOUR_BASE)
    )
    return (
        repartition_if_large(fact_table.rows.read(), *DAY_KEY)
        .join(
            day_origins.drop("operator_id").join(
                detected_hour_bases, "source_id", "left"
            ),
            DAY_KEY,
            "left",
        )
        .selectExpr(
            *DAY_KEY,
            "row_number() OVER (PARTITION BY source_id, report_date ORDER BY row_id) - 1 AS row_no",
            "row_id",
            "operator_id",
            "origin",
            f"{'coalesce(detected, 0)' if hour_base is None else hour_base} AS hour_base",
            *(name for name in FACT_COLUMNS if name not in DAY_KEY),
        )
    )
