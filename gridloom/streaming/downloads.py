"""Streaming jobs over landed reports: fact table ingestion, day completeness and file quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from gridloom.functions import named_columns
from gridloom.functions.clock import date_literal
from gridloom.operators import quality, reports
from gridloom.plans.current import read_fact, read_feed, read_state
from gridloom.plans.fact_table import FactTable
from gridloom.schema import DAY_KEY, DEFAULT_RUN_DATE, FACT_COLUMNS
from gridloom.sources.landing import stream_wide_reports
from gridloom.sources.store import collect_distinct_months
from gridloom.sources.tables import stream_table
from gridloom.sources.warehouse import Warehouse
from gridloom.streaming.ingest import CachedFeedIngest, StreamedFeedIngest
from gridloom.streaming.runner import process_available_batches, upsert_stream

# A day's reports are due by this hour of the next day.
DEADLINE_HOUR = 12


def _stream_report_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None, per_batch: int | None
) -> DataFrame:
    if landing_dir:
        return stream_wide_reports(spark, landing_dir, per_batch).drop("n_bytes")
    return stream_table(spark, data_dir, "report_files", per_batch)


def stream_ingest_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest reports into the fact table as they land, regardless of arrival order or batching.

    Days between each source's cursor and the run date are built as in the batch job and overwrite any
    stored rows. Backfills and analyses then treat them like any other day. Returns the rows of those days.
    A new store is seeded from `grid_history`; a trial run (no `store_dir`) starts empty. Reports are read
    from `landing_dir` if given, otherwise from `report_files`.
    """
    fact = FactTable(Warehouse(spark, store_dir))
    if store_dir:
        fact.start_from(read_fact(spark, data_dir, optional=True))
    state = read_state(spark, data_dir, store_dir)
    current_feed = read_feed(spark, data_dir, store_dir, optional=True)
    ingest = CachedFeedIngest(fact, state, run_date, current_feed)
    ingest.resume()
    file_stream = _stream_report_files(spark, data_dir, landing_dir, files_per_batch)
    process_available_batches(
        fact.warehouse, "ingest_reports", file_stream, ingest.take
    )
    built_days = ingest.built.read()
    fact_rows = fact.rows.read(collect_distinct_months(built_days)).join(
        built_days, DAY_KEY
    )
    return fact_rows.selectExpr(
        *DAY_KEY, "int(row_id - first_id) AS slot", *FACT_COLUMNS[1:]
    )


def stream_maintain_fact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Keep the fact table up to date from two streams: landed reports and curtailment releases.

    Previously stored days are only backfilled. New days are built with the curtailment they would have
    received had all input arrived in event-time order, so batching and interleaving don't affect the result.
    Each release must arrive in a single batch, and a source's releases must arrive in order. Run this
    instead of, not alongside, `stream_ingest_reports` and `stream_backfill_curtailment`.

    Returns one row of control totals per stored day. `built_at` is when a new day's last selected report
    landed, and `filled_at` identifies the release that supplied its curtailment.
    """
    fact = FactTable(Warehouse(spark, store_dir)).start_from(
        read_fact(spark, data_dir, optional=True)
    )
    ingest = StreamedFeedIngest(fact, read_state(spark, data_dir, store_dir), run_date)
    release_stream = stream_table(spark, data_dir, "feed_lines", files_per_batch)
    process_available_batches(
        fact.warehouse, "maintain_releases", release_stream, ingest.take_releases
    )
    ingest.resume()
    file_stream = _stream_report_files(spark, data_dir, landing_dir, files_per_batch)
    process_available_batches(
        fact.warehouse, "maintain_reports", file_stream, ingest.take
    )
    total_columns = ["n_rows", "n_pending", "demand_sum", "wind_sum", "solar_sum"]
    days = fact.days().join(ingest.built.read(), DAY_KEY, "left")
    return days.selectExpr(
        *DAY_KEY,
        "built_at",
        "coalesce(fetched_at, filled_at) AS filled_at",
        *total_columns,
    )


def stream_day_completion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track which reports are still missing for each day, to help follow up with late publishers.

    Returns one row per downloaded day. A day is `overdue` if it was completed after noon of the next day,
    or if it is before the run date and still incomplete.
    """
    file_stream = reports.check_layout(
        stream_table(spark, data_dir, "report_files", files_per_batch)
    )
    arrivals = upsert_stream(
        Warehouse(spark, store_dir),
        "day_arrivals",
        reports.aggregate_day_arrivals(file_stream),
    )
    deadline_expr = f"CAST(date_add(report_date, 1) AS TIMESTAMP_NTZ) + INTERVAL '{DEADLINE_HOUR}' HOUR"
    return reports.compute_day_completeness(arrivals).selectExpr(
        "* EXCEPT (n_kinds)",
        f"coalesce(completed_at > {deadline_expr}, report_date < {date_literal(run_date)}) AS overdue",
    )


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count files by quality status and landing hour, to show when a publisher's data quality degrades.

    Returns one row per operator, hour and status. Redelivered files are deduplicated. The stream aggregates
    by source, and operators are joined afterwards: a join inside the stream would be skewed, sending all
    files of a high-volume source through one task.
    """
    source_counts = (
        quality.with_quality_status(
            stream_table(spark, data_dir, "report_files", files_per_batch)
        )
        .select("file_id", *DAY_KEY, "landed_at", "status")
        .dropDuplicates(["file_id"])
        .groupBy("source_id", window("landed_at", "1 hour"), "status")
        .agg(*named_columns(n_files="count(*)", oldest_date="min(report_date)"))
        .selectExpr(
            "source_id",
            "window.start AS window_start",
            "status",
            "n_files",
            "oldest_date",
        )
    )
    return (
        upsert_stream(Warehouse(spark, store_dir), "quality_counts", source_counts)
        .join(read_state(spark, data_dir, store_dir), "source_id")
        .groupBy("operator_id", "window_start", "status")
        .agg(*named_columns(n_files="sum(n_files)", oldest_date="min(oldest_date)"))
    )
