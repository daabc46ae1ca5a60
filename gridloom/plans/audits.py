"""Read-only queries on the downloads, feed and ingest state tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridloom import schema
from gridloom.functions.clock import next_day_epoch_ms
from gridloom.operators import (
    backfill,
    cursors,
    fact,
    feed,
    history,
    quality,
    releases,
    reports,
)
from gridloom.plans.current import read_fact, read_feed, read_state
from gridloom.schema import CURTAILMENT, DEFAULT_RUN_DATE, REPORT_MEASURES, SLOT_KEY
from gridloom.sources.tables import read_table


def daily_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file statuses in one message per day for load monitoring.

    Returns one row per downloaded day. If any file has a quality issue, `listing` includes all of that day's files.
    """
    return quality.summarize_quality(read_table(spark, data_dir, "report_files"))


def alignment_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots where a report's time differs from the demand report's.

    Returns one row per complete day and non-demand report. Any shift means `build_fact_table` misaligns values.
    """
    return quality.detect_alignment_drift(read_table(spark, data_dir, "report_files"))


def series_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in a report's row labels, since reordered rows would silently swap measures.

    Returns one row per changed position. `moved` is true if the new label was at another position the day before.
    """
    return quality.detect_label_drift(read_table(spark, data_dir, "report_files"))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a report is revised after its first publication.

    Returns one row per re-download, with its changed, added and removed cells.
    """
    return quality.diff_report_revisions(read_table(spark, data_dir, "report_files"))


def emissions_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the emissions reports into a time series of CO2 by fuel."""
    return fact.parse_report_by_slot(
        read_table(spark, data_dir, "report_files"), schema.EMISSIONS
    )


def demand_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the demand reports into a time series of load and its two forecasts, with raw time labels."""
    return fact.parse_report_by_slot(
        read_table(spark, data_dir, "report_files"), schema.DEMAND
    )


def net_demand_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the net-demand reports into a time series of load minus wind and solar."""
    return fact.parse_report_by_slot(
        read_table(spark, data_dir, "report_files"), schema.NET_DEMAND
    )


def renewables_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the renewables reports into a time series of output by renewable fuel."""
    return fact.parse_report_by_slot(
        read_table(spark, data_dir, "report_files"), schema.RENEWABLES
    )


def supply_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the supply reports into a time series of output by resource, with batteries first."""
    return fact.parse_report_by_slot(
        read_table(spark, data_dir, "report_files"), schema.SUPPLY
    )


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format cells of the latest usable reports to one column per measure."""
    cells = reports.unpivot_report(
        reports.get_latest_usable_files(read_table(spark, data_dir, "report_files")),
        by_day=True,
    )
    return reports.pivot_series(cells, REPORT_MEASURES)


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for each downloaded day from its demand report's labels."""
    return fact.build_day_spine(read_table(spark, data_dir, "report_files"))


def plan_pending_days(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the days that are pending download.

    Returns one row per day between a source's cursor and the run date, with its request key and the
    number of reports already downloaded.
    """
    state = read_state(spark, data_dir)
    files = read_table(spark, data_dir, "report_files")
    return cursors.download_plan(state, files, run_date)


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each cursor past the days already stored, and return the publisher's key for the next day."""
    stored_days = history.get_distinct_days(read_fact(spark, data_dir))
    return cursors.advance_cursor(read_state(spark, data_dir), stored_days).selectExpr(
        "source_id",
        "cursor_date",
        "new_cursor",
        f"{next_day_epoch_ms('new_cursor')} AS next_day_key_ms",
    )


def parse_release_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract release metadata from each saved publication page.

    Returns one row per page, with its `token` and workbook `href`, either of which may be null.
    """
    return releases.parse_pages(
        read_table(spark, data_dir, "release_pages").drop("page_url")
    )


def detect_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources have a new release, along with its download link."""
    state = read_state(spark, data_dir)
    pages = read_table(spark, data_dir, "release_pages")
    return releases.detect_new_release(state, pages)


def feed_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed release: its size, date range and out-of-order rows.

    Returns one row per release. If `horizon` is before `max_date`, some published days are still treated as pending.
    """
    return feed.summarize_releases(read_table(spark, data_dir, "feed_lines"))


def feed_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect retroactive changes to curtailment that was published as final.

    Returns one row per slot that a release `added`, `removed` or `revised` within the previous release's horizon.
    """
    return feed.diff_releases(read_table(spark, data_dir, "feed_lines"))


def attach_hour_ending_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin curtailment from the feed, handling publishers that use hour-ending numbering (1 to 24).

    Returns one row per reading. `hour_base` is 1 where that numbering was detected in the source's feed.
    """
    readings = history.partition_readings_by_day(read_fact(spark, data_dir))
    with_curtailment = feed.attach_curtailment(
        readings, read_feed(spark, data_dir), hour_base=None
    )
    return with_curtailment.select(*SLOT_KEY, "hour_base", *CURTAILMENT)


def pending_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending curtailment and preview the effect of running a backfill now.

    Returns one row per source with pending rows.
    """
    return backfill.first_pending(
        read_fact(spark, data_dir), read_feed(spark, data_dir)
    )


def stale_curtailment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare filled days with the latest release, since revisions are never applied to the store automatically.

    Returns one row per mismatched day, with the stored and published energy.
    """
    return backfill.stale_days(read_fact(spark, data_dir), read_feed(spark, data_dir))


def publication_lag(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure the publication lag of curtailment data.

    Returns one row per stored day, with `lag_days` if a release has covered it and `waiting_days` otherwise.
    """
    all_releases = feed.filter_valid_lines(
        feed.cast_feed_lines(read_table(spark, data_dir, "feed_lines"))
    )
    return backfill.publication_lag(read_fact(spark, data_dir), all_releases, run_date)


def history_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local times to UTC for joining with weather or market data.

    Returns one row per stored row with a valid slot key. Times in a daylight saving gap become null.
    """
    return history.convert_to_utc(read_fact(spark, data_dir))
