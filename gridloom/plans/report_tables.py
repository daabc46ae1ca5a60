"""Jobs that transform downloaded reports into stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import fact, quality, reports
from gridloom.plans.current import read_feed
from gridloom.runtime import materialize, run_concurrently
from gridloom.schema import REPORT_MEASURES, REPORTS, SLOT_KEY, ReportSpec
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse


def build_fact_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store fact rows for all complete days, aligning reports by column position.

    Returns one row per slot present in all five reports. Cursors are ignored, so this suits a full rebuild.
    Unusable files, incomplete days and slots with invalid labels are quarantined with a rejection reason.
    """
    warehouse = Warehouse(spark, store_dir)
    files = read_table(spark, data_dir, "report_files")
    feed = read_feed(spark, data_dir, store_dir)
    layout_findings = materialize(quality.compute_layout_findings(files))
    usable_files = files.join(
        layout_findings.filter(reports.IS_USABLE).select("file_id", "kind").distinct(),
        "file_id",
    )
    complete_days = reports.pivot_texts_by_day(usable_files).filter(
        fact.HAS_ALL_REPORTS
    )
    fact_rows, *_ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "fact_by_position", fact.expand_days(complete_days, feed)
        ),
        lambda: warehouse.table("rejected_files").rewrite(
            quality.find_unusable_files(layout_findings)
        ),
        lambda: warehouse.table("rejected_days").rewrite(
            quality.find_incomplete_days(layout_findings)
        ),
        lambda: warehouse.table("rejected_slots").rewrite(
            quality.find_bad_label_slots(layout_findings)
        ),
    )
    return fact_rows


def build_fact_by_label(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store fact rows for all complete days, aligning reports by time label.

    Returns one row per time present in all five reports. Prefer this when `alignment_drift_audit` finds shifts.
    """
    files = read_table(spark, data_dir, "report_files")
    feed = read_feed(spark, data_dir, store_dir)
    return Warehouse(spark, store_dir).publish(
        "fact_by_label", fact.build_fact(files, feed, by="label")
    )


def check_report_quality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a quality status for each download so that bad input can be traced later.

    Returns one row per file, including superseded and unrecognized files.
    """
    table = Warehouse(spark, store_dir).table("file_quality")
    table.replace(
        quality.compute_file_status(read_table(spark, data_dir, "report_files"))
    )
    return table.read()


def validate_report_layout(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report why each download is used or skipped, and quarantine unusable files for inspection.

    Returns one row per file, with `verdict` set to `chosen`, `superseded` or the rejection reason.
    """
    files = read_table(spark, data_dir, "report_files")
    Warehouse(spark, store_dir).table("rejected_files").rewrite(
        quality.find_unusable_files(reports.check_layout(files))
    )
    return quality.classify_file_layouts(files)


def unpivot_report_cells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store every usable report in long format for ad hoc SQL queries.

    Returns one row per file, series and slot, with the file's raw labels alongside the measure name.
    """
    cells = reports.unpivot_report(read_table(spark, data_dir, "report_files"))
    return Warehouse(spark, store_dir).publish("report_cells", cells)


def normalize_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a narrow time-series table for each of the five report kinds, including incomplete days.

    Returns their full outer join: one row per time in any selected report, with `n_reports` counting those that have it.
    """
    warehouse = Warehouse(spark, store_dir)
    measures_by_slot = materialize(
        fact.parse_measures_by_slot(read_table(spark, data_dir, "report_files"))
    )

    def write_report_table(spec: ReportSpec) -> None:
        warehouse.table(f"{spec.kind}_by_slot").rewrite(
            fact.select_measures(measures_by_slot, spec)
        )

    run_concurrently(spark, *(partial(write_report_table, spec) for spec in REPORTS))
    return measures_by_slot.selectExpr(*SLOT_KEY, "n_reports", *REPORT_MEASURES)
