"""Catalogue of the tables that jobs maintain in a store directory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridloom.runtime import create_scratch_folder
from gridloom.schema import DAY_KEY, FACT_DDL, INPUT_SCHEMAS, REPORTS
from gridloom.sources.store import StoredTable


class TableSpec(NamedTuple):
    """Storage configuration for a table. A table without a key is overwritten in full rather than upserted."""

    key: Sequence[str] = ()
    schema: str | None = None
    dated_by: str | None = None
    lists_keys: bool = False


_FEED_LINE_SCHEMA = (
    "source_id bigint, fetched_at timestamp_ntz, line_id bigint, feed_date date, hour_no int, interval_no int, "
    "wind_curtail_mw double, solar_curtail_mw double"
)
_STORED_FACT_SCHEMA = f"{INPUT_SCHEMAS['grid_history']}, filled_at timestamp_ntz"
_BUILT_FACT_SCHEMA = "source_id bigint, " + FACT_DDL.replace(
    "report_date date", "report_date date, slot int"
)

_DAY_KEY_SCHEMA = "source_id bigint, report_date date"
_DAY_TOTALS_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, fact_version int, n_rows bigint, n_pending bigint, demand_sum bigint, wind_sum double, "
    "solar_sum double, last_row_id bigint, operator_id bigint, filled_at timestamp_ntz"
)
_FILE_STATUS_SCHEMA = f"file_id bigint, {_DAY_KEY_SCHEMA}, n_slots int, n_series int, has_missing boolean, ends_complete boolean, status string"

CATALOGUE = {
    # Daily load tables. `filled_at` is the timestamp of the release that backfilled the row, if any.
    "fact": TableSpec(DAY_KEY, _STORED_FACT_SCHEMA, "report_date", lists_keys=True),
    "fact_days": TableSpec(DAY_KEY, _DAY_TOTALS_SCHEMA, "report_date"),
    "state": TableSpec(schema=INPUT_SCHEMAS["ingest_state"]),
    "feed_cache": TableSpec(
        ["source_id"],
        f"{_FEED_LINE_SCHEMA}, n_lines bigint, conflicting boolean",
        lists_keys=True,
    ),
    "file_quality": TableSpec(["file_id"], _FILE_STATUS_SCHEMA, "report_date"),
    "owed_backfills": TableSpec(schema="source_id bigint"),
    "replayed_through": TableSpec(schema="run_date date"),
    "exported_sources": TableSpec(
        ["source_id"], "source_id bigint, fact_version int, written_on date"
    ),
    # Tables built from reports and archives.
    "fact_by_position": TableSpec(schema=_BUILT_FACT_SCHEMA, dated_by="report_date"),
    "fact_by_label": TableSpec(
        schema=f"source_id bigint, {FACT_DDL}", dated_by="report_date"
    ),
    "archived_fact": TableSpec(
        schema=f"archive_id bigint, line_no bigint, source_id bigint, {FACT_DDL}"
    ),
    "report_cells": TableSpec(),
    **{f"{spec.kind}_by_slot": TableSpec() for spec in REPORTS},
    # Tables built from the feed.
    "feed_releases": TableSpec(schema=_FEED_LINE_SCHEMA),
    "feed_versions": TableSpec(["source_id"]),
    # Quarantined input, with a `reason` for each row.
    "rejected_files": TableSpec(),
    "rejected_days": TableSpec(),
    "rejected_slots": TableSpec(),
    "rejected_start_dates": TableSpec(),
    "rejected_releases": TableSpec(),
    "rejected_workbooks": TableSpec(),
    "rejected_feed_lines": TableSpec(),
    "rejected_archive_lines": TableSpec(),
    "rejected_fact_rows": TableSpec([*DAY_KEY, "row_id"]),
    "unassigned_sources": TableSpec(),
    # Summaries and models.
    "slot_sketches": TableSpec(),
    "shape_centres": TableSpec(),
    "curtailment_estimates": TableSpec(),
    # Tables maintained by streaming jobs.
    "held_reports": TableSpec(
        [*DAY_KEY, "kind"],
        f"{INPUT_SCHEMAS['report_files']}, kind string",
        "report_date",
    ),
    "deferred_days": TableSpec(schema=_DAY_KEY_SCHEMA),
    "built_days": TableSpec(
        DAY_KEY,
        f"{_DAY_KEY_SCHEMA}, file_ids array<bigint>, built_at timestamp_ntz, fetched_at timestamp_ntz, first_id bigint",
        "report_date",
    ),
    "streamed_releases": TableSpec(
        ["source_id", "fetched_at"],
        "source_id bigint, fetched_at timestamp_ntz, horizon date",
        "fetched_at",
    ),
    "streamed_entries": TableSpec(schema=_FEED_LINE_SCHEMA, dated_by="feed_date"),
    "day_arrivals": TableSpec(DAY_KEY, dated_by="report_date"),
    "quality_counts": TableSpec(
        ["source_id", "window_start", "status"], dated_by="window_start"
    ),
    "page_tokens": TableSpec(["snapshot_id"], dated_by="fetched_at"),
    "counted_slots": TableSpec(
        schema=f"{_DAY_KEY_SCHEMA}, word int, slots bigint, batch_id bigint",
        dated_by="report_date",
    ),
    "quarter_hour_totals": TableSpec(
        ["batch_id"],
        "operator_id bigint, quarter_start timestamp_ntz, batch_id bigint, n_readings bigint, "
        "demand bigint, renewable bigint, co2 bigint",
        "quarter_start",
    ),
    "slot_shares": TableSpec(
        DAY_KEY,
        f"{_DAY_KEY_SCHEMA}, hour_no int, interval_no int, row_id bigint, share double",
        "report_date",
    ),
    "oversupply_alerts": TableSpec(
        DAY_KEY,
        f"{_DAY_KEY_SCHEMA}, opened_at timestamp_ntz, closed_at timestamp_ntz, n_slots int, peak_share double",
        "report_date",
    ),
    "curtailed_half_hours": TableSpec(["source_id", "half_hour"], dated_by="feed_date"),
}


class Warehouse:
    """Access to the tables in a store directory. Without `store_dir`, a scratch folder is used for a trial run."""

    def __init__(self, spark: SparkSession, store_dir: str | None = None) -> None:
        self.spark = spark
        self.root = store_dir or create_scratch_folder(spark)

    def table(self, name: str, like: DataFrame | None = None) -> StoredTable:
        """Open a table from the catalogue. If it declares no schema, the schema of `like` is used."""
        key, declared_schema, dated_by, lists_keys = CATALOGUE[name]
        schema = None if like is None else like.schema
        if declared_schema:
            schema = StructType.fromDDL(declared_schema)
        return StoredTable(
            self.spark, f"{self.root}/{name}", key, schema, dated_by, lists_keys
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored result."""
        table = self.table(name)
        table.rewrite(df)
        return table.read()
