"""Read the current fact table, ingest state and feed.

Each is seeded from an input table and then maintained in the store directory. The data directory is
also searched for stored tables, so when one directory serves as both, every query sees the data
loaded by the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.cursors import merge_state
from gridloom.operators.feed import get_current_feed
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse

NULL_FILLED_AT = "CAST(NULL AS TIMESTAMP_NTZ) AS filled_at"


def _read_stored_table(
    spark: SparkSession, name: str, *search_dirs: str | None
) -> DataFrame | None:
    tables = (
        Warehouse(spark, directory).table(name)
        for directory in dict.fromkeys(search_dirs)
        if directory
    )
    return next((table.read() for table in tables if table.versions()), None)


def read_fact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    optional: bool = False,
) -> DataFrame:
    """Read the stored fact table, falling back to `grid_history` if it does not exist yet."""
    if (
        stored_fact := _read_stored_table(spark, "fact", store_dir, data_dir)
    ) is not None:
        return stored_fact
    return read_table(spark, data_dir, "grid_history", optional).selectExpr(
        "*", NULL_FILLED_AT
    )


def read_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    optional: bool = False,
) -> DataFrame:
    """Read the saved state, adding any sources from `ingest_state` that have no saved state yet."""
    input_state = read_table(spark, data_dir, "ingest_state", optional)
    saved_state = _read_stored_table(spark, "state", store_dir, data_dir)
    return input_state if saved_state is None else merge_state(saved_state, input_state)


def read_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    optional: bool = False,
) -> DataFrame:
    """Read the cached feed, falling back to the current releases in `feed_lines` if no cache exists yet."""
    if (
        cached_feed := _read_stored_table(spark, "feed_cache", store_dir, data_dir)
    ) is not None:
        return cached_feed
    return get_current_feed(read_table(spark, data_dir, "feed_lines", optional))
