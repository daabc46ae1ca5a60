"""Streaming jobs over the curtailment publisher's releases, feed lines and release pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions import named_columns
from gridloom.functions.clock import to_tick, tick_to_timestamp
from gridloom.operators import feed, releases
from gridloom.operators.history import IS_PENDING
from gridloom.operators.timeline import merge_runs
from gridloom.plans.current import read_fact
from gridloom.plans.fact_table import FactTable
from gridloom.schema import CURTAILMENT, SLOT_KEY
from gridloom.sources.tables import stream_table
from gridloom.sources.warehouse import Warehouse
from gridloom.streaming.runner import process_available_batches, upsert_stream

# Curtailed slots at most this many ticks (30 minutes) apart belong to the same session.
SESSION_GAP_SLOTS = 6


def stream_backfill_curtailment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally backfill curtailment in the fact table from a stream of releases.

    Returns the pending and backfilled rows, with `filled_at` identifying the release used. Each release
    must arrive in a single batch, and a source's releases must arrive in order. Each pending row is
    filled from the first release that covers it, so replaying a batch is a no-op.
    """
    warehouse = Warehouse(spark, store_dir)
    fact = FactTable(warehouse).start_from(read_fact(spark, data_dir, store_dir))

    def apply_releases(batch: DataFrame, _batch_id: int) -> None:
        fact.backfill(fact.days(), feed.filter_valid_lines(feed.cast_feed_lines(batch)))
        fact.tidy()

    process_available_batches(
        warehouse,
        "backfill",
        stream_table(spark, data_dir, "feed_lines", files_per_batch),
        apply_releases,
    )
    filled_or_pending = fact.rows.read().filter(
        f"filled_at IS NOT NULL OR {IS_PENDING}"
    )
    return filled_or_pending.selectExpr("row_id", *SLOT_KEY, *CURTAILMENT, "filled_at")


def stream_release_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a change log of each publisher's release announcements.

    Returns one row for a source's first token and one for each page whose token differs from the previous
    page's. A late-arriving page can insert a change or renumber all later ones, so each batch only parses
    its pages and stores their tokens. The log is derived from the tokens at read time.
    """
    page_stream = stream_table(spark, data_dir, "release_pages", files_per_batch).drop(
        "page_url"
    )
    tokens = upsert_stream(
        Warehouse(spark, store_dir), "page_tokens", releases.parse_pages(page_stream)
    )
    return releases.token_changes(tokens.filter("token IS NOT NULL"))


def curtailed_half_hours(lines: DataFrame) -> DataFrame:
    """Aggregate a bitmask of curtailed slots and their earliest fetch time per source and half-hour.

    Bitwise OR is idempotent, so lines repeated in later releases count only once.
    """
    curtailed_lines = feed.filter_valid_lines(feed.cast_feed_lines(lines)).filter(
        "hour_no < 24 AND (wind_curtail_mw > 0 OR solar_curtail_mw > 0)"
    )
    return (
        curtailed_lines.selectExpr("*", f"{to_tick('feed_date')} AS tick")
        .groupBy(
            "source_id",
            "feed_date",
            *named_columns(half_hour=f"floor(tick / {SESSION_GAP_SLOTS})"),
        )
        .agg(
            *named_columns(
                slots=f"bit_or(shiftleft(1, int(pmod(tick, {SESSION_GAP_SLOTS}))))",
                first_seen="min(fetched_at)",
            )
        )
    )


def sessionize(half_hours: DataFrame) -> DataFrame:
    """Merge curtailed half-hours into sessions. Slots in the same half-hour always belong to the same session."""
    offsets_expr = (
        f"filter(sequence(0, {SESSION_GAP_SLOTS - 1}), bit -> getbit(slots, bit) = 1)"
    )
    tick_ranges = half_hours.select(
        "source_id",
        "first_seen",
        *named_columns(
            first_tick=f"half_hour * {SESSION_GAP_SLOTS} + array_min({offsets_expr})",
            last_tick=f"half_hour * {SESSION_GAP_SLOTS} + array_max({offsets_expr})",
            n_slots="bigint(bit_count(slots))",
        ),
    )
    return merge_runs(
        tick_ranges, ["source_id"], max_step=SESSION_GAP_SLOTS, first_seen="min"
    ).selectExpr(
        "source_id",
        f"{tick_to_timestamp('first_tick')} AS session_start",
        f"{tick_to_timestamp('last_tick')} AS session_end",
        "n_slots",
        "first_seen",
    )


def stream_curtailment_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize published curtailment into the events that a grid operator would report.

    Returns one row per session; a gap of more than 30 minutes starts a new one. Spark's session windows
    either need a watermark or emit every session with each batch, and they process each source in a single
    task. Keying state by half-hour avoids these drawbacks: a batch updates only the half-hours it contains,
    and they are merged into sessions at read time.
    """
    half_hours = curtailed_half_hours(
        stream_table(spark, data_dir, "feed_lines", files_per_batch)
    )
    return sessionize(
        upsert_stream(Warehouse(spark, store_dir), "curtailed_half_hours", half_hours)
    )
