"""Operators for the curtailment feed, which is sparse and published weeks late.

A *release* is one snapshot of a source's feed. Its *entries* are its first valid line for each
slot, and it *covers* every date up to its *horizon*, the date of its last valid line. On a
covered date, a slot without an entry had no curtailment; on later dates the value is unknown.

Functions that take a `feed` expect valid, typed lines, as returned by `filter_valid_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import with_pushdown_barrier, named_columns
from gridloom.functions.text import normalize_feed_date, number, whole_number
from gridloom.operators.ordering import id_block, with_previous_value
from gridloom.schema import CURTAILMENT, DAY_KEY, SLOTS_PER_HOUR
from gridloom.sources.splits import repartition_if_large

RELEASE_KEY = ["source_id", "fetched_at"]
FEED_SLOT_KEY = ["feed_date", "hour_no", "interval_no"]

# Hour 24 is valid because some publishers count hours from 1 to 24.
_VALIDATION_RULES = {
    "bad_date": "feed_date IS NOT NULL",
    "bad_hour": "hour_no BETWEEN 0 AND 24",
    "bad_interval": f"interval_no BETWEEN 1 AND {SLOTS_PER_HOUR}",
}
# Aggregate over a release: 1 if it has an hour 24 and no hour 0.
DETECTED_HOUR_BASE = "int(max(hour_no) = 24 AND min(hour_no) > 0)"
_RELEASE_WINDOW = "OVER (PARTITION BY source_id ORDER BY fetched_at)"
# Feed lines are very compact in Parquet, so they get this many times more partitions per byte than fact rows.
_LINE_EXPANSION_FACTOR = 2


def cast_feed_lines(lines: DataFrame) -> DataFrame:
    """Add a typed column for each of the five text fields. Unparseable values become null."""
    slot_key_expr = with_pushdown_barrier(
        feed_date=normalize_feed_date("date_text"),
        hour_no=whole_number("hour_text"),
        interval_no=whole_number("interval_text"),
    )
    return lines.selectExpr(
        "*",
        slot_key_expr,
        f"{number('wind_text')} AS wind_curtail_mw",
        f"{number('solar_text')} AS solar_curtail_mw",
    )


def filter_valid_lines(typed_lines: DataFrame) -> DataFrame:
    """Return the typed lines that have a valid date, hour and interval."""
    return typed_lines.filter(" AND ".join(_VALIDATION_RULES.values())).selectExpr(
        *RELEASE_KEY, "line_id", *FEED_SLOT_KEY, *CURTAILMENT
    )


def get_latest_release(lines: DataFrame) -> DataFrame:
    """Return the lines of each source's latest release, even if none of them is valid.

    The join key includes a block of line ids, so a very large release is spread over many tasks.
    """
    join_key = [*RELEASE_KEY, "block_no"]
    with_blocks = lines.selectExpr("*", f"{id_block('line_id')} AS block_no")
    rank_expr = "rank() OVER (PARTITION BY source_id ORDER BY fetched_at DESC)"
    latest = (
        with_blocks.select(*join_key)
        .distinct()
        .selectExpr("*", f"{rank_expr} AS recency")
        .filter("recency = 1")
    )
    return with_blocks.join(latest, join_key, "left_semi").drop("block_no")


def get_current_feed(lines: DataFrame) -> DataFrame:
    """Return the valid, typed lines of each source's latest release, given raw feed lines."""
    return filter_valid_lines(cast_feed_lines(get_latest_release(lines)))


def entries(feed: DataFrame) -> DataFrame:
    """Deduplicate to the first values per release and slot, with a line count and a conflict flag.

    An entry takes the `line_id` of its last line, so the result is itself a feed with the same horizon.
    """
    first_value_exprs = {column: f"min_by({column}, line_id)" for column in CURTAILMENT}
    has_conflict = " OR ".join(
        f"count({column}) NOT IN (0, count(*)) OR min({column}) IS DISTINCT FROM max({column})"
        for column in CURTAILMENT
    )
    by_date = repartition_if_large(
        feed, *RELEASE_KEY, "feed_date", growth=_LINE_EXPANSION_FACTOR
    )
    return by_date.groupBy(*RELEASE_KEY, *FEED_SLOT_KEY).agg(
        *named_columns(
            **first_value_exprs,
            n_lines="count(*)",
            conflicting=has_conflict,
            line_id="max(line_id)",
        )
    )


def rejected_lines(typed_lines: DataFrame) -> DataFrame:
    """Return the invalid and duplicate lines, each with its rejection `reason`."""
    duplicate_keys = (
        filter_valid_lines(typed_lines)
        .groupBy(*RELEASE_KEY, *FEED_SLOT_KEY)
        .agg(*named_columns(first_line="min(line_id)", n_lines="count(*)"))
        .filter("n_lines > 1")
    )
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{reason}'"
        for reason, check in _VALIDATION_RULES.items()
    )
    return (
        typed_lines.join(duplicate_keys, [*RELEASE_KEY, *FEED_SLOT_KEY], "left")
        .selectExpr(
            *typed_lines.columns,
            f"CASE {when_clauses} WHEN line_id > first_line THEN 'repeated_key' END AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def compute_feed_horizons(feed: DataFrame, **aggregates: str) -> DataFrame:
    """Compute the `horizon` and any extra aggregates for each release that has a valid line."""
    return feed.groupBy(*RELEASE_KEY).agg(
        *named_columns(horizon="max_by(feed_date, line_id)", **aggregates)
    )


def normalize_hour_base(feed: DataFrame, hour_base: int | None) -> DataFrame:
    """Convert hours that start at `hour_base` to zero-based hours. If None, detect the base per release."""
    if hour_base is not None:
        return feed.withColumn("hour_no", feed["hour_no"] - hour_base)
    hour_bases = feed.groupBy(*RELEASE_KEY).agg(
        *named_columns(hour_base=DETECTED_HOUR_BASE)
    )
    return feed.join(hour_bases, RELEASE_KEY).selectExpr(
        "* EXCEPT (hour_no, hour_base)", "hour_no - hour_base AS hour_no"
    )


def filter_lines_by_days(feed: DataFrame, days: DataFrame) -> DataFrame:
    """Return the lines dated on the given days. Release horizons can't be derived from the result."""
    return feed.join(
        days.selectExpr("source_id", "report_date AS feed_date"),
        ["source_id", "feed_date"],
        "left_semi",
    )


def filter_within_horizon(days: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the days covered by their source's single release in `feed`, with its `fetched_at`."""
    return (
        days.join(compute_feed_horizons(feed), "source_id")
        .filter("report_date <= horizon")
        .drop("horizon")
    )


def with_covering_release(days: DataFrame, horizons: DataFrame) -> DataFrame:
    """Add the `fetched_at` of the source's single release in `horizons`, or null for days it doesn't cover."""
    fetched_at_expr = "IF(report_date <= horizon, fetched_at, NULL) AS fetched_at"
    return days.join(horizons, "source_id", "left").selectExpr(
        *days.columns, fetched_at_expr
    )


def find_covering_releases(days: DataFrame, feed: DataFrame) -> DataFrame:
    """For each distinct day, return the number of releases that cover it and the earliest one's `fetched_at`.

    Days and horizons are unioned and accumulated in descending date order, which avoids a range join.
    """
    horizons = compute_feed_horizons(feed).selectExpr(
        "source_id", "horizon AS report_date", "fetched_at"
    )
    dates = (
        days.selectExpr(*DAY_KEY, "true AS wanted")
        .unionByName(horizons, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                wanted="bool_or(wanted)",
                n_ending="count(fetched_at)",
                earliest="min(fetched_at)",
            )
        )
    )
    window = "OVER (PARTITION BY source_id ORDER BY report_date DESC)"
    cumulative = dates.select(
        "*",
        *named_columns(
            n_releases=f"sum(n_ending) {window}", fetched_at=f"min(earliest) {window}"
        ),
    )
    return cumulative.filter("wanted").select(*DAY_KEY, "n_releases", "fetched_at")


def _slot_code(hour_expr: str) -> str:
    return f"IF(interval_no BETWEEN 1 AND {SLOTS_PER_HOUR}, ({hour_expr}) * {SLOTS_PER_HOUR}L + interval_no, NULL)"


def group_feed_by_day(feed: DataFrame) -> DataFrame:
    """Collect each release's entries into one `published` map per date, with at most 300 items.

    This lets reports be joined to the feed at day grain, before they are exploded into slots.
    """
    map_entry = f"struct({_slot_code('hour_no')}, struct({', '.join(CURTAILMENT)}))"
    return (
        entries(feed)
        .groupBy(*RELEASE_KEY, *named_columns(report_date="feed_date"))
        .agg(*named_columns(published=f"map_from_entries(collect_list({map_entry}))"))
    )


def with_published_curtailment(
    df: DataFrame, feed: DataFrame, **aggregates: str
) -> DataFrame:
    """Add the day's `published` map and the `compute_feed_horizons` columns. Expects one release per source."""
    daily_feed = group_feed_by_day(feed).drop("fetched_at")
    horizons = compute_feed_horizons(feed, **aggregates).drop("fetched_at")
    return df.join(daily_feed, DAY_KEY, "left").join(horizons, "source_id", "left")


def zero_filled_value_expr(column: str, hour_expr: str = "hour_no") -> str:
    """Return SQL for a slot's value in `published` on a covered date. A missing entry or empty cell gives 0."""
    return f"coalesce(try_element_at(published, {_slot_code(hour_expr)}).{column}, 0D)"


def null_after_horizon(value_expr: str) -> str:
    """Return SQL that keeps the value up to the `horizon` and is null on later dates, pending backfill."""
    return f"IF(report_date <= horizon, {value_expr}, NULL)"


def curtailment_exprs(hour_expr: str = "hour_no") -> dict[str, str]:
    """Return SQL for both curtailment values of a slot. Apply after `with_published_curtailment`."""
    return {
        column: null_after_horizon(zero_filled_value_expr(column, hour_expr))
        for column in CURTAILMENT
    }


def attach_curtailment(
    slots: DataFrame, feed: DataFrame, hour_base: int | None = 0
) -> DataFrame:
    """Add curtailment values to slots from a feed whose first hour of the day is `hour_base`.

    If None, the base is detected per source: 1 if its feed has an hour 24 and no hour 0.
    """
    base_expr = "coalesce(detected_base, 0)" if hour_base is None else hour_base
    joined = with_published_curtailment(
        slots.drop(*CURTAILMENT), feed, detected_base=DETECTED_HOUR_BASE
    )
    with_hour_base = joined.selectExpr(
        "* EXCEPT (detected_base)", f"{base_expr} AS hour_base"
    )
    return with_hour_base.select(
        "*", *named_columns(**curtailment_exprs("hour_no + hour_base"))
    ).drop("published", "horizon")


def summarize_releases(lines: DataFrame) -> DataFrame:
    """Summarize each release's date range, horizon and line counts, including out-of-order lines."""
    feed = filter_valid_lines(cast_feed_lines(lines))
    # Use 25 hours per day so that hour 24 sorts before hour 0 of the next day.
    with_sort_key = feed.selectExpr(
        *RELEASE_KEY,
        "line_id",
        "feed_date",
        f"(unix_date(feed_date) * 25L + hour_no) * {SLOTS_PER_HOUR} + interval_no AS place",
    )
    release_stats = (
        with_previous_value(
            with_sort_key, RELEASE_KEY, id_block("line_id"), "line_id", "place"
        )
        .groupBy(*RELEASE_KEY)
        .agg(
            *named_columns(
                n_valid="count(*)",
                n_entries="count(DISTINCT place)",
                min_date="min(feed_date)",
                max_date="max(feed_date)",
                horizon="max_by(feed_date, line_id)",
                n_out_of_order="count_if(place < previous)",
            )
        )
    )
    return (
        lines.groupBy(*RELEASE_KEY)
        .agg(*named_columns(n_lines="count(*)"))
        .join(release_stats, RELEASE_KEY, "left")
        .fillna(0, ["n_valid", "n_entries", "n_out_of_order"])
        .selectExpr("*", f"lead(fetched_at) {_RELEASE_WINDOW} IS NULL AS is_current")
    )


def _number_releases(lines: DataFrame) -> DataFrame:
    """Return one row per release, with its sequence number within the source and the next `fetched_at`."""
    releases = lines.select(*RELEASE_KEY).distinct()
    return releases.select(
        "*",
        *named_columns(
            release_no=f"row_number() {_RELEASE_WINDOW}",
            next_fetched_at=f"lead(fetched_at) {_RELEASE_WINDOW}",
        ),
    )


def diff_releases(lines: DataFrame) -> DataFrame:
    """Return the entries each release added, removed or revised on dates covered by the previous release."""
    feed = filter_valid_lines(cast_feed_lines(lines))
    release_pairs = (
        _number_releases(lines)
        .filter("next_fetched_at IS NOT NULL")
        .join(compute_feed_horizons(feed), RELEASE_KEY)
        .selectExpr(
            "source_id", "next_fetched_at AS later", "fetched_at AS earlier", "horizon"
        )
        .selectExpr("*", "explode(array(earlier, later)) AS fetched_at")
    )
    side_filters = {"old": "fetched_at = earlier", "new": "fetched_at = later"}
    value_exprs = {
        f"{side}_{fuel}": f"max({fuel}_curtail_mw) FILTER (WHERE {condition})"
        for side, condition in side_filters.items()
        for fuel in ("wind", "solar")
    }
    compared = (
        entries(feed)
        .join(release_pairs, RELEASE_KEY)
        .filter("feed_date <= horizon")
        .groupBy("source_id", "later", "earlier", *FEED_SLOT_KEY)
        .agg(
            *named_columns(
                in_old=f"bool_or({side_filters['old']})",
                in_new=f"bool_or({side_filters['new']})",
                **value_exprs,
            )
        )
    )
    change_type = """CASE
        WHEN NOT in_old THEN 'added'
        WHEN NOT in_new THEN 'removed'
        WHEN old_wind IS DISTINCT FROM new_wind OR old_solar IS DISTINCT FROM new_solar THEN 'revised'
    END"""
    return compared.selectExpr(
        "source_id",
        "later AS fetched_at",
        "earlier AS previous_fetched_at",
        *FEED_SLOT_KEY,
        f"{change_type} AS change_type",
        *value_exprs,
    ).filter("change_type IS NOT NULL")


def build_value_versions(typed_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per slot and run of consecutive releases with the same values.

    Uses gaps and islands: within a run, the release number and row number increase together,
    so their difference identifies the run.
    """
    version_key = ["source_id", *FEED_SLOT_KEY, *CURTAILMENT]
    run_no_expr = f"release_no - row_number() OVER (PARTITION BY {', '.join(version_key)} ORDER BY release_no)"
    return (
        entries(filter_valid_lines(typed_lines))
        .join(_number_releases(typed_lines), RELEASE_KEY)
        .selectExpr("*", f"{run_no_expr} AS run_no")
        .groupBy(*version_key, "run_no")
        .agg(
            *named_columns(
                valid_from="min(fetched_at)",
                valid_to="max_by(next_fetched_at, release_no)",
                n_releases="int(count(*))",
            )
        )
        .selectExpr(
            "source_id",
            *FEED_SLOT_KEY,
            "valid_from",
            "valid_to",
            *CURTAILMENT,
            "n_releases",
        )
    )
