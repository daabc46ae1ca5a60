"""Incrementally build fact table days as reports land, and rebuild them when their inputs change.

`held_reports` stores the latest usable file for each report, and `built_days` records the files and
release that each stored day was built from. A day is stale whenever the two differ. This check also
holds when a batch is replayed after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame

from gridloom.functions import named_columns
from gridloom.functions.clock import date_literal
from gridloom.operators import cursors, feed, quality, reports
from gridloom.operators.fact import build_fact_for_days
from gridloom.operators.history import get_distinct_days
from gridloom.plans.fact_table import FactTable, reserve_ids
from gridloom.runtime import materialize, run_concurrently, working_tables
from gridloom.schema import DAY_KEY
from gridloom.sources.splits import repartition_if_large
from gridloom.sources.store import collect_distinct_months
from gridloom.streaming.runner import upsert


class ReportIngest(ABC):
    """Base class for ingesting micro-batches of reports. Subclasses provide the curtailment source."""

    def __init__(self, fact: FactTable, state: DataFrame, run_date: date) -> None:
        self.fact = fact
        self.run_date = run_date
        self.spark = fact.warehouse.spark
        self.cursors = cursors.with_cursor(state).select(
            "source_id", "operator_id", "cursor_date"
        )
        self.held = fact.warehouse.table("held_reports")
        self.built = fact.warehouse.table("built_days")
        self.deferred = fact.warehouse.table("deferred_days")
        self.grades = fact.warehouse.table("file_quality")

    @abstractmethod
    def with_release(self, days: DataFrame) -> DataFrame:
        """Add the `fetched_at` of the release that supplies each day's curtailment, or null if none covers it."""

    @abstractmethod
    def feed_lines(self, months: list[date]) -> DataFrame:
        """Return the feed lines of the releases used by `with_release`, for at least the given months."""

    def admitted(self, usable_files: DataFrame, stored_files: DataFrame) -> DataFrame:
        """Return the usable files for the days that this job is allowed to build."""
        return usable_files

    def take(self, batch: DataFrame, _batch_id: int) -> None:
        """Parse a batch of files once, upsert the latest file per report, and build the days that changed."""
        with working_tables(self.spark) as cache:
            file_quality = cache(
                quality.assess_file_quality(batch).drop("csv_text").distinct()
            )
            stored_files = self.held.read(collect_distinct_months(file_quality)).drop(
                "csv_text"
            )
            candidates = self.admitted(
                file_quality.filter(reports.IS_USABLE), stored_files
            ).select(stored_files.columns)
            existing = stored_files.join(candidates, reports.REPORT_KEY, "left_semi")
            new_files = reports.get_latest_per_report(
                candidates.unionByName(existing)
            ).join(existing, "file_id", "left_anti")
            file_kinds = repartition_if_large(
                new_files.select("file_id", "kind"), "file_id", like=batch
            )
            file_contents = reports.deduplicate_files(
                repartition_if_large(batch, "file_id").join(file_kinds, "file_id")
            )
            run_concurrently(
                self.spark,
                lambda: upsert(self.held, file_contents),
                lambda: upsert(self.grades, file_quality),
            )

            days = cache(
                get_distinct_days(candidates).join(self.cursors, "source_id", "left")
            )
            if not (deferred_days := days.filter(self._is_early())).isEmpty():
                self.deferred.append(deferred_days)
            self.build(days)

    def resume(self) -> None:
        """Build days that earlier runs deferred for being on or after the run date, or having no source cursor."""
        if self.deferred.versions():
            days = (
                self.deferred.read().distinct().join(self.cursors, "source_id", "left")
            )
            self.build(days)
            self.deferred.rewrite(days.filter(self._is_early()))

    def build(self, days: DataFrame) -> None:
        """Rebuild the given days that are complete, between the cursor and run date, and have changed inputs."""
        if not (months := collect_distinct_months(days)):
            return
        stored_files = self.held.read(months)
        eligible_days = (
            reports.summarize_complete_days(
                stored_files.join(days, DAY_KEY, "left_semi")
            )
            .join(self.cursors, "source_id")
            .filter(
                f"report_date > cursor_date AND report_date < {date_literal(self.run_date)}"
            )
        )
        previous_inputs = self.built.read(months).selectExpr(
            *DAY_KEY, "struct(file_ids, fetched_at) AS built_from"
        )
        day_inputs = self.with_release(eligible_days).join(
            previous_inputs, DAY_KEY, "left"
        )
        changed_days = day_inputs.filter(
            "struct(file_ids, fetched_at) IS DISTINCT FROM built_from"
        )
        stale_days = reserve_ids(changed_days, self.fact.days())
        if not stale_days.isEmpty():
            fact_rows = build_fact_for_days(
                stale_days,
                stored_files.join(stale_days, DAY_KEY, "left_semi"),
                self.feed_lines(months),
            )
            self.fact.rewrite_days(fact_rows, stale_days)
            run_concurrently(
                self.spark, lambda: upsert(self.built, stale_days), self.fact.tidy
            )

    def _is_early(self) -> str:
        return f"cursor_date IS NULL OR report_date >= {date_literal(self.run_date)}"


class CachedFeedIngest(ReportIngest):
    """Report ingestion that reads curtailment from each source's current release, as the daily run does."""

    def __init__(
        self, fact: FactTable, state: DataFrame, run_date: date, current_feed: DataFrame
    ) -> None:
        super().__init__(fact, state, run_date)
        self.current = current_feed
        self.horizons = materialize(feed.compute_feed_horizons(current_feed))

    def with_release(self, days: DataFrame) -> DataFrame:
        return feed.with_covering_release(days, self.horizons)

    def feed_lines(self, months: list[date]) -> DataFrame:
        return self.current.filter(f"feed_date >= {date_literal(min(months))}")


class StreamedFeedIngest(ReportIngest):
    """Report ingestion that reads curtailment from a release stream, as if all input arrived in event-time order.

    A day uses the latest release fetched by the time it was complete, if that release covers it, and
    otherwise the earliest later release that does. Days stored by other jobs are only backfilled.
    """

    def __init__(self, fact: FactTable, state: DataFrame, run_date: date) -> None:
        super().__init__(fact, state, run_date)
        self.releases, self.entries = map(
            fact.warehouse.table, ("streamed_releases", "streamed_entries")
        )

    def admitted(self, usable_files: DataFrame, stored_files: DataFrame) -> DataFrame:
        """Exclude files for days that another job stored.

        This job saves files before writing their day, so a stored day with no saved files came from another job.
        """
        return usable_files.join(
            self.fact.days().join(stored_files, DAY_KEY, "left_anti"),
            DAY_KEY,
            "left_anti",
        )

    def with_release(self, days: DataFrame) -> DataFrame:
        releases_by_source = (
            self.releases.read()
            .join(days, "source_id", "left_semi")
            .groupBy("source_id")
            .agg(*named_columns(releases="collect_list(struct(fetched_at, horizon))"))
        )
        as_of_release = "array_max(filter(releases, r -> r.fetched_at <= built_at))"
        fallback_release = "array_min(filter(releases, r -> r.fetched_at > built_at AND r.horizon >= report_date))"
        fetched_at_expr = f"IF({as_of_release}.horizon >= report_date, {as_of_release}, {fallback_release}).fetched_at AS fetched_at"
        return days.join(releases_by_source, "source_id", "left").selectExpr(
            *days.columns, fetched_at_expr
        )

    def feed_lines(self, months: list[date]) -> DataFrame:
        return self.entries.read(months)

    def take_releases(self, batch: DataFrame, _batch_id: int) -> None:
        """Store a batch of complete releases, backfill other jobs' days, and rebuild days whose release changed."""
        with working_tables(self.spark) as cache:
            feed_entries = cache(
                feed.entries(feed.filter_valid_lines(feed.cast_feed_lines(batch)))
            )
            new_releases = cache(
                batch.select(*feed.RELEASE_KEY)
                .distinct()
                .join(
                    feed.compute_feed_horizons(feed_entries), feed.RELEASE_KEY, "left"
                )
            )
            built_days = self.built.read()
            # A replayed batch appends duplicate entries, which doesn't change any resulting value.
            run_concurrently(
                self.spark,
                lambda: self.entries.append(feed_entries),
                lambda: upsert(self.releases, new_releases),
                lambda: self.fact.backfill(
                    self.fact.days().join(built_days, DAY_KEY, "left_anti"),
                    feed_entries,
                ),
            )
            earliest_fetches = new_releases.groupBy("source_id").agg(
                *named_columns(earliest="min(fetched_at)")
            )
            self.build(
                built_days.join(earliest_fetches, "source_id").filter(
                    "fetched_at IS NULL OR earliest <= built_at"
                )
            )
        self.entries.tidy()
        self.fact.tidy()
