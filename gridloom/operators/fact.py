"""Build the five-minute fact table from five wide reports and the curtailment feed.

Each day stays a single row of text until all joins are done, and only then is exploded into
slots. This avoids shuffling the far more numerous cells and fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from gridloom.functions import with_pushdown_barrier, named_columns
from gridloom.functions.clock import calendar_fields, clock_fields, parse_slot_label
from gridloom.operators import reports
from gridloom.operators.feed import (
    curtailment_exprs,
    filter_lines_by_days,
    group_feed_by_day,
    with_published_curtailment,
)
from gridloom.schema import (
    CALENDAR,
    DAY_KEY,
    DEMAND,
    MEASURES,
    REPORT_MEASURES,
    REPORTS,
    SLOT_KEY,
    ReportSpec,
)
from gridloom.sources.splits import repartition_if_large

Alignment = Literal["position", "label"]

HAS_ALL_REPORTS = " AND ".join(f"{spec.kind} IS NOT NULL" for spec in REPORTS)


def filter_complete_days(files: DataFrame) -> DataFrame:
    """Return the rows of `reports.get_latest_texts_by_day` that have all five reports."""
    return reports.get_latest_texts_by_day(files).filter(HAS_ALL_REPORTS)


def align_reports(
    days: DataFrame, by: Alignment, specs: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Explode each day's report text into one row per `slot`, with each report's label and measures.

    By `position`, the n-th columns of all reports form a row. By `label`, columns are matched on
    their time label, and `slot` is that time of day. `n_reports` counts the reports that have
    the slot. Other columns of `days` are passed through.
    """
    kinds = [spec.kind for spec in specs]
    passthrough_cols = [name for name in days.columns if name not in kinds]
    array_exprs = {f"{kind}_label": f"{kind}_labels" for kind in kinds}
    for spec in specs:
        for name in spec.measures:
            array_exprs[name] = (
                f"coalesce(get({spec.kind}_series, {spec.series.index(name)}), array())"
            )

    unpack = {"position": reports.unpack_by_position, "label": reports.unpack_by_time}[
        by
    ]
    n_reports = " + ".join(f"int(cells.{kind}_label IS NOT NULL)" for kind in kinds)
    return (
        unpack(days, kinds)
        .selectExpr(
            *passthrough_cols,
            *(f"{sql} AS {name}" for name, sql in array_exprs.items()),
        )
        .selectExpr(
            *passthrough_cols,
            f"posexplode(arrays_zip({', '.join(array_exprs)})) AS (slot, cells)",
        )
        .selectExpr(*passthrough_cols, "slot", "cells.*", f"{n_reports} AS n_reports")
        .filter("n_reports > 0")
    )


def _with_time_columns(slots: DataFrame) -> DataFrame:
    """Add calendar and clock columns, using the demand report's time label. Drop slots with an unparseable label."""
    time_of_day = with_pushdown_barrier(time_of_day=parse_slot_label("demand_label"))
    parsed = slots.selectExpr("*", "demand_label AS time_label", time_of_day)
    return parsed.filter("time_of_day IS NOT NULL").select(
        "*",
        *named_columns(**calendar_fields("report_date"), **clock_fields("time_of_day")),
    )


def _expand_to_slots(days: DataFrame, by: Alignment) -> DataFrame:
    slots = align_reports(days, by).filter(f"n_reports = {len(REPORTS)}")
    excluded_cols = {"published", "horizon", *(spec.kind for spec in REPORTS)}
    passthrough_cols = [name for name in days.columns if name not in excluded_cols]
    with_curtailment = _with_time_columns(slots).select(
        "*", *named_columns(**curtailment_exprs())
    )
    return with_curtailment.selectExpr(
        *passthrough_cols, "slot", *CALENDAR, "time_label", *MEASURES
    )


def expand_days(
    days: DataFrame, feed: DataFrame, by: Alignment = "position"
) -> DataFrame:
    """Expand the output of `filter_complete_days` into fact rows, passing through any extra columns."""
    return _expand_to_slots(with_published_curtailment(days, feed), by)


def build_fact_for_days(
    days: DataFrame,
    usable_files: DataFrame,
    feed: DataFrame,
    by: Alignment = "position",
) -> DataFrame:
    """Build fact rows for the given complete days from their usable files, passing through extra columns of `days`.

    A day's `fetched_at` identifies the release of `feed` that covers it, or is null to leave it pending.
    Only feed lines dated on those days are used.
    """
    published = days.join(
        group_feed_by_day(filter_lines_by_days(feed, days)),
        [*DAY_KEY, "fetched_at"],
        "left",
    )
    with_horizon = published.selectExpr(
        "*", "IF(fetched_at IS NULL, NULL, report_date) AS horizon"
    )
    return _expand_to_slots(
        reports.pivot_texts_by_day(repartition_if_large(usable_files, *DAY_KEY)).join(
            with_horizon, DAY_KEY
        ),
        by,
    )


def build_fact(
    files: DataFrame, feed: DataFrame, by: Alignment = "position"
) -> DataFrame:
    """Build fact rows for every complete day, one per slot present in all five selected reports.

    By position, the shortest report determines a day's length, and a gap inside one report shifts
    its later values. By label, such a gap only drops the missing slots.
    """
    return expand_days(filter_complete_days(files), feed, by)


def build_day_spine(files: DataFrame) -> DataFrame:
    """Build the time dimension (slots and calendar fields) for each day that has a demand report."""
    slots = align_reports(
        reports.get_latest_texts_by_day(files, [DEMAND]), "position", [DEMAND]
    )
    return _with_time_columns(slots).selectExpr(
        *DAY_KEY, "slot", *CALENDAR, "time_label"
    )


def parse_measures_by_slot(
    files: DataFrame, specs: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Parse the selected reports into measures by slot key, including those of incomplete days."""
    slots = align_reports(reports.get_latest_texts_by_day(files, specs), "label", specs)
    label_exprs = ["demand_label AS time_label"] if DEMAND in specs else []
    return slots.select("*", *named_columns(**clock_fields("slot"))).selectExpr(
        *SLOT_KEY,
        "n_reports",
        *(
            name
            for name in REPORT_MEASURES
            if any(name in spec.series for spec in specs)
        ),
        *label_exprs,
        *(f"{spec.kind}_label IS NOT NULL AS in_{spec.kind}" for spec in specs),
    )


def select_measures(slots: DataFrame, spec: ReportSpec) -> DataFrame:
    """Select one report's time series from `parse_measures_by_slot` output. Only demand keeps its raw time label."""
    label_cols = ["time_label"] if spec == DEMAND else []
    measure_cols = [name for name in REPORT_MEASURES if name in spec.series]
    return slots.filter(f"in_{spec.kind}").selectExpr(
        *SLOT_KEY, *label_cols, *measure_cols
    )


def parse_report_by_slot(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """Parse one kind of report into a typed time series. Files of other kinds are not parsed."""
    return select_measures(parse_measures_by_slot(files, [spec]), spec)
