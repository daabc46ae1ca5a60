"""Data quality checks on downloaded reports. Results are informational and never block a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import csv_text, named_columns
from gridloom.functions.clock import parse_slot_label
from gridloom.functions.text import ascii_lower
from gridloom.operators import reports
from gridloom.operators.ordering import with_previous_value, with_range_blocks
from gridloom.operators.reports import REPORT_KEY, IS_USABLE
from gridloom.runtime import materialize
from gridloom.schema import DAY_KEY, DEMAND, REPORTS, SLOTS_PER_DAY

# The standard file and day statuses, and the label of a full day's last slot.
OK = "OK"
STATUS_MISSING = "MISSING DATA"
STATUS_INCOMPLETE = "INCOMPLETE TIMESERIES"
STATUS_INCOMPLETE_AND_MISSING = "INCOMPLETE TIMESERIES & MISSING DATA"
DAY_STATUS_OK = "Data quality OK"
DAY_STATUS_ISSUES = "DATA QUALITY ISSUES DETECTED"
LAST_SLOT_LABEL = "23:55"

QUALITY_COLUMNS = [
    "file_id",
    *DAY_KEY,
    "n_slots",
    "n_series",
    "has_missing",
    "ends_complete",
    "status",
]


def has_missing_expr() -> str:
    """Return SQL that checks a parsed report for an unlabelled series or a missing cell.

    Only lines that fail the full-day check are split into cells.
    """
    is_full_day = csv_text.starts_with_integers("line", SLOTS_PER_DAY)
    cells = csv_text.parse_integer_fields(csv_text.blank_first_field("line"), "n_slots")
    has_missing_cell = f"NOT ({is_full_day}) AND size(array_compact({cells})) < n_slots"
    return f"array_contains(series_labels, '') OR exists({reports.series_lines('lines')}, line -> {has_missing_cell})"


def ends_complete_expr() -> str:
    """Return SQL that checks whether a parsed report ends on the day's last slot. Earlier gaps are not detected."""
    return f"get(time_labels, n_slots - 1) <=> '{LAST_SLOT_LABEL}'"


def with_quality_status(files: DataFrame) -> DataFrame:
    """Add `has_missing`, `ends_complete` and `status`. This needs no shuffle and works on streams."""
    status = f"""IF(ends_complete,
        IF(has_missing, '{STATUS_MISSING}', '{OK}'),
        IF(has_missing, '{STATUS_INCOMPLETE_AND_MISSING}', '{STATUS_INCOMPLETE}'))"""
    return reports.parse_reports(files).select(
        "*",
        *named_columns(
            has_missing=has_missing_expr(),
            ends_complete=ends_complete_expr(),
            status=status,
        ),
    )


def compute_file_status(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one quality status row per file. Deduplication runs after the checks, so no CSV text is shuffled."""
    return with_quality_status(files).select(*QUALITY_COLUMNS, *extra_cols).distinct()


def assess_file_quality(files: DataFrame) -> DataFrame:
    """Return each file's quality status, `kind`, `fault` and source columns, so a load needs only one parse."""
    return with_quality_status(files).select(
        *QUALITY_COLUMNS, "kind", "fault", "file_name", "landed_at", "csv_text"
    )


def get_selected_file_status(assessed_files: DataFrame) -> DataFrame:
    """Return the quality status of each report's latest usable file, given `assess_file_quality` output."""
    return reports.get_latest_per_report(assessed_files.filter(IS_USABLE)).select(
        *QUALITY_COLUMNS
    )


def summarize_quality(files: DataFrame) -> DataFrame:
    """Return one `verdict` per downloaded day and, for days with issues, a `listing` of all file statuses."""
    statuses = materialize(compute_file_status(files, "file_name"))
    days = statuses.groupBy(*DAY_KEY).agg(
        *named_columns(n_files="count(*)", n_issues=f"count_if(status != '{OK}')")
    )
    entries = "collect_list(struct(file_id, concat(file_name, ': ', status) AS line))"
    listings = (
        statuses.join(days.filter("n_issues > 0"), DAY_KEY, "left_semi")
        .groupBy(*DAY_KEY)
        .agg(*named_columns(listing=rf"array_join(sort_array({entries}).line, '\n')"))
    )
    verdict = f"IF(n_issues = 0, '{DAY_STATUS_OK}', '{DAY_STATUS_ISSUES}') AS verdict"
    return days.join(listings, DAY_KEY, "left").selectExpr(
        *days.columns, verdict, "listing"
    )


def classify_file_layouts(files: DataFrame) -> DataFrame:
    """Classify each file as chosen, superseded or unusable, and count its invalid and duplicate time labels."""
    layout_stats = reports.parse_reports(files).select(
        "file_id",
        *REPORT_KEY,
        "fault",
        "n_series",
        *named_columns(
            ordered="sort_array(array_compact(times))",
            n_bad_labels="n_slots - size(ordered)",
            n_times="size(filter(ordered, (t, i) -> t IS DISTINCT FROM get(ordered, i - 1)))",
            n_repeated_labels="n_slots - n_bad_labels - n_times",
        ),
    )
    latest_files = reports.get_latest_usable_files(files).selectExpr(
        "file_id", "'chosen' AS choice"
    )
    return (
        layout_stats.drop("ordered")
        .distinct()
        .join(latest_files, "file_id", "left")
        .selectExpr(
            "file_id",
            *REPORT_KEY,
            "coalesce(fault, choice, 'superseded') AS verdict",
            "n_series",
            "n_bad_labels",
            "n_times",
            "n_repeated_labels",
        )
    )


def compute_layout_findings(files: DataFrame) -> DataFrame:
    """Return a compact row per file with its `kind`, `fault` and `bad_slots`. Only unusable files keep their text."""
    slots = "transform(time_labels, (label, slot) -> named_struct('slot', slot, 'time_label', label))"
    bad_slots = (
        f"filter({slots}, item -> {parse_slot_label('item.time_label')} IS NULL)"
    )
    return reports.parse_reports(files).selectExpr(
        *(name for name in files.columns if name != "csv_text"),
        f"IF({IS_USABLE}, NULL, csv_text) AS csv_text",
        "kind",
        "fault",
        f"IF({IS_USABLE} AND kind = '{DEMAND.kind}' AND exists(times, t -> t IS NULL), {bad_slots}, NULL) AS bad_slots",
    )


def find_unusable_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed the layout check and can't be loaded, with their text and the `reason`."""
    columns = [
        "file_id",
        *DAY_KEY,
        "file_name",
        "landed_at",
        "csv_text",
        "fault AS reason",
    ]
    return reports.deduplicate_files(
        checked_files.filter(f"NOT ({IS_USABLE})").selectExpr(*columns)
    )


def find_incomplete_days(checked_files: DataFrame) -> DataFrame:
    """Return the downloaded days that lack a usable report of at least one kind."""
    days = reports.compute_day_completeness(
        reports.aggregate_day_arrivals(checked_files)
    ).filter("completed_at IS NULL")
    return days.selectExpr(*DAY_KEY, "missing_kinds", "'incomplete_day' AS reason")


def find_bad_label_slots(findings: DataFrame) -> DataFrame:
    """Return the slots of selected demand reports that yield no fact row because their time label is unparseable."""
    latest_demand = reports.get_latest_per_report(
        findings.filter(f"{IS_USABLE} AND kind = '{DEMAND.kind}'")
    )
    return latest_demand.selectExpr(
        "file_id", *DAY_KEY, "inline(bad_slots)", "'bad_time_label' AS reason"
    )


def detect_alignment_drift(files: DataFrame) -> DataFrame:
    """Count, per complete day and report, the slots whose time differs from the demand report's."""
    header_exprs = {
        spec.kind: f"max_by(times, (landed_at, file_id)) FILTER (WHERE kind = '{spec.kind}')"
        for spec in REPORTS
    }
    days = (
        reports.parse_reports(files)
        .filter(IS_USABLE)
        .groupBy(*DAY_KEY)
        .agg(*named_columns(**header_exprs))
        .filter(" AND ".join(f"{kind} IS NOT NULL" for kind in header_exprs))
    )
    other_kinds = [kind for kind in header_exprs if kind != DEMAND.kind]
    compared = days.unpivot(
        [*DAY_KEY, DEMAND.kind], other_kinds, "kind", "times"
    ).select(
        "*",
        *named_columns(
            slots="filter(sequence(0, least(size(times), size(demand)) - 1), slot -> demand[slot] IS NOT NULL)",
            shifted="filter(slots, slot -> times[slot] IS DISTINCT FROM demand[slot])",
        ),
    )
    return compared.select(
        *REPORT_KEY,
        *named_columns(
            n_compared="size(slots)",
            n_shifted="size(shifted)",
            first_shifted_slot="array_min(shifted)",
            slot_surplus="size(times) - size(demand)",
        ),
    )


def detect_label_drift(files: DataFrame) -> DataFrame:
    """List the series whose label differs from the one at the same position in the previous report."""
    report_labels = (
        reports.parse_reports(files)
        .filter(IS_USABLE)
        .select("file_id", *REPORT_KEY, "landed_at", "series_labels")
    )
    # After deduplication, a source has only one small row per kind and calendar day.
    date_window = "OVER (PARTITION BY source_id, kind ORDER BY report_date)"
    label_pairs = reports.get_latest_per_report(report_labels).select(
        *REPORT_KEY,
        "series_labels",
        *named_columns(
            previous_date=f"lag(report_date) {date_window}",
            old_labels=f"lag(series_labels) {date_window}",
        ),
    )

    def matches_new_label(label: str) -> str:
        return f"{ascii_lower(f'trim({label})')} = {ascii_lower('trim(new_label)')}"

    return (
        label_pairs.selectExpr(
            "*", "posexplode(series_labels) AS (series_pos, new_label)"
        )
        .selectExpr(
            *REPORT_KEY,
            "series_pos",
            "previous_date",
            "get(old_labels, series_pos) AS old_label",
            "new_label",
            f"exists(old_labels, label -> {matches_new_label('label')}) AS moved",
        )
        .filter(f"NOT {matches_new_label('old_label')}")
    )


def diff_report_revisions(files: DataFrame) -> DataFrame:
    """Compare each re-download with the previous download, cell by cell, matched on time.

    Downloads are paired by id first, so only reports that were downloaded more than once are parsed.
    """
    downloads = (
        reports.filter_usable_files(files)
        .select("file_id", *REPORT_KEY, "landed_at")
        .distinct()
    )
    with_blocks = with_range_blocks(downloads, *REPORT_KEY, "landed_at", "file_id")
    pairs = (
        with_previous_value(
            with_blocks, REPORT_KEY, "range_block", "landed_at, file_id", "file_id"
        )
        .filter("previous IS NOT NULL")
        .selectExpr("file_id", "previous AS previous_file_id", *REPORT_KEY)
    )
    exploded_pairs = pairs.selectExpr(
        "*", "explode(array(previous_file_id, file_id)) AS member_id"
    )
    texts = (
        exploded_pairs.join(
            files.selectExpr("file_id AS member_id", "csv_text"), "member_id"
        )
        .groupBy(*pairs.columns)
        .agg(
            *named_columns(
                old="max(csv_text) FILTER (WHERE member_id = previous_file_id)",
                new="max(csv_text) FILTER (WHERE member_id = file_id)",
            )
        )
    )
    zipped_series = (
        "zip_with(earlier, later, (was, now) -> named_struct('was', was, 'now', now))"
    )
    cell_pairs = f"flatten(zip_with(old_series, new_series, (earlier, later) -> {zipped_series}))"
    differences = reports.unpack_by_time(texts, ["old", "new"]).select(
        *pairs.columns,
        *named_columns(
            differing=f"filter({cell_pairs}, cell -> cell.was IS DISTINCT FROM cell.now)"
        ),
    )
    return differences.select(
        *pairs.columns,
        *named_columns(
            n_changed="bigint(size(filter(differing, cell -> cell.was != cell.now)))",
            n_gained="bigint(size(filter(differing, cell -> cell.was IS NULL)))",
            n_lost="bigint(size(filter(differing, cell -> cell.now IS NULL)))",
            max_change="array_max(transform(differing, cell -> abs(bigint(cell.now) - cell.was)))",
        ),
    )
