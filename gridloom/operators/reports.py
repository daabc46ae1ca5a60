"""Classify, parse and deduplicate wide-format daily reports.

A report's header contains a title followed by one time label per *slot*. Each subsequent line is a
*series*: a label followed by one cell per slot. Series are identified by position, never by label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions import with_pushdown_barrier, csv_text, named_columns
from gridloom.functions.clock import (
    clock_fields,
    parse_slot_label,
    standard_slot_labels,
)
from gridloom.functions.text import ascii_lower
from gridloom.schema import DAY_KEY, REPORTS, SLOT_KEY, SLOTS_PER_DAY, ReportSpec
from gridloom.sources.splits import estimate_task_count

REPORT_KEY = [*DAY_KEY, "kind"]
IS_USABLE = "fault IS NULL"

_ALL_SLOTS_SQL = f"sequence(0, {SLOTS_PER_DAY - 1})"
# Partition count multiplier for reports relative to fact rows, because aggregating their cells produces wide rows.
_CELL_EXPANSION_FACTOR = 6


def slot_fields_expr(fields: str) -> str:
    """Return SQL for the fields after a line's label, truncated to one day. Short lines are not padded."""
    return f"slice({fields}, 2, {SLOTS_PER_DAY})"


def _time_labels(lines: str) -> str:
    """Return SQL for the time labels in a report's header."""
    return f"coalesce({slot_fields_expr(csv_text.split_fields(f'get({lines}, 0)'))}, array())"


def _parse_label_times(labels: str) -> str:
    """Return SQL that parses each label to a time of day, or null if invalid. Standard headers skip parsing."""
    parsed = f"transform({labels}, label -> {parse_slot_label('label')})"
    return f"IF({labels} = {standard_slot_labels(2)} OR {labels} = {standard_slot_labels(1)}, {_ALL_SLOTS_SQL}, {parsed})"


def series_lines(lines: str) -> str:
    """Return SQL for a report's lines, excluding the header."""
    return f"slice({lines}, 2, size({lines}))"


def _series_cells(lines: str) -> str:
    """Return SQL that parses each series into an integer array. Short lines produce short arrays."""
    unlabelled_lines = f"transform({series_lines(lines)}, line -> {csv_text.blank_first_field('line')})"
    return f"transform({unlabelled_lines}, line -> {csv_text.parse_integer_fields('line', SLOTS_PER_DAY)})"


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by `file_id`. Rows with the same ID are identical."""
    return files.dropDuplicates(["file_id"])


def filter_files_by_days(files: DataFrame, days: DataFrame) -> DataFrame:
    """Filter files to the given days. File text is joined on `file_id` to avoid skew from days with many files."""
    matching_files = (
        files.select("file_id", *DAY_KEY).join(days, DAY_KEY, "left_semi").distinct()
    )
    return files.join(matching_files, "file_id", "left_semi")


def classify_report_files(files: DataFrame) -> DataFrame:
    """Derive `kind` from the file name. It is null for partial downloads and unrecognized reports."""
    when_clauses = " ".join(
        f"WHEN contains(plain_name, '{spec.name_word}') THEN '{spec.kind}'"
        for spec in REPORTS
    )
    return (
        files.drop("kind")
        .selectExpr(
            "*", with_pushdown_barrier(plain_name=ascii_lower("file_name", drop="-_ "))
        )
        .selectExpr(
            "* EXCEPT (plain_name)",
            f"CASE WHEN plain_name NOT LIKE '%.csv' THEN NULL {when_clauses} END AS kind",
        )
    )


def check_layout(files: DataFrame) -> DataFrame:
    """Validate file layouts, adding `kind`, `lines`, `n_series` and `fault` (the rejection reason, or null)."""
    series_count_cases = " ".join(
        f"WHEN '{spec.kind}' THEN {len(spec.series)}" for spec in REPORTS
    )
    fault_expr = f"""CASE
        WHEN kind IS NULL THEN 'unknown_kind'
        WHEN NOT {csv_text.header_has_multiple_columns("lines")} THEN 'no_slots'
        WHEN n_series != CASE kind {series_count_cases} END THEN 'wrong_series_count'
    END"""
    return (
        classify_report_files(files)
        .selectExpr("*", with_pushdown_barrier(lines=csv_text.split_lines("csv_text")))
        .selectExpr(
            "*", "greatest(size(lines) - 1, 0) AS n_series", f"{fault_expr} AS fault"
        )
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Run `check_layout` and parse each report into array columns. Spark prunes the unused ones.

    `time_labels` and `times` have one element per slot; `series_labels` and `series` have one per series.
    """
    return check_layout(files).select(
        "*",
        *named_columns(
            time_labels=_time_labels("lines"),
            n_slots="size(time_labels)",
            times=_parse_label_times("time_labels"),
            series_labels=f"transform({series_lines('lines')}, line -> {csv_text.first_field('line')})",
            series=_series_cells("lines"),
        ),
    )


def filter_usable_files(files: DataFrame) -> DataFrame:
    """Keep files with a known kind, at least one slot and the expected series count, and add `kind`."""
    return check_layout(files).filter(IS_USABLE).drop("lines", "n_series", "fault")


def get_latest_per_report(usable_files: DataFrame) -> DataFrame:
    """Return the latest download of each report. Spark drops older ones before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(REPORT_KEY)} ORDER BY landed_at DESC, file_id DESC)"
    return (
        usable_files.selectExpr("*", f"{rank_expr} AS recency")
        .filter("recency = 1")
        .drop("recency")
    )


def get_latest_usable_files(files: DataFrame) -> DataFrame:
    """Return the latest usable file for each source, date and kind."""
    return get_latest_per_report(filter_usable_files(files))


def pivot_texts_by_day(
    usable_files: DataFrame, specs: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Pivot to one row per source and date, with each kind's latest usable text in a column named after the kind.

    This is the only shuffle needed to align reports, and it moves compact text rather than exploded cells.
    """
    text_aggs = {
        spec.kind: f"max_by(csv_text, (landed_at, file_id)) FILTER (WHERE kind = '{spec.kind}')"
        for spec in specs
    }
    kinds_sql = ", ".join(f"'{kind}'" for kind in text_aggs)
    return (
        usable_files.filter(f"kind IN ({kinds_sql})")
        .groupBy(*DAY_KEY)
        .agg(*named_columns(**text_aggs))
    )


def get_latest_texts_by_day(
    files: DataFrame, specs: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Filter out files with invalid layouts, then apply `pivot_texts_by_day`."""
    return pivot_texts_by_day(filter_usable_files(files), specs)


def summarize_complete_days(usable_files: DataFrame) -> DataFrame:
    """Return days with a usable file of every kind, their latest `file_ids` and `built_at` (the last arrival time)."""
    latest_files = get_latest_per_report(
        usable_files.select("file_id", *REPORT_KEY, "landed_at")
    )
    days = latest_files.groupBy(*DAY_KEY).agg(
        *named_columns(
            file_ids="sort_array(collect_list(file_id))", built_at="max(landed_at)"
        )
    )
    return days.filter(f"size(file_ids) = {len(REPORTS)}")


def unpack_by_position(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Parse each report text column in `texts` into `<name>_labels` and `<name>_series`, indexed by slot."""
    with_lines = rows.selectExpr(
        "*", *(f"{csv_text.split_lines(name)} AS {name}_lines" for name in texts)
    )
    return with_lines.selectExpr(
        "*",
        *(f"{_time_labels(f'{name}_lines')} AS {name}_labels" for name in texts),
        *(f"{_series_cells(f'{name}_lines')} AS {name}_series" for name in texts),
    )


def unpack_by_time(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Apply `unpack_by_position`, then reindex by the 288 times of day, with null for missing times.

    Duplicate times resolve to the first slot. Only non-standard headers require a lookup.
    """
    slot_lookups, reindexed_columns = {}, {}
    for name in texts:
        lookup_expr = f"transform({_ALL_SLOTS_SQL}, wanted -> int(array_position({name}_times, wanted)) - 1)"
        slot_lookups[f"{name}_slots"] = (
            f"IF({name}_times = {_ALL_SLOTS_SQL}, NULL, {lookup_expr})"
        )
        reindex_exprs = {
            f"{name}_labels": f"transform({name}_slots, i -> get({name}_labels, i))",
            f"{name}_series": f"transform({name}_series, cells -> transform({name}_slots, i -> get(cells, i)))",
        }
        reindexed_columns |= {
            column: f"IF({name}_slots IS NULL, {column}, {sql})"
            for column, sql in reindex_exprs.items()
        }
    return (
        unpack_by_position(rows, texts)
        .selectExpr(
            "*",
            *(
                f"{_parse_label_times(f'{name}_labels')} AS {name}_times"
                for name in texts
            ),
        )
        .select("*", *named_columns(**slot_lookups))
        .withColumns({column: expr(sql) for column, sql in reindexed_columns.items()})
    )


def aggregate_day_arrivals(checked_files: DataFrame) -> DataFrame:
    """Return the arrival times of each day's first file and of its first usable file of each kind.

    Expects `check_layout` output. `min` is unaffected by order and duplicates, so this also works on a stream.
    """
    arrival_aggs = {
        f"{spec.kind}_at": f"min(IF(usable_kind = '{spec.kind}', landed_at, NULL))"
        for spec in REPORTS
    }
    return (
        checked_files.selectExpr(
            *DAY_KEY, "landed_at", f"IF({IS_USABLE}, kind, NULL) AS usable_kind"
        )
        .groupBy(*DAY_KEY)
        .agg(*named_columns(first_landed="min(landed_at)", **arrival_aggs))
    )


def compute_day_completeness(arrivals: DataFrame) -> DataFrame:
    """Compute each day's kind count, missing kinds and completion time from `aggregate_day_arrivals` output."""
    kinds = sorted(spec.kind for spec in REPORTS)
    missing_kinds_sql = ", ".join(
        f"IF({kind}_at IS NULL, '{kind}', NULL)" for kind in kinds
    )
    return arrivals.select(
        *DAY_KEY,
        "first_landed",
        *named_columns(
            n_kinds=" + ".join(f"int({kind}_at IS NOT NULL)" for kind in kinds),
            completed_at=f"IF(n_kinds = {len(kinds)}, greatest({', '.join(f'{kind}_at' for kind in kinds)}), NULL)",
            missing_kinds=f"concat_ws(',', {missing_kinds_sql})",
        ),
    )


def measure_name_expr() -> str:
    """Return SQL that maps `kind` and `series_pos` to a measure name, or null for an ignored series."""
    when_clauses = " ".join(
        f"WHEN '{spec.kind}' THEN array({', '.join(repr(name) if name else 'NULL' for name in spec.series)})"
        for spec in REPORTS
    )
    return f"get(CASE kind {when_clauses} END, series_pos)"


def unpivot_report(files: DataFrame, by_day: bool = False) -> DataFrame:
    """Unpivot reports to one row per usable file, series and slot. Missing cells produce rows with a null value.

    With `by_day`, files are repartitioned by day before parsing, so a day's cells can be grouped without a shuffle.
    """
    file_columns = ["file_id", *REPORT_KEY]
    usable_files = deduplicate_files(filter_usable_files(files))
    if by_day:
        usable_files = usable_files.repartition(
            estimate_task_count(files, _CELL_EXPANSION_FACTOR), *DAY_KEY
        )
    series = parse_reports(usable_files).selectExpr(
        *file_columns,
        "time_labels",
        "times",
        "posexplode(arrays_zip(series_labels, series)) AS (series_pos, line)",
    )
    named_series = series.select(
        *file_columns,
        "series_pos",
        "time_labels",
        "times",
        *named_columns(
            series_label="line.series_labels",
            measure=measure_name_expr(),
            cells="slice(line.series, 1, size(time_labels))",
        ),
    )
    cells = named_series.selectExpr(
        "* EXCEPT (time_labels, times, cells)",
        "posexplode(arrays_zip(time_labels, times, cells)) AS (slot, cell)",
    )
    return cells.select(
        *file_columns,
        "series_pos",
        "slot",
        "series_label",
        "measure",
        *named_columns(
            time_label="cell.time_labels",
            **clock_fields("cell.times"),
            cell_value="cell.cells",
        ),
    )


def pivot_series(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot long-format cells to one column per measure and one row per time. Expects one file per report.

    Duplicate times resolve to the first slot. Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    measure_aggs = {
        name: f"min_by(cell_value, slot) FILTER (WHERE measure = '{name}')"
        for name in measures
    }
    return (
        cells.filter("hour_no IS NOT NULL")
        .groupBy(*SLOT_KEY)
        .agg(*named_columns(**measure_aggs))
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each scanned file's kind, size, line count, and first and last time labels."""
    return parse_reports(files).select(
        "file_id",
        *DAY_KEY,
        "file_name",
        "kind",
        "n_bytes",
        *named_columns(
            n_lines="size(lines)",
            first_label="get(time_labels, 0)",
            last_label="get(time_labels, n_slots - 1)",
        ),
    )
