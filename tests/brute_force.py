"""Plain Python reference implementations of logic that SQL can't express, written for clarity and small inputs."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np

from gridloom import duckdb_sql
from gridloom.schema import CURTAILMENT, FACT_COLUMNS
from tests.compare import run_sql

READINGS_SQL = """(
    FROM grid_history WHERE hour_no BETWEEN 0 AND 23 AND interval_no BETWEEN 1 AND 12
    QUALIFY row_id = min(row_id) OVER (PARTITION BY source_id, report_date, hour_no, interval_no))"""


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def group_by_first_column(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Group rows by their first column, dropping that column from the grouped rows."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def parse_announcement(page_html: str | None) -> tuple[str | None, str | None]:
    """Extract a page's release token and link. Supports at most one level of nested spans."""

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub(r"<[^>]*>", "", markup))

    def get_attribute(attrs: str, name: str) -> str | None:
        match = re.search(rf"""(?i)\s{name}=("[^"]*"|'[^']*'|\S+)""", attrs)
        return match and html.unescape(match[1].strip("\"'"))

    visible_html = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page_html or "")
    spans = re.findall(
        r"(?is)<span([^>]*)>((?:<span[^>]*>.*?</span>|.)*?)</span>", visible_html
    )
    tokens = [
        extract_text(body)
        for attrs, body in spans
        if "postDate" in (get_attribute(attrs, "class") or "").split()
    ]
    links = [
        get_attribute(attrs, "href")
        for attrs, body in re.findall(r"(?is)<a(\s[^>]*)>(.*?)</a>", visible_html)
        if "Production and Curtailments Data"
        in re.sub(r"[ \t\r\n]+", " ", extract_text(body))
    ]
    return next(iter(tokens), None), next(iter(links), None)


def read_curtailment_sheet(content: bytes | None) -> list[tuple] | None:
    """Return the typed rows of a workbook's curtailment sheet, or None if it can't be read."""
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content or b""))
        parts = {name: workbook.read(name).decode() for name in workbook.namelist()}
    except zipfile.BadZipFile:
        return None
    sheet_match = re.search(
        r'name="Curtailments"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return None
    sheet_path = re.search(
        rf'Id="{sheet_match[1]}"[^>]*Target="(?:/xl/)?([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells: dict[int, dict[str, str | float]] = defaultdict(dict)
    for column, row_ref, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    ):
        value = re.sub(r"<[^>]*>", "", body)
        cells[int(row_ref)][column] = (
            shared_strings[int(value)]
            if 't="s"' in attrs
            else value if "t=" in attrs else float(value)
        )

    def parse_number(value: str | float | None) -> float | None:
        if isinstance(value, str):
            return float(value) if re.fullmatch(r" *-?\d+(\.\d+)? *", value) else None
        return value

    def parse_date(value: str | float) -> date | None:
        if isinstance(value, float):
            return date(1899, 12, 30) + timedelta(int(value))
        return (
            date.fromisoformat(value[:10])
            if re.fullmatch(r"[\d-]{10} [\d:]{8}", value)
            else None
        )

    rows = []
    for row_no, row in sorted(cells.items()):
        if row.get("A", "") != "":
            hour, interval, wind, solar = (
                parse_number(row.get(column)) for column in "BCDE"
            )
            int_fields = [
                int(value) if value is not None and value.is_integer() else None
                for value in (hour, interval)
            ]
            rows.append((row_no, parse_date(row["A"]), *int_fields, wind, solar))
    return rows[1:]


def expected_feed_refresh(
    data_dir: str,
) -> dict[int, tuple[str, str, list[tuple] | None]]:
    """Return each source's refresh outcome, the token to save and, if refreshed, the new release's valid rows."""
    latest_pages = dict(
        fetch_rows(
            "SELECT source_id, html FROM release_pages ORDER BY fetched_at, snapshot_id",
            data_dir,
        )
    )
    downloads = fetch_rows(
        "SELECT source_id, href, xlsx_bytes FROM feed_workbooks ORDER BY fetched_at, workbook_id",
        data_dir,
    )
    workbooks = {(source_id, href): content for source_id, href, content in downloads}
    outcomes = {}
    for source_id, post_date in fetch_rows(
        "SELECT source_id, post_date FROM ingest_state", data_dir
    ):
        token, href = parse_announcement(latest_pages.get(source_id))
        if token in (None, post_date):
            outcomes[source_id] = (
                "no_token" if token is None else "unchanged",
                post_date,
                None,
            )
        elif (rows := read_curtailment_sheet(workbooks.get((source_id, href)))) is None:
            outcomes[source_id] = ("failed", post_date, None)
        else:
            valid_rows = [
                row[1:]
                for row in rows
                if row[1] and row[2] in range(25) and row[3] in range(1, 13)
            ]
            outcomes[source_id] = ("refreshed", token, valid_rows)
    return outcomes


def _sum_non_null(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def _fill_from_feed(day: date, row: tuple, lines: list[tuple], entries: dict) -> tuple:
    """Backfill an (hour, interval, demand, wind, solar) row if it is pending and the feed covers its day."""
    if None in row[3:] and lines and day <= lines[-1][0]:
        return (
            *row[:3],
            *(value or 0.0 for value in entries.get((day, *row[:2]), (0, 0))),
        )
    return row


def _load_feeds(data_dir: str) -> tuple[dict, dict]:
    """Return the valid lines of the current releases and of the newly announced ones, each keyed by source."""
    current_sql = """-- uses: typed_feed, current_releases
        SELECT source_id, feed_date, hour_no, interval_no, wind, solar
        FROM typed_feed JOIN current_releases USING (source_id, fetched_at) WHERE valid ORDER BY line_id"""
    refreshed_feeds = {
        source_id: lines
        for source_id, (*_, lines) in expected_feed_refresh(data_dir).items()
        if lines is not None
    }
    return (
        group_by_first_column(
            fetch_rows(duckdb_sql.prepend_shared_ctes(current_sql), data_dir)
        ),
        refreshed_feeds,
    )


def expected_rebuilt_rows(data_dir: str) -> list[tuple]:
    """Compute the expected output of a rebuild with detected hour bases, row by row. Row IDs are omitted."""
    statements = duckdb_sql.load_statements()
    columns = ", ".join(FACT_COLUMNS[1:])
    unfilled_sql = f"""
        WITH built AS (FROM ({statements["build_fact_table"]}) WHERE report_date < DATE '2024-03-14')
        SELECT source_id, report_date, row_number() OVER (PARTITION BY source_id, report_date ORDER BY slot) - 1 AS n,
            operator_id, origin, 0 AS hour_base, {columns}
        FROM (
            SELECT * EXCLUDE (wind_curtail_mw, solar_curtail_mw), 'reports' AS origin FROM built
            UNION ALL BY NAME
            SELECT *, 12 * hour_no + interval_no AS slot, 'archive' AS origin
            FROM ({statements["import_history_csv"]}) ANTI JOIN built USING (source_id, report_date)
            WHERE hour_no BETWEEN 0 AND 23 AND interval_no BETWEEN 1 AND 12
            QUALIFY row_number() OVER (PARTITION BY source_id, report_date, slot ORDER BY archive_id, line_no) = 1
        ) JOIN ingest_state USING (source_id)"""
    cached_feeds, refreshed_feeds = _load_feeds(data_dir)
    feeds = {
        source_id: lines
        for source_id, lines in (cached_feeds | refreshed_feeds).items()
        if lines
    }
    entries = {
        source_id: {line[:3]: line[3:] for line in reversed(lines)}
        for source_id, lines in feeds.items()
    }
    hour_bases = {
        source_id: int({line[1] for line in lines} & {0, 24} == {24})
        for source_id, lines in feeds.items()
    }
    rows = run_sql(unfilled_sql, data_dir).to_pylist()
    for row in rows:
        if (source_id := row["source_id"]) in feeds:
            row["hour_base"] = hour_bases[source_id]
            if (
                any(row[name] is None for name in CURTAILMENT)
                and row["report_date"] <= feeds[source_id][-1][0]
            ):
                slot_key = (
                    row["report_date"],
                    row["hour_no"] + row["hour_base"],
                    row["interval_no"],
                )
                row |= {
                    name: value or 0.0
                    for name, value in zip(
                        CURTAILMENT, entries[source_id].get(slot_key, (0, 0))
                    )
                }
    return [tuple(row.values()) for row in rows]


def expected_battery_months(data_dir: str) -> list[tuple]:
    """Simulate each battery size slot by slot, and return monthly totals per source."""
    sql = f"""SELECT source_id, report_date, greatest(wind_curtail_mw, 0) + greatest(solar_curtail_mw, 0), natgas_mw
        FROM {READINGS_SQL} WHERE NOT isnan(wind_curtail_mw + solar_curtail_mw) ORDER BY 1, 2, hour_no, interval_no"""
    totals = defaultdict(lambda: np.zeros(3))
    for source_id, slots in group_by_first_column(fetch_rows(sql, data_dir)).items():
        for power_mw in (25, 100, 400):
            stored_mwh = 0.0
            for day, surplus_mw, gas_mw in slots:
                charged_mwh = min(
                    min(surplus_mw, power_mw) / 12, 4 * power_mw - stored_mwh
                )
                discharged_mwh = (
                    0
                    if surplus_mw
                    else min(min(max(gas_mw or 0, 0), power_mw) / 12, stored_mwh)
                )
                stored_mwh += charged_mwh - discharged_mwh
                totals[source_id, day.replace(day=1), power_mw] += (
                    surplus_mw / 12,
                    charged_mwh,
                    discharged_mwh,
                )
    return [
        (*key, *sums.tolist(), sums[1] / sums[0] if sums[0] else None)
        for key, sums in totals.items()
    ]


def catch_up(data_dir: str, run_date: date = date(2024, 3, 14)) -> list[tuple]:
    """Compute the expected output of the daily run by looping over sources and days."""
    statements = duckdb_sql.load_statements()
    columns = "source_id, report_date, hour_no, interval_no, demand_actual"
    stored_rows = group_by_first_column(
        fetch_rows(
            f"SELECT {columns}, wind_curtail_mw, solar_curtail_mw FROM grid_history",
            data_dir,
        )
    )
    built_rows = group_by_first_column(
        fetch_rows(
            f"SELECT {columns}, NULL, NULL FROM ({statements['build_fact_table']})",
            data_dir,
        )
    )
    state = group_by_first_column(
        fetch_rows(
            f"SELECT source_id, run_mode, cursor_date FROM ({statements['initialize_cursors']})",
            data_dir,
        )
    )
    cached_feeds, refreshed_feeds = _load_feeds(data_dir)

    day_summaries = []
    for source_id in {*stored_rows, *state}:
        run_mode, cursor = state.get(source_id, [(None, None)])[0]
        rows_by_day = group_by_first_column(stored_rows[source_id])
        complete_days = group_by_first_column(built_rows[source_id])
        lines = refreshed_feeds.get(source_id, cached_feeds[source_id])
        entries = {line[:3]: line[3:] for line in reversed(lines)}
        appended_days = set()
        while (
            cursor
            and (day := cursor + timedelta(1)) < run_date
            and (day in rows_by_day or day in complete_days)
        ):
            if day not in rows_by_day:
                rows_by_day[day] = complete_days[day]
                appended_days.add(day)
            cursor = day
        for day, rows in rows_by_day.items():
            if day in appended_days or (
                source_id in refreshed_feeds and run_mode == "resume"
            ):
                rows = [_fill_from_feed(day, row, lines, entries) for row in rows]
            sums = [_sum_non_null(row[column] for row in rows) for column in (2, 3, 4)]
            day_summaries.append(
                (
                    source_id,
                    day,
                    day in appended_days,
                    len(rows),
                    sum(None in row[3:] for row in rows),
                    *sums,
                    cursor,
                )
            )
    return day_summaries


def token_changes(data_dir: str) -> list[tuple]:
    pages = fetch_rows(
        "SELECT source_id, snapshot_id, fetched_at, html FROM release_pages ORDER BY 3, 2",
        data_dir,
    )
    changes = []
    for source_id, snapshots in group_by_first_column(pages).items():
        previous_token, change_no = None, 0
        for snapshot_id, fetched_at, page_html in snapshots:
            token, href = parse_announcement(page_html)
            if token not in (None, previous_token):
                change_no += 1
                changes.append(
                    (
                        source_id,
                        change_no,
                        snapshot_id,
                        fetched_at,
                        token,
                        previous_token,
                        href,
                    )
                )
                previous_token = token
    return changes


def expected_shapes(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    """Return the (source, date, operator) keys and normalized load shapes of days with demand in all 24 hours."""
    days = fetch_rows(
        f"""SELECT source_id, report_date, min(operator_id), list(mean_mw ORDER BY hour_no)
        FROM (SELECT source_id, report_date, hour_no, min(operator_id) AS operator_id, avg(demand_actual) AS mean_mw
            FROM {READINGS_SQL} WHERE demand_actual > 0 GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 ORDER BY 1, 2""",
        data_dir,
    )
    hourly_means = np.array([day[3] for day in days])
    return [day[:3] for day in days], hourly_means / hourly_means.mean(
        axis=1, keepdims=True
    )
