"""Test data builders for small input tables, reports, pages and workbooks. All content is synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridloom.schema import INPUT_SCHEMAS, REPORTS, ReportSpec

TIME_LABELS = [f"{slot // 12:02}:{slot % 12 * 5:02}" for slot in range(288)]
FEED_HEADER = ["Date", "Hour", "Interval", "Wind Curtailment", "Solar Curtailment"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def march_date(day: int) -> date:
    return date(2024, 3, day)


def slot_timestamp(day: date, slot: int = 0) -> datetime:
    return datetime.combine(day, time()) + timedelta(minutes=5 * slot)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table in Arrow format. The first column, the ID, defaults to the 1-based row number."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in INPUT_SCHEMAS[table_name].split(",")
    )
    return pa.Table.from_pylist(
        [{schema.names[0]: row_no, **row} for row_no, row in enumerate(rows, 1)], schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as a Parquet directory under `folder`, and return that path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        add_file(
            folder, table_name, make_arrow_table(table_name, tables.get(table_name, []))
        )
    return str(folder)


def add_file(folder: Path | str, table_name: str, arrow_table: pa.Table) -> None:
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_fact_row(source_id: int, day: date, slot: int, **overrides) -> dict:
    """Build a fact row. Slots past the end of the day roll over into the following days."""
    timestamp = slot_timestamp(day, slot)
    return {
        "operator_id": 1,
        "source_id": source_id,
        "report_date": timestamp.date(),
        "month_no": timestamp.month,
        "day_no": timestamp.day,
        "weekday_no": timestamp.isoweekday() % 7,
        "hour_no": timestamp.hour,
        "interval_no": timestamp.minute // 5 + 1,
        "time_label": f"{timestamp:%H:%M}",
        **overrides,
    }


def make_source_state(source_id: int, latest_text: str = "", **overrides) -> dict:
    defaults = {"operator_id": 1, "post_date": "", "horizon_text": ""}
    return {"source_id": source_id, "latest_text": latest_text, **defaults, **overrides}


def make_report_text(
    n_series: int, labels: Sequence[str] = TIME_LABELS, base: int = 0
) -> str:
    """Build report CSV text in which the value for series `s` and slot `i` is `base + 1000 * s + i`."""
    lines = [["Title", *labels]]
    lines += [
        [f"Series {s}", *(str(base + 1000 * s + i) for i in range(len(labels)))]
        for s in range(n_series)
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def make_report_file(
    source_id: int,
    day: date,
    spec: ReportSpec,
    labels: Sequence[str] = TIME_LABELS,
    base: int = 0,
    **overrides,
) -> dict:
    return {
        "source_id": source_id,
        "report_date": day,
        "file_name": f"{spec.name_word}.csv",
        "landed_at": slot_timestamp(day, 300),
        "csv_text": make_report_text(len(spec.series), labels, base),
        **overrides,
    }


def make_daily_reports(
    source_id: int, day: date, labels: Sequence[str] = TIME_LABELS
) -> list[dict]:
    return [make_report_file(source_id, day, spec, labels) for spec in REPORTS]


def make_feed_line(
    source_id: int,
    fetch_date: date,
    day: date | str | None,
    hour,
    interval,
    wind=None,
    solar=None,
) -> dict:
    fields = {
        "hour_text": hour,
        "interval_text": interval,
        "wind_text": wind,
        "solar_text": solar,
    }
    return {
        "source_id": source_id,
        "fetched_at": slot_timestamp(fetch_date),
        "date_text": f"{day} 00:00:00" if isinstance(day, date) else day,
        **{
            name: None if value is None else str(value)
            for name, value in fields.items()
        },
    }


def make_release_page(
    source_id: int,
    fetched_at: datetime,
    token: str | None,
    href: str | None = "/feed.xlsx",
) -> dict:
    link = (
        f'<a href="{href}">Production and Curtailments Data (2024)</a>' if href else ""
    )
    token_span = "" if token is None else f'<span class="postDate">{token}</span>'
    return {
        "source_id": source_id,
        "page_url": "/page",
        "fetched_at": fetched_at,
        "html": f"<ul><li>{link}{token_span}</ul>",
    }


def make_download(
    source_id: int,
    content: bytes | None,
    fetch_date: date = date(2024, 3, 14),
    href: str = "/feed.xlsx",
) -> dict:
    return {
        "source_id": source_id,
        "href": href,
        "fetched_at": slot_timestamp(fetch_date),
        "xlsx_bytes": content,
    }


def make_workbook(
    rows: Sequence[Sequence] | str,
    sheet_name: str = "Curtailments",
    use_shared_strings: bool = True,
) -> bytes:
    """Build an XLSX file whose second sheet contains the given rows or raw row XML. Cells set to None are omitted."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        if not use_shared_strings:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        return f'<row r="{row_no}">{"".join(render_cell(f"{c}{row_no}", v) for c, v in zip("ABCDEFG", values))}</row>'

    rows_xml = (
        rows
        if isinstance(rows, str)
        else "".join(
            render_row(n, values) for n, values in enumerate(rows, 1) if values
        )
    )
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets><sheet name="About" sheetId="1" r:id="b"/>'
            f'<sheet name="{sheet_name}" sheetId="2" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet7.xml"/>'
            f'<Relationship Id="b" Type="{relationships_ns}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet7.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    if shared_strings:
        parts["xl/sharedStrings.xml"] = (
            f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        for name, xml in parts.items():
            workbook.writestr(name, xml)
    return buffer.getvalue()
