"""Data model for the five daily reports, the fact table and its input tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

GRID_TIME_ZONE = "America/Los_Angeles"
SLOTS_PER_HOUR = 12
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR

# Jobs never read the system clock. This date is used when the caller does not pass a run date.
DEFAULT_RUN_DATE = date(2024, 3, 14)

DAY_KEY = ["source_id", "report_date"]
SLOT_KEY = [*DAY_KEY, "hour_no", "interval_no"]
ROW_KEY = ["source_id", "row_id"]


@dataclass(frozen=True)
class ReportSpec:
    """Specification of a daily report type.

    `name_word` is the keyword that identifies the type in a file name. `series` names the
    file's lines by position, with None for a series that is published but not ingested.
    """

    kind: str
    name_word: str
    series: tuple[str | None, ...]

    @property
    def measures(self) -> list[str]:
        return [name for name in self.series if name]


# The published reports, each with its series in file order.
EMISSIONS = ReportSpec(
    "emissions",
    "co2",
    (
        "imports_co2",
        "natgas_co2",
        "biogas_co2",
        "biomass_co2",
        "geothermal_co2",
        "coal_co2",
    ),
)
NET_DEMAND = ReportSpec("net_demand", "netdemand", (None, None, "demand_net"))
DEMAND = ReportSpec(
    "demand", "demand", ("demand_dayaf", "demand_houraf", "demand_actual")
)
RENEWABLES = ReportSpec(
    "renewables",
    "renewables",
    ("solar_mw", "wind_mw", "geothermal_mw", "biomass_mw", "biogas_mw", "sm_hydro_mw"),
)
SUPPLY = ReportSpec(
    "supply",
    "supply",
    (
        "renewable_mw",
        "natgas_mw",
        "lg_hydro_mw",
        "imports_mw",
        "battery_mw",
        "nuclear_mw",
        "coal_mw",
        "other_mw",
    ),
)

# File names are matched in this order because "netdemand" contains "demand", and renewables
# reports are often called "renewables supply".
REPORTS = (EMISSIONS, NET_DEMAND, DEMAND, RENEWABLES, SUPPLY)

CURTAILMENT = ["wind_curtail_mw", "solar_curtail_mw"]
CALENDAR = ["month_no", "day_no", "weekday_no", "hour_no", "interval_no"]

# Fact table columns in order, mapped to their headers in the standard CSV layout.
FACT_HEADERS = {
    "report_date": "date",
    "month_no": "month",
    "day_no": "day",
    "weekday_no": "weekday",
    "hour_no": "hour",
    "interval_no": "interval",
    "time_label": "5min_ending",
    "demand_dayaf": "demand_DayAF",
    "demand_houraf": "demand_HourAF",
    "demand_actual": "demand_actual",
    "demand_net": "demand_net",
    "wind_curtail_mw": "wind_curtail_MW",
    "solar_curtail_mw": "solar_curtail_MW",
    "solar_mw": "solar_MW",
    "wind_mw": "wind_MW",
    "geothermal_mw": "geothermal_MW",
    "biomass_mw": "biomass_MW",
    "biogas_mw": "biogas_MW",
    "sm_hydro_mw": "sm_hydro_MW",
    "battery_mw": "battery_MW",
    "renewable_mw": "renewable_MW",
    "natgas_mw": "natgas_MW",
    "lg_hydro_mw": "lg_hydro_MW",
    "imports_mw": "imports_MW",
    "nuclear_mw": "nuclear_MW",
    "coal_mw": "coal_MW",
    "other_mw": "other_MW",
    "imports_co2": "imports_co2",
    "natgas_co2": "natgas_co2",
    "biogas_co2": "biogas_co2",
    "biomass_co2": "biomass_co2",
    "geothermal_co2": "geothermal_co2",
    "coal_co2": "coal_co2",
}
FACT_COLUMNS = list(FACT_HEADERS)
MEASURES = FACT_COLUMNS[FACT_COLUMNS.index("time_label") + 1 :]
REPORT_MEASURES = [name for name in MEASURES if name not in CURTAILMENT]

FACT_TYPES = (
    dict.fromkeys(FACT_COLUMNS, "int")
    | dict.fromkeys(CURTAILMENT, "double")
    | {"report_date": "date", "time_label": "string"}
)
FACT_DDL = ", ".join(f"{name} {sql_type}" for name, sql_type in FACT_TYPES.items())

# The five feed fields in file order, mapped to their headers in a feed CSV file.
FEED_HEADERS = {
    "date_text": "Date",
    "hour_text": "Hour",
    "interval_text": "Interval",
    "wind_text": "Wind Curtailment",
    "solar_text": "Solar Curtailment",
}

INPUT_SCHEMAS = {
    "grid_operators": "operator_id bigint, operator_name string, market_area string",
    "ingest_state": (
        "source_id bigint, operator_id bigint, start_text string, latest_text string, "
        "post_date string, horizon_text string"
    ),
    "report_files": (
        "file_id bigint, source_id bigint, report_date date, file_name string, landed_at timestamp_ntz, csv_text string"
    ),
    "grid_history": f"row_id bigint, operator_id bigint, source_id bigint, {FACT_DDL}",
    "history_files": "archive_id bigint, source_id bigint, csv_text string",
    "feed_lines": (
        "line_id bigint, source_id bigint, fetched_at timestamp_ntz, date_text string, hour_text string, "
        "interval_text string, wind_text string, solar_text string"
    ),
    "feed_workbooks": "workbook_id bigint, source_id bigint, href string, fetched_at timestamp_ntz, xlsx_bytes binary",
    "release_pages": "snapshot_id bigint, source_id bigint, page_url string, fetched_at timestamp_ntz, html string",
}
