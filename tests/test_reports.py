"""Test the report-to-fact-table pipeline on hand-written cases. The malformed reports are synthetic."""

from __future__ import annotations

import pytest

from gridloom.operators import quality
from gridloom.operators.fact import build_fact
from gridloom.operators.feed import (
    RELEASE_KEY,
    attach_curtailment,
    get_current_feed,
    compute_feed_horizons,
)
from gridloom.plans import report_tables
from gridloom.schema import DEMAND, NET_DEMAND, REPORTS, SLOT_KEY, SUPPLY
from gridloom.sources.warehouse import Warehouse
from tests.builders import (
    TIME_LABELS,
    slot_timestamp,
    make_daily_reports,
    make_feed_line,
    make_dataframe,
    march_date,
    make_report_file,
    make_report_text,
    make_fact_row,
    write_tables,
)
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    time_labels = TIME_LABELS[:4]
    files = [
        *(
            file
            for day in (1, 2, 3)
            for file in make_daily_reports(1, march_date(day), time_labels)
        ),
        make_report_file(1, march_date(1), NET_DEMAND, ["0:00", "0:10", "0:15"]),
        make_report_file(1, march_date(2), DEMAND, ["00:00", "0:07", "0:00", "00:15"]),
        make_report_file(
            1,
            march_date(3),
            SUPPLY,
            csv_text=make_report_text(7),
            landed_at=slot_timestamp(march_date(9)),
        ),
        *make_daily_reports(1, march_date(4), time_labels)[1:],
    ]
    feed_lines = [
        make_feed_line(1, march_date(8), march_date(3), 0, 1, 99, 99),
        make_feed_line(1, march_date(9), march_date(3), 0, 1, 77, 77),
        make_feed_line(1, march_date(9), march_date(2), 0, 4, 1.5),
        make_feed_line(1, march_date(9), march_date(2), 0, 4, 88, 88),
    ]
    return write_tables(
        tmp_path_factory.mktemp("reports"), report_files=files, feed_lines=feed_lines
    )


def test_position_alignment_shifts_values_after_gap_and_quarantines_rejects(
    spark, data_dir, store_dir
):
    fact_df = report_tables.build_fact_table(spark, data_dir, store_dir)
    assert collect_sorted_rows(
        fact_df,
        "day_no",
        "slot",
        "time_label",
        "demand_net",
        "battery_mw",
        "wind_curtail_mw",
        "solar_curtail_mw",
    ) == [
        (1, 0, "00:00", 2000, 4000, 0.0, 0.0),
        (1, 1, "00:05", 2001, 4001, 0.0, 0.0),
        (1, 2, "00:10", 2002, 4002, 0.0, 0.0),
        (2, 0, "00:00", 2000, 4000, 0.0, 0.0),
        (2, 2, "0:00", 2002, 4002, 0.0, 0.0),
        (2, 3, "00:15", 2003, 4003, 1.5, 0.0),
        *(
            (3, slot, TIME_LABELS[slot], 2000 + slot, 4000 + slot, None, None)
            for slot in range(4)
        ),
    ]
    warehouse = Warehouse(spark, store_dir)
    assert collect_sorted_rows(
        warehouse.table("rejected_files").read(), "csv_text", "reason"
    ) == [(make_report_text(7), "wrong_series_count")]
    assert collect_sorted_rows(warehouse.table("rejected_days").read()) == [
        (1, march_date(4), "emissions", "incomplete_day")
    ]
    assert collect_sorted_rows(
        warehouse.table("rejected_slots").read(), "report_date", "slot", "time_label"
    ) == [(march_date(2), 1, "0:07")]


def test_label_alignment_drops_only_missing_slots(spark, data_dir):
    fact_df = report_tables.build_fact_by_label(spark, data_dir).filter("day_no < 3")
    assert collect_sorted_rows(
        fact_df, "day_no", "interval_no", "demand_actual", "demand_net"
    ) == [
        (1, 1, 2000, 2000),
        (1, 3, 2002, 2001),
        (1, 4, 2003, 2002),
        (2, 1, 2000, 2000),
        (2, 4, 2003, 2003),
    ]


def test_normalize_reports_writes_one_table_per_kind(spark, data_dir, store_dir):
    report_tables.normalize_reports(spark, data_dir, store_dir)
    tables = {
        spec.kind: Warehouse(spark, store_dir).table(f"{spec.kind}_by_slot").read()
        for spec in REPORTS
    }
    assert [table.count() for table in tables.values()] == [12, 15, 14, 16, 16]
    assert tables["demand"].columns == [*SLOT_KEY, "time_label", *DEMAND.measures]
    assert tables["net_demand"].columns == [*SLOT_KEY, "demand_net"]


def test_position_and_label_alignment_match_on_well_formed_reports(spark):
    files_df = make_dataframe(
        spark,
        "report_files",
        make_daily_reports(1, march_date(1), [*TIME_LABELS, "24:00"]),
    )
    feed_df = get_current_feed(
        make_dataframe(
            spark,
            "feed_lines",
            [make_feed_line(1, march_date(2), march_date(1), 12, 1, 4, 5)],
        )
    )
    by_position = collect_sorted_rows(build_fact(files_df, feed_df, by="position"))
    assert len(by_position) == 288 and by_position == collect_sorted_rows(
        build_fact(files_df, feed_df, by="label")
    )


def test_file_status_assigns_all_four_statuses(spark):
    expected = {
        make_report_text(3, TIME_LABELS[:24] + TIME_LABELS[36:]): "OK",
        make_report_text(3, [*TIME_LABELS, "24:00"]).replace(",2288\n", ",\n"): "OK",
        make_report_text(3).replace("Series 1", " "): "OK",
        make_report_text(3).replace("Series 1", ""): "MISSING DATA",
        make_report_text(3).replace(",1005,", ",NaN,"): "MISSING DATA",
        make_report_text(
            3, TIME_LABELS[:24] + TIME_LABELS[12:]
        ): "INCOMPLETE TIMESERIES",
        None: "INCOMPLETE TIMESERIES",
        make_report_text(3, TIME_LABELS[:100])[
            :-9
        ]: "INCOMPLETE TIMESERIES & MISSING DATA",
    }
    files_df = make_dataframe(
        spark,
        "report_files",
        [
            make_report_file(1, march_date(1), NET_DEMAND, csv_text=text)
            for text in expected
        ],
    )
    assert collect_sorted_rows(
        quality.compute_file_status(files_df), "file_id", "status"
    ) == list(enumerate(expected.values(), 1))


@pytest.mark.parametrize(
    ("hour_base", "expected"), [(0, [0.0, 1.0, 0.0]), (1, [1.0, 0.0, 24.0])]
)
def test_hour_24_matches_only_with_one_based_hours(spark, hour_base, expected):
    slots_df = make_dataframe(
        spark,
        "grid_history",
        [make_fact_row(1, march_date(1), 12 * hour) for hour in (0, 1, 23)],
    )
    feed_df = get_current_feed(
        make_dataframe(
            spark,
            "feed_lines",
            [
                make_feed_line(1, march_date(2), march_date(1), hour, 1, hour)
                for hour in (1, 24)
            ],
        )
    )
    joined_df = attach_curtailment(slots_df, feed_df, hour_base)
    assert collect_sorted_rows(joined_df, "hour_no", "wind_curtail_mw") == list(
        zip((0, 1, 23), expected)
    )
