"""Tests for the daily run and feed refresh, including interruptions and restarts."""

from __future__ import annotations

import pytest

from gridloom.plans.audits import detect_new_release
from gridloom.schema import NET_DEMAND
from gridloom.sources.warehouse import Warehouse
from tests import builders as make
from tests.builders import FEED_HEADER, TIME_LABELS, slot_timestamp, march_date
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables covering each feed release scenario.

    Source 1 resumes with a new release, source 2 has one on its first run, and source 3 has no new release.
    Source 4 has a truncated workbook and source 5 has an empty one.
    """
    workbook = make.make_workbook(
        [
            FEED_HEADER,
            [march_date(8), 0, 1, 7, 1],
            [march_date(8), 0, 2, 50],
            [march_date(9), 0, 2, None, 2.5],
        ]
    )
    report_days_by_source = {
        1: (9, 10, 11, 13),
        2: (12, 13, 14),
        3: (9,),
        6: (9,),
        7: (9,),
    }
    return make.write_tables(
        tmp_path_factory.mktemp("catch_up"),
        ingest_state=[
            make.make_source_state(1, "03/08/2024", post_date="old"),
            make.make_source_state(2, start_text="3/12/2024", operator_id=2),
            *(
                make.make_source_state(
                    s, "3/8/2024", post_date="old", horizon_text="2024-03-09 00:00:00"
                )
                for s in (3, 4, 5)
            ),
            make.make_source_state(6, start_text="soon"),
        ],
        release_pages=[
            *(
                make.make_release_page(
                    source_id,
                    slot_timestamp(march_date(13)),
                    "old" if source_id == 3 else "new",
                )
                for source_id in range(1, 6)
            ),
            make.make_release_page(1, slot_timestamp(march_date(12)), "old"),
        ],
        feed_workbooks=[
            *(
                make.make_download(source_id, workbook, march_date(13))
                for source_id in range(1, 5)
            ),
            make.make_download(4, workbook[:100]),
            make.make_download(5, make.make_workbook([FEED_HEADER])),
            make.make_download(1, None, href="/other.xlsx"),
        ],
        feed_lines=[
            make.make_feed_line(source_id, march_date(10), march_date(9), 0, 1, 3)
            for source_id in (1, 3, 4, 5)
        ],
        grid_history=[
            *(
                make.make_fact_row(source_id, march_date(8), 0, demand_actual=5)
                for source_id in (1, 1, 2, 3, 7)
            ),
            make.make_fact_row(
                1, march_date(8), 1, wind_curtail_mw=1.0, solar_curtail_mw=0.0
            ),
            make.make_fact_row(1, march_date(10), 0),
        ],
        report_files=[
            file
            for source_id, days in report_days_by_source.items()
            for day in days
            for file in make.make_daily_reports(
                source_id, march_date(day), TIME_LABELS[:2]
            )
        ],
    )


def read_store_tables(spark, store_dir):
    table_names = ("fact", "state", "feed_cache", "file_quality")
    return {
        name: collect_sorted_rows(Warehouse(spark, store_dir).table(name).read())
        for name in table_names
    }


def test_detects_new_releases_from_latest_page(spark, data_dir):
    assert collect_sorted_rows(
        detect_new_release(spark, data_dir).filter("is_new"), "source_id"
    ) == [(1,), (2,), (4,), (5,)]
