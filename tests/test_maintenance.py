"""Check that table maintenance jobs preserve existing data and are idempotent."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from gridloom.analytics.queries import daily_peaks, wind_diversity
from gridloom.operators.history import get_readings
from gridloom.plans import ingest_state
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse
from tests.builders import march_date, make_source_state, write_tables
from tests.compare import assert_same_table, collect_sorted_rows


def assert_other_rows_unchanged(spark, data_dir, store_dir, ignored_columns):
    before_df = read_table(spark, data_dir, "grid_history").drop(*ignored_columns)
    after_df = (
        Warehouse(spark, store_dir).table("fact").read().select(before_df.columns)
    )
    assert_same_table(after_df.toArrow(), before_df.toArrow())


def test_initialize_cursors_accepts_corrected_start_date_and_keeps_existing_cursor(
    spark, tmp_path, store_dir
):
    def initialize(dir_name, *start_dates):
        source_states = [
            make_source_state(source_id, start_text=start_date)
            for source_id, start_date in enumerate(start_dates, 1)
        ]
        return collect_sorted_rows(
            ingest_state.initialize_cursors(
                spark,
                write_tables(tmp_path / dir_name, ingest_state=source_states),
                store_dir,
            )
        )

    assert initialize("first", "3/5/2024", "3/5/24") == [
        (1, "first_run", march_date(4), "03/04/2024", 9),
        (2, "bad_start", None, None, None),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, store_dir).table("rejected_start_dates").read()
    ) == [(2, "3/5/24", "not_a_date")]
    assert initialize("second", "1/1/2024", "3/15/2024") == [
        (1, "resume", march_date(4), "03/04/2024", 9),
        (2, "first_run", march_date(14), "03/14/2024", 0),
    ]


def test_crash_recovery_is_idempotent(spark, medium_dir, store_dir):
    first_run_df, second_run_df = (
        ingest_state.recover_after_crash(spark, medium_dir, store_dir) for _ in range(2)
    )
    repaired_rows = collect_sorted_rows(
        first_run_df, "source_id", "repaired_cursor", "repaired_horizon"
    )
    assert (
        collect_sorted_rows(second_run_df, "source_id", "saved_cursor", "saved_horizon")
        == repaired_rows
    )
    assert (
        collect_sorted_rows(
            second_run_df, "source_id", "repaired_cursor", "repaired_horizon"
        )
        == repaired_rows
    )
    saved_state_df = Warehouse(spark, store_dir).table("state").read()
    input_state_df = read_table(spark, medium_dir, "ingest_state")
    assert collect_sorted_rows(
        saved_state_df, "source_id", "post_date"
    ) == collect_sorted_rows(input_state_df, "source_id", "post_date")
