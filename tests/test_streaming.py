"""Test that streaming output matches batch output regardless of micro-batch boundaries, restarts or replays."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gridloom.schema import DEMAND
from gridloom.sources.warehouse import Warehouse
from gridloom.streaming.downloads import stream_ingest_reports
from tests.builders import (
    TIME_LABELS,
    add_file,
    make_arrow_table,
    make_daily_reports,
    march_date,
    make_report_file,
    make_source_state,
    write_tables,
)
from tests.compare import collect_sorted_rows


def in_any_order(rows: pa.Table) -> list[pa.Table]:
    return [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        )
    ]


def in_append_order(rows: pa.Table) -> list[pa.Table]:
    return [
        rows.sort_by("row_id").take(indices)
        for indices in np.array_split(np.arange(len(rows)), 3)
    ]


def release_by_release(rows: pa.Table) -> list[pa.Table]:
    fetch_times = rows["fetched_at"].to_numpy()
    return [
        rows.filter(np.isin(fetch_times, batch_times))
        for batch_times in np.array_split(np.unique(fetch_times), 3)
    ]


STREAMS = {
    "stream_ingest_reports": ("report_files", in_any_order),
    "stream_backfill_curtailment": ("feed_lines", release_by_release),
    "stream_maintain_fact": ("report_files", in_any_order),
    "stream_maintain_fact-late_releases": ("feed_lines", release_by_release),
    "stream_release_changes": ("release_pages", in_any_order),
    "stream_curtailment_sessions": ("feed_lines", in_any_order),
    "stream_day_completion": ("report_files", in_any_order),
    "stream_quality_counts": ("report_files", in_any_order),
    "stream_system_totals": ("grid_history", in_append_order),
    "stream_oversupply_alerts": ("grid_history", in_append_order),
}


def fail_once_after_second_batch(foreach_batch):
    """Wrap foreachBatch so each query fails once between writing and committing its second batch, forcing a replay."""
    failed_query_ids = set()

    def patched_foreach_batch(writer, sink):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if batch_id == 1 and query_id not in failed_query_ids:
                failed_query_ids.add(query_id)
                raise InterruptedError

        return foreach_batch(writer, failing_sink)

    return patched_foreach_batch


def test_ingest_defers_current_day_and_replaces_superseded_day_with_empty_result(
    spark, tmp_path, store_dir
):
    report_files = [
        report
        for day in (1, 2)
        for report in make_daily_reports(1, march_date(day), TIME_LABELS[:3])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        ingest_state=[make_source_state(1, "2/29/2024")],
        report_files=report_files,
    )

    def ingest_and_count_by_day(day):
        return collect_sorted_rows(
            stream_ingest_reports(spark, data_dir, store_dir, march_date(day))
            .groupBy("day_no")
            .count()
        )

    assert ingest_and_count_by_day(2) == [(1, 3)]
    add_file(
        data_dir,
        "report_files",
        make_arrow_table(
            "report_files",
            [make_report_file(1, march_date(1), DEMAND, ["?"], file_id=99)],
        ),
    )
    assert ingest_and_count_by_day(3) == [(2, 3)]
    assert Warehouse(spark, store_dir).table("file_quality").read().count() == 11


def test_landing_files_split_across_runs_are_ingested_once(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data", ingest_state=[make_source_state(1, "2/29/2024")]
    )
    partition_dir = tmp_path / "landing" / "source_id=1" / "report_date=2024-03-01"
    partition_dir.mkdir(parents=True)
    reports = make_daily_reports(1, march_date(1))
    for new_reports, expected_count in ((reports[:3], 0), (reports[3:], 288)):
        for report in new_reports:
            (partition_dir / report["file_name"]).write_text(report["csv_text"])
        assert (
            stream_ingest_reports(
                spark, data_dir, store_dir, landing_dir=f"{tmp_path}/landing"
            ).count()
            == expected_count
        )
