"""Test that per-task data volume stays bounded and that wide rows are shuffled only when necessary."""

from __future__ import annotations

import random
import re
import zlib
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridloom.analytics import queries as analytics
from gridloom.models import anomalies
from gridloom.operators.feed import get_current_feed, entries
from gridloom.plans import audits, fact_store
from gridloom.plans.current import read_fact
from gridloom.schema import REPORT_MEASURES
from gridloom.sources import splits
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse
from gridloom.streaming.downloads import stream_maintain_fact
from gridloom.streaming.publications import stream_backfill_curtailment
from tests import builders as make
from tests.builders import march_date
from tests.compare import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def most_tasks(spark, tmp_path):
    """Return a function that runs an action and returns the maximum task count across its stages."""

    def get_max_stage_tasks(action) -> int:
        sc = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
        return max(
            stage.numTasks
            for job in jobs
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage
        )

    return get_max_stage_tasks


@pytest.fixture
def pending_dir(tmp_path):
    """Write three days with pending curtailment and a feed release that covers the first day."""
    rows = [make.make_fact_row(1, march_date(1), slot) for slot in range(3 * 288)]
    feed_lines = [make.make_feed_line(1, march_date(5), march_date(1), 0, 1, 5)]
    return make.write_tables(
        tmp_path / "pending", grid_history=rows, feed_lines=feed_lines
    )


def test_replaced_days_are_resolved_with_or_without_key_list(
    spark, pending_dir, store_dir
):
    stream_backfill_curtailment(spark, pending_dir, store_dir)
    fact_table = Warehouse(spark, store_dir).table("fact")
    assert any("replaced_keys" in file for file in fact_table.read().inputFiles())
    expected = collect_sorted_rows(fact_table.read())
    assert len(expected) == 3 * 288

    # Disabling the key list simulates a job that fails after writing an update but before writing its key list.
    table_without_key_list = Warehouse(spark, store_dir).table("fact")
    table_without_key_list.lists_keys = False
    table_without_key_list.replace(fact_table.read().filter("day_no = 2"))
    assert collect_sorted_rows(fact_table.read()) == expected

    fact_table.compact()
    assert collect_sorted_rows(fact_table.read()) == expected
    assert (
        sum("replaced_keys" in folder for folder in fact_table.expired_folders()) == 1
    )


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Write a history table with 40 Parquet row groups, each the size of one input split."""
    rng = random.Random(0)
    rows = [
        make.make_fact_row(
            1,
            date(2024, 1, 1),
            slot,
            **{name: rng.randrange(1, 10**6) for name in REPORT_MEASURES},
        )
        for slot in range(40 * 288)
    ]
    data_dir = make.write_tables(tmp_path / "large")
    file = Path(data_dir, "grid_history.parquet", "days.parquet")
    pq.write_table(
        make.make_arrow_table("grid_history", rows), file, row_group_size=288
    )
    monkeypatch.setattr(splits, "SPLIT_BYTES", file.stat().st_size // 40)
    return data_dir


def test_bounded_splits_leave_session_config_unchanged(spark, large_dir):
    original_conf = spark.conf.getAll
    fact_df = read_fact(spark, large_dir)
    assert fact_df.rdd.getNumPartitions() >= 40
    assert spark.conf.getAll == original_conf
    assert spark.sql("SELECT count(*) FROM {rows}", rows=fact_df).first()[0] == 40 * 288


def get_max_rows_per_file(store_dir: str) -> int:
    return max(
        pq.read_metadata(file).num_rows
        for file in Path(store_dir, "fact").rglob("*.parquet")
    )


def test_redownload_update_writes_split_sized_files(spark, large_dir, store_dir):
    fact_store.update_from_redownloads(spark, large_dir, store_dir)
    assert get_max_rows_per_file(store_dir) <= 2 * 288


def test_streaming_fact_table_is_written_and_read_in_split_sized_partitions(
    spark, large_dir, store_dir
):
    stream_maintain_fact(spark, large_dir, store_dir)
    assert get_max_rows_per_file(store_dir) <= 2 * 288
    assert read_fact(spark, large_dir, store_dir).rdd.getNumPartitions() >= 30


def test_hourly_rollup_task_count_scales_with_input_splits(
    spark, large_dir, most_tasks
):
    assert most_tasks(analytics.hourly_rollup(spark, large_dir).collect) >= 40


def test_load_duration_curve_partition_count_scales_with_input_size(
    spark, large_dir, plan_of
):
    last_shuffle = re.search(
        r"Exchange hashpartitioning\(.*",
        plan_of(analytics.load_duration_curve(spark, large_dir)),
    )
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", last_shuffle[0])[1]) >= 40


def test_pivoted_rows_are_not_shuffled_after_explode(spark, tmp_path, plan_of):
    data_dir = make.write_tables(
        tmp_path, report_files=make.make_daily_reports(1, march_date(1))
    )
    pivoted_df = audits.pivot_series(spark, data_dir)
    downstream_plan, explode_node, _ = plan_of(pivoted_df).partition(
        "Generate posexplode(arrays_zip"
    )
    assert explode_node and "Exchange" not in downstream_plan
    assert collect_sorted_rows(pivoted_df, "demand_actual") == [
        (2000 + slot,) for slot in range(288)
    ]


def test_compaction_writes_split_sized_files(spark, large_dir, store_dir):
    fact_store.compact_history(spark, large_dir, store_dir)
    assert get_max_rows_per_file(store_dir) <= 2 * 288


def test_anomaly_scoring_task_count_scales_with_input_splits(
    spark, large_dir, most_tasks
):
    assert (
        most_tasks(lambda: anomalies.score_daily_anomalies(read_fact(spark, large_dir)))
        >= 40
    )


def test_balance_checks_task_count_scales_with_input_splits(
    spark, large_dir, most_tasks
):
    assert most_tasks(analytics.balance_checks(spark, large_dir).collect) >= 40


def test_quantiles_task_count_scales_with_input_splits(spark, large_dir, most_tasks):
    assert (
        most_tasks(analytics.approx_measure_quantiles(spark, large_dir).collect) >= 40
    )


@pytest.fixture
def few_partitions(settings):
    """Simulate a large dataset by using two shuffle partitions and disabling automatic broadcast joins."""
    settings(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def append_rows(data_dir: str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        make.make_arrow_table(table_name, rows),
        Path(data_dir, f"{table_name}.parquet", "added.parquet"),
    )


def get_first_shuffle_partition_count(plan: str) -> int:
    return int(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)[-1])


def test_streaming_backfill_scales_beyond_configured_shuffle_partitions(
    spark, large_dir, store_dir, few_partitions
):
    append_rows(
        large_dir,
        "feed_lines",
        [make.make_feed_line(1, march_date(5), date(2024, 2, 9), 0, 1, 5)],
    )
    summary_df = stream_maintain_fact(spark, large_dir, store_dir)
    assert collect_sorted_rows(
        summary_df, "sum(n_rows)", "sum(n_pending)", "sum(wind_sum)"
    ) == [(40 * 288, 0, 5)]
    assert get_max_rows_per_file(store_dir) <= 6 * 288


def test_feed_entries_scale_beyond_configured_shuffle_partitions(
    spark, pending_dir, few_partitions, monkeypatch
):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1024)
    entries_df = entries(get_current_feed(read_table(spark, pending_dir, "feed_lines")))
    assert entries_df.rdd.getNumPartitions() > 2
    assert collect_sorted_rows(entries_df, "wind_curtail_mw") == [(5,)]


def test_hourly_rollup_scales_beyond_configured_shuffle_partitions(
    spark, large_dir, few_partitions, plan_of
):
    expected = collect_sorted_rows(analytics.hourly_rollup(spark, large_dir))
    append_rows(
        large_dir,
        "grid_history",
        [make.make_fact_row(1, date(2024, 1, 1), 0, row_id=10**6, demand_actual=-1)],
    )
    hourly_df = analytics.hourly_rollup(spark, large_dir)
    plan = plan_of(hourly_df)
    assert plan.count("Exchange") == 1 and get_first_shuffle_partition_count(plan) >= 40
    assert collect_sorted_rows(hourly_df) == expected and len(expected) == 40 * 24


@pytest.mark.parametrize("list_bytes", [0, 2**20], ids=["long_list", "short_list"])
def test_compaction_scales_beyond_configured_shuffle_partitions(
    spark, large_dir, store_dir, few_partitions, monkeypatch, list_bytes
):
    monkeypatch.setattr(splits, "KEY_LIST_BYTES", list_bytes)
    append_rows(
        large_dir,
        "grid_history",
        [make.make_fact_row(1, date(2024, 1, 1), 0, row_id=10**6)],
    )
    summary_df = fact_store.compact_history(spark, large_dir, store_dir)
    assert collect_sorted_rows(summary_df, "sum(n_after)", "sum(n_conflicting)") == [
        (40 * 288, 1)
    ]
    assert get_max_rows_per_file(store_dir) <= 6 * 288


def get_shuffled_columns(plan: str) -> set[str]:
    """Return the columns of the projection that feeds the plan's first shuffle."""
    projection = re.search(r"Project \[(.*)\]", plan.rpartition("Exchange")[2])[1]
    return set(re.findall(r"(\w+)#\d+L?(?:, |$)", projection))


def test_anomaly_scoring_shuffles_only_required_measures_into_enough_partitions(
    spark, large_dir, few_partitions, plan_of
):
    plan = plan_of(anomalies._compute_feature_deviations(read_fact(spark, large_dir)))
    assert get_first_shuffle_partition_count(plan) >= 40
    assert get_shuffled_columns(plan) & set(REPORT_MEASURES) == {
        "demand_actual",
        "renewable_mw",
        "natgas_mw",
        "imports_mw",
    }


def test_balance_checks_shuffle_only_check_results_into_enough_partitions(
    spark, large_dir, few_partitions, plan_of
):
    plan = plan_of(analytics.balance_checks(spark, large_dir))
    assert get_first_shuffle_partition_count(plan) >= 40
    assert "row_id" in get_shuffled_columns(plan) and get_shuffled_columns(
        plan
    ).isdisjoint(REPORT_MEASURES)


def test_quantiles_scale_beyond_configured_shuffle_partitions(
    spark, large_dir, few_partitions, plan_of
):
    append_rows(
        large_dir,
        "grid_history",
        [make.make_fact_row(1, date(2024, 1, 1), 0, row_id=10**6, demand_actual=-1)],
    )
    quantiles_df = analytics.approx_measure_quantiles(spark, large_dir)
    assert get_first_shuffle_partition_count(plan_of(quantiles_df)) >= 40
    assert collect_sorted_rows(quantiles_df, "n_values") == [(40 * 288,)] * 7 * len(
        REPORT_MEASURES
    )
