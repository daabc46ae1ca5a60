"""Test the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import inspect
import re

import pytest

from gridloom.analytics import demand, emissions, supply, telemetry
from gridloom.catalog import JOBS
from gridloom.operators import fact, history, quality
from gridloom.plans.current import read_fact, read_feed
from gridloom.sources.tables import read_table

LAZY_QUERIES = [
    name
    for name, job in JOBS.items()
    if job.__module__.endswith(("analytics.queries", "audits"))
    and "store_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_queries_avoid_cross_joins_and_single_partition_shuffles(
    spark, small_dir, plan_of
):
    for name in LAZY_QUERIES:
        plan = plan_of(JOBS[name](spark, small_dir))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
        ), name
        assert ("Python" in plan) == (
            name in ("parse_release_pages", "detect_new_release")
        ), name


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(demand.forecast_accuracy(read_fact(spark, small_dir)))
    assert re.search(r"WindowGroupLimit .*Partial", plan.rpartition("Exchange")[2])
    assert "_co2" not in plan and "PushedFilters: [IsNotNull(hour_no)" in plan


@pytest.mark.parametrize(
    "analysis",
    [
        demand.hourly_means,
        demand.daily_peaks,
        demand.net_load_ramps,
        emissions.cleanest_window,
        supply.battery_cycles,
        telemetry.balance_checks,
        telemetry.demand_spikes,
        telemetry.fill_short_gaps,
    ],
)
def test_intraday_analyses_add_no_extra_shuffle(spark, small_dir, plan_of, analysis):
    plan = plan_of(analysis(read_fact(spark, small_dir)))
    # One shuffle deduplicates the readings, and one partitions them by day.
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 1)


def test_fact_rows_are_not_shuffled_after_explode(spark, small_dir, plan_of):
    plan = plan_of(
        fact.build_fact(
            read_table(spark, small_dir, "report_files"), read_feed(spark, small_dir)
        )
    )
    downstream_plan, explode_node, _ = plan.partition("Generate posexplode(arrays_zip")
    assert explode_node and "Exchange" not in downstream_plan


def test_file_status_does_not_shuffle_csv_text(spark, small_dir, plan_of):
    plan = plan_of(
        quality.compute_file_status(read_table(spark, small_dir, "report_files"))
    )
    assert "csv_text" not in plan.rpartition("Exchange")[0]
