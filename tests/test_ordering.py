"""Test that bucketed window operations match a plain window over the whole group."""

from __future__ import annotations

from itertools import groupby

import pytest

from gridloom.operators.ordering import (
    with_previous_value,
    with_range_blocks,
    with_running_totals,
)
from gridloom.operators.timeline import (
    IS_HOST_DAY,
    PADDED_DAY_WINDOW,
    merge_runs,
    with_day_padding,
)
from tests.compare import collect_sorted_rows

UNBUCKETED_WINDOW_SPEC = "PARTITION BY source_id ORDER BY tick"


@pytest.fixture(scope="module")
def ticks(spark):
    """Two time series with gaps, spanning the Unix epoch, where ticks change sign. One has a multi-day gapless run."""
    dense_df = spark.range(-700, 700).selectExpr(
        "id AS tick", "explode(array(1, 2)) AS source_id"
    )
    return dense_df.filter(
        "pmod(hash(tick, source_id), 5) > 0 OR (source_id = 1 AND abs(tick) < 400)"
    ).selectExpr(
        "*",
        "date_from_unix_date(int(floor(tick / 288))) AS report_date",
        "pmod(hash(tick), 100) AS mw",
    )


def test_previous_value_crosses_bucket_boundaries(ticks):
    result_df = with_previous_value(ticks, ["source_id"], "tick DIV 3", "tick", "mw")
    assert collect_sorted_rows(
        result_df, "source_id", "tick", "previous"
    ) == collect_sorted_rows(
        ticks, "source_id", "tick", f"lag(mw) OVER ({UNBUCKETED_WINDOW_SPEC})"
    )


def test_range_blocks_split_group_with_identical_timestamps(ticks, many_tasks):
    bucketed_df = with_range_blocks(
        ticks.selectExpr("*", "0 AS landed_at"), "source_id", "landed_at", "tick"
    )
    assert (
        max(count for _, count in bucketed_df.groupBy("range_block").count().collect())
        < ticks.count() / 4
    )
    result_df = with_previous_value(
        bucketed_df, ["source_id"], "range_block", "landed_at, tick", "mw"
    )
    assert collect_sorted_rows(
        result_df, "source_id", "tick", "previous"
    ) == collect_sorted_rows(
        ticks, "source_id", "tick", f"lag(mw) OVER ({UNBUCKETED_WINDOW_SPEC})"
    )


def test_running_totals_cross_bucket_boundaries(ticks):
    result_df = with_running_totals(
        ticks, ["source_id"], "tick DIV 50", "tick", mw="mw"
    )
    assert collect_sorted_rows(
        result_df, "source_id", "tick", "mw_before", "mw_total"
    ) == collect_sorted_rows(
        ticks,
        "source_id",
        "tick",
        f"sum(mw) OVER ({UNBUCKETED_WINDOW_SPEC}) - mw",
        "sum(mw) OVER (PARTITION BY source_id)",
    )


def test_day_padding_extends_window_frame_across_midnight(ticks):
    frame = "RANGE BETWEEN 4 PRECEDING AND 9 FOLLOWING"
    result_df = with_day_padding(ticks, before=4, after=9).selectExpr(
        "*", f"sum(mw) OVER ({PADDED_DAY_WINDOW} {frame}) AS total"
    )
    assert collect_sorted_rows(
        result_df.filter(IS_HOST_DAY), "source_id", "tick", "total"
    ) == collect_sorted_rows(
        ticks, "source_id", "tick", f"sum(mw) OVER ({UNBUCKETED_WINDOW_SPEC} {frame})"
    )


@pytest.mark.parametrize(("max_step", "min_slots"), [(1, 6), (2, 1)])
def test_runs_are_merged_across_days(ticks, max_step, min_slots):
    runs = []
    for source_id, series in groupby(
        collect_sorted_rows(ticks, "source_id", "tick"), key=lambda row: row[0]
    ):
        prev_tick = None
        for _, tick in series:
            if prev_tick is None or tick - prev_tick > max_step:
                runs.append((source_id, []))
            runs[-1][1].append(prev_tick := tick)
    expected = [
        (source_id, run[0], run[-1], len(run))
        for source_id, run in runs
        if len(run) >= min_slots
    ]
    partial_runs_df = ticks.selectExpr(
        "source_id", "tick AS first_tick", "tick AS last_tick", "1 AS n_slots"
    )
    assert (
        collect_sorted_rows(
            merge_runs(partial_runs_df, ["source_id"], max_step, min_slots)
        )
        == expected
    )
