"""Reports for monitoring ingestion: daily summaries, operator scorecards and file samples for review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions import named_columns, safe_ratio, sum_ignoring_nulls
from gridloom.functions.clock import slot_total_to_energy
from gridloom.operators import quality
from gridloom.operators.fact import build_fact
from gridloom.operators.history import IS_PENDING, get_readings
from gridloom.operators.ordering import with_running_totals
from gridloom.schema import CURTAILMENT, DAY_KEY, EMISSIONS, SLOTS_PER_DAY

_MICROSECONDS_PER_HOUR = 3_600_000_000


def build_daily_report(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate raw files into one row per complete day, with a count of input files that have quality issues."""
    # Encode demand and slot in one number, so that a single min() finds the earliest peak.
    encoded_peak = f"min(slot - demand_actual * {SLOTS_PER_DAY}L)"
    daily_df = (
        build_fact(files, feed)
        .groupBy(*DAY_KEY)
        .agg(
            *named_columns(
                n_slots="int(count(*))",
                demand_mwh=slot_total_to_energy("sum(demand_actual)"),
                renewable_mwh=slot_total_to_energy("sum(renewable_mw)"),
                co2_tonnes=slot_total_to_energy(
                    f"sum({sum_ignoring_nulls(EMISSIONS.measures)})"
                ),
                curtailed_mwh=slot_total_to_energy(
                    f"sum({sum_ignoring_nulls(CURTAILMENT)})"
                ),
                peak_mw="max(demand_actual)",
                peak_slot=f"int(pmod({encoded_peak}, {SLOTS_PER_DAY}))",
            )
        )
    )
    issue_counts_df = (
        quality.get_selected_file_status(quality.assess_file_quality(files))
        .groupBy(*DAY_KEY)
        .agg(*named_columns(n_flawed_files=f"int(count_if(status != '{quality.OK}'))"))
    )
    return daily_df.join(issue_counts_df, DAY_KEY)


def _compute_median_delay(files: DataFrame) -> DataFrame:
    """Compute each operator's exact median delay, in seconds, from the end of the report date to `landed_at`."""
    delay_interval = "CAST(landed_at - CAST(date_add(report_date, 1) AS TIMESTAMP_NTZ) AS INTERVAL SECOND)"
    delay_micros = f"bigint(CAST({delay_interval} AS DECIMAL(19, 6)) * 1000000)"
    lower_median, upper_median = (
        f"min(value) FILTER (WHERE n_before + n > {rank})"
        for rank in ("(n_total - 1) DIV 2", "n_total DIV 2")
    )
    histogram_df = files.groupBy("operator_id", *named_columns(value=delay_micros)).agg(
        *named_columns(n="count(*)")
    )
    return (
        with_running_totals(
            histogram_df,
            ["operator_id"],
            f"value DIV {_MICROSECONDS_PER_HOUR}",
            "value",
            n="n",
        )
        .groupBy("operator_id")
        .agg(*named_columns(median_delay_s=f"({lower_median} + {upper_median}) / 2e6"))
    )


def operator_scorecard(
    operators: DataFrame, state: DataFrame, files: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize each operator's file quality, landing delay, slot coverage and share of pending curtailment."""
    source_operators_df = state.select("source_id", "operator_id")
    file_counts_df = (
        quality.compute_file_status(files)
        .groupBy("source_id")
        .agg(
            *named_columns(
                files="count(*)", good_files=f"count_if(status = '{quality.OK}')"
            )
        )
    )
    reading_counts_df = (
        get_readings(history)
        .groupBy("source_id")
        .agg(
            *named_columns(
                days="count(DISTINCT report_date)",
                slots="count(*)",
                pending=f"count_if({IS_PENDING})",
            )
        )
    )
    operator_totals_df = (
        source_operators_df.join(file_counts_df, "source_id", "left")
        .join(reading_counts_df, "source_id", "left")
        .groupBy("operator_id")
        .agg(
            *named_columns(
                n_sources="count(*)",
                n_files="sum(files)",
                ok_share=safe_ratio("sum(good_files)", "sum(files)"),
                n_stored_days="sum(days)",
                coverage=safe_ratio("sum(slots)", f"{SLOTS_PER_DAY} * sum(days)"),
                pending_share=safe_ratio("sum(pending)", "sum(slots)"),
            )
        )
    )
    landed_files_df = (
        files.select("file_id", *DAY_KEY, "landed_at")
        .distinct()
        .join(source_operators_df, "source_id")
    )
    return (
        operators.join(operator_totals_df, "operator_id", "left")
        .join(_compute_median_delay(landed_files_df), "operator_id", "left")
        .fillna(0, ["n_sources", "n_files", "n_stored_days"])
        .selectExpr(
            "operator_id",
            "operator_name",
            "n_sources",
            "n_files",
            "ok_share",
            "median_delay_s",
            "n_stored_days",
            "coverage",
            "pending_share",
        )
    )


def draw_stratified_sample(
    files: DataFrame, state: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in `sampling_interval` files, rounded up, for each operator and quality status.

    Files are ranked by a seeded hash of `file_id`, so the sample is deterministic.
    """
    stratum_cols = ["operator_id", "status"]
    hashed_df = (
        quality.compute_file_status(files)
        .join(state.select("source_id", "operator_id"), "source_id")
        .selectExpr(*stratum_cols, "file_id", f"xxhash64(file_id, {seed}) AS ticket")
    )
    ranked_df = with_running_totals(
        hashed_df, stratum_cols, "shiftright(ticket, 52)", "ticket, file_id", files="1"
    )
    sample_size = f"((files_total + {sampling_interval - 1}) DIV {sampling_interval})"
    return ranked_df.filter(f"files_before < {sample_size}").selectExpr(
        *stratum_cols,
        "files_before + 1 AS draw_no",
        "file_id",
        "files_total AS stratum_files",
        f"files_total / {sample_size} AS sample_weight",
    )
