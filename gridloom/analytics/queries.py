"""Entry points that run each analytics query on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.analytics import (
    curtailment,
    demand,
    emissions,
    scorecards,
    sketches,
    storage,
    supply,
    telemetry,
)
from gridloom.plans.current import read_fact, read_feed, read_state
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the readings by hour, the resolution that most studies use.

    One row per source and hour with a reading. Nulls are excluded from each mean.
    """
    return demand.hourly_means(read_fact(spark, data_dir))


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily demand and net demand peaks, and the time shift between them.

    One row per source and day. Ties are broken by the earliest time.
    """
    return demand.daily_peaks(read_fact(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the published demand forecasts by hour of day.

    One row per operator, hour and forecast, with bias, MAE, RMSE and MAPE (as a fraction).
    """
    return demand.forecast_accuracy(read_fact(spark, data_dir))


def net_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steepest net load ramps, which determine how much dispatchable flexibility is needed.

    One row per source, day and span of 5, 60 or 180 minutes. A ramp is assigned to the day it starts on.
    """
    return demand.net_load_ramps(read_fact(spark, data_dir))


def net_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily profile of demand and net demand (the duck curve).

    One row per operator, month, day type (weekday or weekend) and hour, with exact percentiles of net demand.
    """
    return demand.net_load_profile(read_fact(spark, data_dir))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load duration curves, which show how rarely peak capacity is needed.

    100 rows per source and measure (demand and net demand), one for each percent of the time.
    """
    return demand.load_duration_curve(read_fact(spark, data_dir))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each operator's monthly peak demand to its sources, as is done for capacity charges.

    One row per operator, month and source, with the source's own peak for comparison.
    """
    return demand.coincident_peak(read_fact(spark, data_dir))


def top_net_load_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply mix in the slots with the highest net demand.

    One row for each of an operator's top 100 slots, summed over its sources.
    """
    return demand.top_net_load_slots(read_fact(spark, data_dir))


def rolling_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the demand trend from weekly seasonality.

    One row per source and day, with the seven-day rolling mean, week-over-week ratio and month-to-date
    energy.
    """
    return demand.compute_rolling_trend(read_fact(spark, data_dir))


def energy_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly supply by fuel, with subtotals.

    One row per month and fuel at each `group_level`: `operator`, `area` and `all`. Charging and exports
    count as negative supply.
    """
    return supply.compute_energy_mix(
        read_fact(spark, data_dir), read_table(spark, data_dir, "grid_operators")
    )


def renewable_share_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which each source set a new record high for renewable share.

    One row per record-setting day, with the previous record.
    """
    return supply.find_renewable_record_highs(read_fact(spark, data_dir))


def battery_daily_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily battery utilization.

    One row per source and day. `depth_mwh` is the minimum capacity needed for that day's charging and discharging.
    """
    return supply.battery_cycles(read_fact(spark, data_dir))


def wind_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each source's wind output correlates with its operator's fleet.

    One row per operator and source. The lower the `correlation`, the more the source smooths fleet output.
    """
    return supply.wind_diversity(read_fact(spark, data_dir))


def carbon_intensity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly carbon intensity, in tonnes of CO2 per MWh, for carbon accounting.

    One row per operator and hour, from the readings that have demand and all six CO2 measures.
    """
    return emissions.compute_hourly_intensity(read_fact(spark, data_dir))


def cleanest_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour window with the lowest carbon intensity, for scheduling loads such as vehicle charging.

    One row per source and day with three contiguous hours of data, with the full-day intensity for comparison.
    """
    return emissions.cleanest_window(read_fact(spark, data_dir))


def marginal_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress changes in CO2 on changes in net demand, to estimate the benefit of load shifting.

    One row per operator and hour of day. `slope` is in tonnes per MWh.
    """
    return emissions.compute_marginal_factors(read_fact(spark, data_dir))


def curtailment_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly wind and solar curtailment rate, backfilled from the latest feed.

    One row per source, month and fuel. Stored data is not modified.
    """
    return curtailment.compute_monthly_curtailment_rate(
        read_fact(spark, data_dir), read_feed(spark, data_dir)
    )


def curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contiguous curtailment episodes, showing whether storage or exports were absorbing power.

    One row per episode, which may cross midnight. A pending or missing slot ends the episode.
    """
    return curtailment.find_curtailment_episodes(read_fact(spark, data_dir))


def avoidable_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper bound on the gas CO2 that better transmission between an operator's areas could avoid.

    One row per operator and day. In each slot, the displaced power is capped at that slot's gas
    generation.
    """
    return curtailment.avoidable_emissions(read_fact(spark, data_dir))


def storage_for_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size storage by simulating a four-hour battery per source that charges on curtailment and displaces gas.

    One row per source, month and battery power of 25, 100 or 400 MW. Pending readings are skipped.
    """
    return storage.simulate_battery_savings(read_fact(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each source's history.

    One row per run of missing slots between the source's first and last row. The hour skipped at the
    spring DST transition also counts as a gap.
    """
    return telemetry.find_gaps(read_fact(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate demand across gaps of at most twelve consecutive slots.

    One row per interpolated slot. Use `impute_missing_demand` for longer gaps.
    """
    return telemetry.fill_short_gaps(read_fact(spark, data_dir))


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck meters, which repeat their last value instead of reporting null.

    One row per run of twelve or more equal, non-zero readings of demand, net demand or wind.
    """
    return telemetry.find_flatlines(read_fact(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated outliers in metered demand.

    One row per reading that deviates by over 20 percent from the median of its neighbours within half an hour.
    """
    return telemetry.demand_spikes(read_fact(spark, data_dir))


def balance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals across reports to detect mislabelled or misaligned series.

    One row per source, day and check. A reading fails if the discrepancy exceeds one percent.
    """
    return telemetry.balance_checks(read_fact(spark, data_dir))


def declared_type_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values that would overflow if the export were loaded with compact integer types.

    One row per source and report measure, with the narrowest safe type.
    """
    return telemetry.detect_type_overflow(read_fact(spark, data_dir))


def daily_grid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily summary directly from the downloaded files, bypassing the store.

    One row per complete day. `n_flawed_files` counts the day's input files with quality issues.
    """
    return scorecards.build_daily_report(
        read_table(spark, data_dir, "report_files"), read_feed(spark, data_dir)
    )


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operators on data quality, timeliness and completeness.

    One row per listed operator, including those without sources.
    """
    operators = read_table(spark, data_dir, "grid_operators")
    files = read_table(spark, data_dir, "report_files")
    return scorecards.operator_scorecard(
        operators, read_state(spark, data_dir), files, read_fact(spark, data_dir)
    )


def sample_files_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 10 percent sample of downloaded files for manual review, stratified to include rare quality issues.

    One row per sampled file. Use `sample_weight` to extrapolate findings to all files.
    """
    return scorecards.draw_stratified_sample(
        read_table(spark, data_dir, "report_files"), read_state(spark, data_dir)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each measure, for example to set alert thresholds.

    Seven rows per operator and measure, from the 1st to the 99th percentile.
    """
    return sketches.estimate_measure_quantiles(read_fact(spark, data_dir))


def approx_slot_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate stored and pending slot counts cheaply from HLL sketches persisted per operator and day.

    One row per operator and month, per operator, and overall. Counts are accurate to within a few percent.
    """
    daily_sketches_df = sketches.build_daily_slot_sketches(read_fact(spark, data_dir))
    return sketches.estimate_slot_coverage(
        Warehouse(spark, store_dir).publish("slot_sketches", daily_sketches_df)
    )
