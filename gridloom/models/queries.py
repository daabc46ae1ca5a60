"""Entry points that run the models on the tables in a data directory.

Predictive models are backtested: they predict days held out from training and return
the actual value alongside each prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions import named_columns
from gridloom.models import (
    analogues,
    anomalies,
    forecasts,
    imputation,
    oversupply,
    report_kinds,
    robust,
    shapes,
)
from gridloom.operators.history import (
    IS_PENDING,
    get_distinct_days,
    partition_readings_by_day,
)
from gridloom.plans.current import read_fact
from gridloom.runtime import materialize
from gridloom.schema import CURTAILMENT, DAY_KEY, SLOT_KEY
from gridloom.sources.tables import read_table
from gridloom.sources.warehouse import Warehouse

EVERY_FIFTH_DAY = "(day(report_date) % 5 = 0)"
EVERY_THIRD_DAY = "(day(report_date) % 3 = 0)"


def _materialize_readings(
    spark: SparkSession, data_dir: str, measures: list[str], where: str = "true"
) -> DataFrame:
    """Materialize the selected measures of the readings for reuse across a model's passes."""
    readings = partition_readings_by_day(read_fact(spark, data_dir))
    return materialize(readings.filter(where).selectExpr(*SLOT_KEY, "tick", *measures))


def load_shape_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group daily load shapes into six k-means clusters and store the centroids.

    One row per day with demand in all 24 hours. Cluster 1 is the largest.
    """
    assignments, centroids = shapes.cluster_shapes(
        shapes.compute_day_shapes(read_fact(spark, data_dir))
    )
    Warehouse(spark, store_dir).table("shape_centres").rewrite(centroids)
    return assignments


def load_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize day-to-day variation in load shapes with PCA.

    One row per hour for each of the top three principal components.
    """
    return shapes.compute_principal_components(
        shapes.compute_day_shapes(read_fact(spark, data_dir))
    )


def similar_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's nearest neighbours by load shape, earlier or later, as in similar-day forecasting.

    Up to five rows per day, nearest first, from any source of the same operator.
    """
    return analogues.find_similar_days(
        shapes.compute_day_shapes(read_fact(spark, data_dir))
    )


def clipped_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hour-ahead forecast error, excluding outliers such as meter glitches.

    One row per source, after iterative sigma clipping at three standard deviations.
    """
    return robust.compute_clipped_errors(read_fact(spark, data_dir))


def robust_gas_emission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CO2 emission rate of each operator's gas fleet by median regression.

    One row per operator whose gas output varies. `slope` is in tonnes per MWh.
    """
    return robust.fit_gas_emission_rates(read_fact(spark, data_dir))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in the demand level, across which trends and models should not be fitted.

    One row per segment with a stable level. A shift must exceed 10% and last at least three days.
    """
    return robust.detect_level_shifts(read_fact(spark, data_dir))


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a baseline forecast for the day after each source's latest, independent of the published forecasts.

    One row per source and hour.
    """
    return forecasts.forecast_next_day(read_fact(spark, data_dir))


def corrected_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest bias correction of the published day-ahead forecast.

    One row per reading in the last two days of each source with at least seven days of data.
    """
    readings = _materialize_readings(
        spark,
        data_dir,
        ["demand_actual", "demand_dayaf"],
        "demand_actual > 0 AND demand_dayaf > 0",
    )
    latest_first_window = "OVER (PARTITION BY source_id ORDER BY report_date DESC)"
    test_days = materialize(
        get_distinct_days(readings)
        .select(
            "*",
            *named_columns(
                age=f"row_number() {latest_first_window}",
                n_days="count(*) OVER (PARTITION BY source_id)",
            ),
        )
        .filter("age <= 2 AND n_days >= 7")
    )
    training = readings.join(test_days, DAY_KEY, "left_anti")
    targets = readings.join(test_days, DAY_KEY, "left_semi")
    predictions = forecasts.correct_day_ahead(training, targets)
    return predictions.selectExpr(
        *SLOT_KEY, "demand_actual", "demand_dayaf", "predicted_mw"
    )


def demand_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 90% prediction intervals for demand, which indicate how much reserve to keep.

    One row per reading on every fifth day of the month.
    """
    is_positive = "demand_actual > 0 AND demand_houraf > 0"
    readings = _materialize_readings(
        spark, data_dir, ["demand_actual", "demand_houraf"], is_positive
    )
    intervals = forecasts.predict_hour_ahead_interval(
        readings.filter(f"NOT {EVERY_FIFTH_DAY}"), readings.filter(EVERY_FIFTH_DAY)
    )
    return intervals.selectExpr(
        *SLOT_KEY, "demand_actual", "demand_houraf", "low_mw", "high_mw"
    )


def estimate_pending_curtailment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish provisional curtailment estimates, since the actuals arrive weeks late.

    One row per pending reading and, as a backtest, per non-pending reading on every fifth day of the month.
    Estimates are written to a separate table, never to the fact table.
    """
    readings = _materialize_readings(
        spark,
        data_dir,
        ["demand_actual", "solar_mw", "wind_mw", *CURTAILMENT],
        "demand_actual > 0",
    )
    is_target = f"({IS_PENDING} OR {EVERY_FIFTH_DAY})"
    estimates = (
        oversupply.estimate_curtailment(readings, is_training=f"NOT {is_target}")
        .filter(is_target)
        .selectExpr(
            *SLOT_KEY,
            f"IF({IS_PENDING}, 'pending', 'test') AS row_role",
            "wind_curtail_mw + solar_curtail_mw AS actual_mw",
            "estimated_mw",
        )
    )
    return Warehouse(spark, store_dir).publish("curtailment_estimates", estimates)


def solar_curtailment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hour-ahead prediction of solar curtailment, which leaves enough time to shift flexible load.

    One row per non-pending reading on every fifth day of the month, with `risk` as a probability.
    """
    measures = ["demand_actual", "solar_mw", "wind_mw", *CURTAILMENT]
    readings = partition_readings_by_day(read_fact(spark, data_dir)).selectExpr(
        *SLOT_KEY, "tick", *measures
    )
    return (
        oversupply.estimate_solar_curtailment_risk(
            readings, is_training=f"NOT {IS_PENDING} AND NOT {EVERY_FIFTH_DAY}"
        )
        .filter(f"NOT {IS_PENDING} AND {EVERY_FIFTH_DAY}")
        .selectExpr(*SLOT_KEY, "solar_curtail_mw > 0 AS curtailed", "risk")
    )


def impute_missing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute demand for every missing slot of each stored day, regardless of gap length."""
    readings = _materialize_readings(spark, data_dir, ["demand_actual"])
    return imputation.impute_demand(readings, imputation.find_demand_gaps(readings))


def report_kind_from_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check file names against file contents, since a misnamed report would load without error.

    One row per usable file on every third day of the month. The other days form the training set.
    """
    file_features = materialize(
        report_kinds.extract_content_features(
            read_table(spark, data_dir, "report_files")
        )
    )
    return report_kinds.predict_kinds(
        file_features.filter(f"NOT {EVERY_THIRD_DAY}"),
        file_features.filter(EVERY_THIRD_DAY),
    )


def unusual_grid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days for manual review using unsupervised anomaly detection.

    One row per source and day, with its anomaly score, rank and top contributing feature.
    """
    return anomalies.score_daily_anomalies(read_fact(spark, data_dir))
