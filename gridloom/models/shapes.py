"""Daily load shapes, with k-means clustering and principal component analysis.

A day's *shape* is its 24 hourly demand means normalized by their overall mean, so that large and
small sources can be compared.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col

from gridloom.functions import double_array, named_columns
from gridloom.operators.history import partition_readings_by_day
from gridloom.runtime import materialize, run_concurrently
from gridloom.schema import DAY_KEY
from gridloom.sources.tables import create_empty_table

HOURS = range(24)

# Clustering has converged once at most this fraction of days is closer to another cluster's centroid.
MAX_MISASSIGNED_FRACTION = 0.01

# Maximum iterations per restart, before the best run is selected and refined to convergence.
_TRIAL_STEPS = 200
_SHAPES_PER_TASK = 250_000
_MIN_TASKS = 4


def aggregate_hourly_demand(history: DataFrame) -> DataFrame:
    """Return one row per day with positive demand, with its operator and 24 hourly `means` (null where missing)."""
    hourly_mean_exprs = ", ".join(
        f"avg(demand_actual) FILTER (WHERE hour_no = {hour})" for hour in HOURS
    )
    positive_readings = partition_readings_by_day(history).filter("demand_actual > 0")
    return positive_readings.groupBy(*DAY_KEY).agg(
        *named_columns(
            operator_id="min(operator_id)", means=f"array({hourly_mean_exprs})"
        )
    )


def compute_day_shapes(history: DataFrame) -> DataFrame:
    """Return the `shape` and operator of every day with demand in all 24 hours, materialized for reuse."""
    daily_mean_expr = (
        f"aggregate(means, 0D, (total, mean) -> total + mean) / {len(HOURS)}"
    )
    complete_days = (
        aggregate_hourly_demand(history)
        .selectExpr("*", f"{daily_mean_expr} AS level")
        .filter("level IS NOT NULL")
    )
    return materialize(
        complete_days.selectExpr(
            *DAY_KEY, "operator_id", "transform(means, mean -> mean / level) AS shape"
        )
    )


def _collect_distinct_shapes(shapes: DataFrame, limit: int) -> list[list[float]]:
    return sorted(
        row.shape for row in shapes.select("shape").distinct().limit(limit).collect()
    )


def _assign_clusters(shapes: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add a `cluster` column from the lowest-cost of several k-means runs."""
    total_variance_expr = " + ".join(f"var_pop(shape[{hour}])" for hour in HOURS)
    distinct_shapes, (n_days, total_stddev) = run_concurrently(
        shapes.sparkSession,
        lambda: _collect_distinct_shapes(shapes, k + 1),
        shapes.selectExpr("count(*)", f"sqrt({total_variance_expr})").first,
    )
    if len(distinct_shapes) <= k:
        distinct_shapes_expr = f"CAST(array({', '.join(map(double_array, distinct_shapes))}) AS ARRAY<ARRAY<DOUBLE>>)"
        return shapes.selectExpr(
            "*", f"array_position({distinct_shapes_expr}, shape) AS cluster"
        )

    # Initialization samples rows by position, so reproducible results need fixed partitioning and sort order.
    vectors = shapes.withColumn("features", array_to_vector(col("shape")))
    n_partitions = max(_MIN_TASKS, math.ceil(n_days / _SHAPES_PER_TASK))
    training = (
        vectors.repartition(n_partitions, *DAY_KEY)
        .sortWithinPartitions(*DAY_KEY)
        .select("features")
        .persist()
    )
    estimators = [
        KMeans(
            k=k,
            seed=seed,
            initSteps=3,
            maxIter=_TRIAL_STEPS,
            tol=total_stddev * 5e-4,
            predictionCol="cluster",
        )
        for seed in range(restarts)
    ]
    models = run_concurrently(
        shapes.sparkSession,
        *(partial(estimator.fit, training) for estimator in estimators),
    )
    training.unpersist()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _squared_distance(centre: str) -> str:
    squared_diffs_expr = f"zip_with(shape, {centre}, (own, typical) -> (own - typical) * (own - typical))"
    return f"aggregate({squared_diffs_expr}, 0D, (total, square) -> total + square)"


def _refine_clusters(assignments: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Run further k-means iterations until nearly every day is assigned to its nearest centroid.

    Returns the assignments and each cluster's size and centroid. Each iteration lowers the cost, so the loop terminates.
    """
    centroid_expr = f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)})"
    while (
        clusters := assignments.groupBy("cluster")
        .agg(*named_columns(n_days="count(*)", centre=centroid_expr))
        .collect()
    ):
        candidate_exprs = (
            f"struct({_squared_distance(double_array(row.centre))} AS cost, cluster != {row.cluster} AS moves, "
            f"{row.cluster} AS cluster)"
            for row in clusters
        )
        with_nearest = assignments.selectExpr(
            "*", f"array_min(array({', '.join(candidate_exprs)})) AS best"
        )
        if (
            with_nearest.selectExpr("avg(int(best.moves))").first()[0]
            <= MAX_MISASSIGNED_FRACTION
        ):
            break
        assignments = materialize(
            with_nearest.withColumn("cluster", col("best.cluster")).drop("best")
        )
    return assignments, clusters


def cluster_shapes(
    shapes: DataFrame, k: int = 6, restarts: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Group shapes into `k` clusters, numbered by descending size.

    Returns each day's cluster and distance from its centroid, and the centroids themselves.
    """
    assignments, clusters = _refine_clusters(_assign_clusters(shapes, k, restarts))
    ranked_clusters = sorted(clusters, key=lambda row: (-row.n_days, row.centre))
    row_literals = ", ".join(
        f"({row.cluster}L, {cluster_no}, {row.n_days}L, {double_array(row.centre)})"
        for cluster_no, row in enumerate(ranked_clusters, 1)
    )
    schema = (
        "STRUCT<cluster BIGINT, cluster_no INT, n_days BIGINT, centre ARRAY<DOUBLE>>"
    )
    centroids = shapes.sparkSession.sql(
        f"SELECT inline(CAST(array({row_literals}) AS ARRAY<{schema}>))"
    )

    # Safe to broadcast: there are at most `k` centroids.
    clustered_days = assignments.join(broadcast(centroids), "cluster").selectExpr(
        *DAY_KEY, "cluster_no", f"sqrt({_squared_distance('centre')}) AS distance"
    )
    return clustered_days, centroids.drop("cluster")


def compute_principal_components(shapes: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` principal components, each signed so that its largest-magnitude loading is positive."""
    spark = shapes.sparkSession
    schema = "component_no int, hour_no int, n_days bigint, variance_share double, loading double"
    distinct_shapes, n_days = run_concurrently(
        spark, lambda: _collect_distinct_shapes(shapes, k + 1), shapes.count
    )
    if len(distinct_shapes) <= k:
        return create_empty_table(spark, schema)

    model = PCA(k=k, inputCol="features").fit(
        shapes.select(array_to_vector(col("shape")).alias("features"))
    )
    components = []
    for component_no, (loadings, variance_share) in enumerate(
        zip(model.pc.toArray().T, model.explainedVariance), 1
    ):
        signed_loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        components.append(
            f"({component_no}, {n_days}L, {float(variance_share)!r}D, {double_array(signed_loadings)})"
        )
    return (
        spark.sql(
            f"VALUES {', '.join(components)} AS components(component_no, n_days, variance_share, loadings)"
        )
        .selectExpr("*", "posexplode(loadings) AS (hour_no, loading)")
        .selectExpr("component_no", "hour_no", "n_days", "variance_share", "loading")
    )
