"""Classify a report's kind from its values, to catch swapped downloads with the same number of series."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridloom.functions import with_pushdown_barrier, named_columns
from gridloom.operators import reports
from gridloom.schema import REPORTS

_KINDS_ARRAY_SQL = "array(" + ", ".join(f"'{spec.kind}'" for spec in REPORTS) + ")"
_MAX_SERIES = max(len(spec.series) for spec in REPORTS)


def extract_content_features(files: DataFrame) -> DataFrame:
    """Return one row per usable file with its `kind` and scale-invariant `features` of its cell values.

    The features are the series count and, for each series, its mean magnitude relative to the previous
    series, its normalized range and the fraction of cells that repeat the previous value.
    """
    summary_expr = """named_struct(
        'size', try_divide(aggregate(cells, 0D, (total, cell) -> total + abs(double(cell))), size(cells)),
        'swing', (double(array_max(cells)) - array_min(cells))
            / greatest(abs(double(array_max(cells))), abs(double(array_min(cells))), 1D),
        'stillness', try_divide(size(filter(cells, (cell, i) -> cell = get(cells, i - 1))), size(cells)))"""
    features_expr = """concat(
        array(double(n_series)),
        transform(summaries.size, (size, i) -> try_divide(size, get(summaries, i - 1).size)),
        summaries.swing,
        summaries.stillness)"""
    padded_series_expr = (
        f"transform(sequence(0, {_MAX_SERIES - 1}), i -> array_compact(get(series, i)))"
    )
    return (
        reports.parse_reports(files)
        .filter(reports.IS_USABLE)
        .selectExpr(
            "file_id",
            *reports.REPORT_KEY,
            "n_series",
            with_pushdown_barrier(series="series"),
        )
        .selectExpr(
            "*",
            f"transform({padded_series_expr}, cells -> {summary_expr}) AS summaries",
        )
        .select(
            "file_id",
            *reports.REPORT_KEY,
            *named_columns(
                features=f"transform({features_expr}, x -> coalesce(x, -1D))"
            ),
        )
        .dropDuplicates(["file_id"])
    )


def predict_kinds(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `predicted_kind` from a decision tree on `extract_content_features` output, or null if `training` is empty."""
    if training.isEmpty():
        return targets.selectExpr(
            "* EXCEPT (features)", "string(NULL) AS predicted_kind"
        )
    feature_vector = array_to_vector(col("features"))
    examples = training.select(
        feature_vector.alias("features"),
        *named_columns(label=f"double(array_position({_KINDS_ARRAY_SQL}, kind) - 1)"),
    )
    model = DecisionTreeClassifier(
        maxDepth=6, maxBins=128, impurity="entropy", seed=0
    ).fit(examples)
    passthrough_cols = [name for name in targets.columns if name != "features"]
    predictions = model.transform(targets.withColumn("features", feature_vector))
    return predictions.selectExpr(
        *passthrough_cols, f"{_KINDS_ARRAY_SQL}[int(prediction)] AS predicted_kind"
    )
