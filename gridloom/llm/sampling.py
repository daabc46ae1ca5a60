"""Bounded, deterministic sampling of labelled text for training classifiers."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

MAX_LABELS = 256


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, rows_per_label: int, max_chars: int
) -> dict[Any, list[str]]:
    """Sample up to `rows_per_label` distinct texts per label from `texts` (id, text) and `labels` (id, label).

    Rows are sampled by a hash of their id, so the result doesn't depend on partitioning, and only the
    sampled texts are shuffled. Longer texts are truncated to their middle `max_chars` characters.
    Null ids, null labels and empty texts are excluded.
    """
    labels = labels.dropna().join(texts.select("id"), "id", "left_semi").distinct()
    counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can't have more than {MAX_LABELS} labels")
    if not counts:
        return {}

    # A row's uniform hash, scaled by its label's row count, estimates its rank in a random permutation of those rows.
    count_by_label = create_map(*(lit(value) for row in counts for value in row))
    approx_rank = (
        pmod(xxhash64("id"), lit(1 << 53)) / (1 << 53) * count_by_label[col("label")]
    )
    max_rows = rows_per_label * len(counts)
    sampled_labels = labels.withColumn("place", approx_rank).filter(
        col("place") < rows_per_label
    )
    substring_start = greatest(lit(0), (length("text") - max_chars) / 2).cast("int") + 1
    sampled_texts = (
        texts.join(
            broadcast(sampled_labels.orderBy("place", "id", "label").limit(max_rows)),
            "id",
        )
        .filter("text != ''")
        .groupBy("label", substring("text", substring_start, max_chars).alias("text"))
        .agg(F.min("place").alias("place"))
        .orderBy("place", "label", "text")
        .limit(max_rows)
    )
    texts_by_label: dict[Any, list[str]] = {}
    for label, text, _ in sampled_texts.collect():
        texts_by_label.setdefault(label, []).append(text)
    return {
        label: texts_by_label[label][:rows_per_label]
        for label in sorted(texts_by_label)
    }
