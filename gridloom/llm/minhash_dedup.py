"""Near-duplicate detection with ProbMinHash (Ertl, 2020), LSH banding and exact verification.

Each text is represented by shingles of its lowercased, space-separated words. A shingle that occurs n
times has weight 1 + ln(n), so repeated lines count for more without dominating. Two texts are linked if
their probability Jaccard similarity (Moulton and Jiang, 2018) meets the threshold. When no shingle
repeats, this equals the standard Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
)

from gridloom.llm.arrays import splitmix64, offsets_to_row_indices, find_run_offsets
from gridloom.llm.batches import (
    to_binary_array,
    from_binary_array,
    make_text_udf,
    iter_text_slices,
)
from gridloom.llm.graph import MaterializeFn, PairPredicate, link_within_groups
from gridloom.llm.words import VISIBLE, split_words
from gridloom.runtime import materialize, working_tables

WeightedSet = tuple[np.ndarray, np.ndarray]
"""Distinct elements in ascending order, and their weights."""


def compute_weighted_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their weights, and the per-text offsets."""
    hashes, offsets = split_words(texts, VISIBLE).shingles(shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    run_offsets = find_run_offsets(hashes, offsets_to_row_indices(offsets))
    return (
        hashes[run_offsets[:-1]],
        1 + np.log(np.diff(run_offsets)),
        np.searchsorted(run_offsets, offsets),
    )


def probminhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` registers per weighted set, each holding its earliest-arriving element.

    Each element generates arrivals from its own Poisson process, at a rate equal to its weight, and each
    arrival is assigned to a random register. An element stops once its arrival time exceeds that of every
    register in its set, so a set of n elements needs about n + size * log(size) arrivals.
    """
    n_sets = len(offsets) - 1
    min_times = np.full(n_sets * size, np.inf)
    signatures = np.zeros(n_sets * size, np.uint64)
    set_ids = offsets_to_row_indices(offsets)
    last_times = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        arrivals = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)[
            :, None
        ]
        bits = splitmix64(elements + arrivals * np.uint64(0x9E3779B97F4A7C15)).view(
            np.uint32
        )
        times = (
            last_times - np.log((bits[:, ::2] + 0.5) / 2**32).cumsum(axis=0) / weights
        )
        registers = set_ids * size + (bits[:, 1::2].astype(np.int64) * size >> 32)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = elements[
            min_indices % len(elements)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_sets, size).max(axis=1)[set_ids]
        )
        elements = elements[active]
        weights = weights[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
        n_drawn += len(arrivals)
    return signatures.reshape(n_sets, size)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the sum over shared elements i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i])."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    # After sorting by x / y, the maximum is the y term for elements up to i and the x term for the rest.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left[1].sum() - x.cumsum()
    y_prefix_sum = right[1].sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for pairs exactly at the threshold,
    and far lower for more similar pairs. Block sizes limit per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_rows: int = 1024
    block_bytes: int = 4 << 20

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_registers

    def signatures(self, texts: list[str]) -> pa.Array:
        """Compute signatures with one byte per register. Texts without words get an empty signature."""
        elements, weights, offsets = compute_weighted_shingles(
            texts, self.shingle_words
        )
        has_words = np.diff(offsets) > 0
        full_signatures = probminhash(elements, weights, offsets, self.registers)[
            has_words
        ]
        signature_bytes = splitmix64(
            full_signatures + np.arange(self.registers, dtype=np.uint64)
        ).astype(np.uint8)
        return to_binary_array(
            signature_bytes.ravel(), np.append(0, has_words.cumsum()) * self.registers
        )

    def estimate_test(self, table: pa.Table) -> PairPredicate:
        """Return a predicate for pairs whose estimated similarity is at least the threshold minus four standard errors."""
        signatures = from_binary_array(table["signature"], np.uint8)[0].reshape(
            -1, self.registers
        )
        min_matches = self.registers * self.threshold - 4 * math.sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )
        return (
            lambda left, right: (signatures[left] == signatures[right]).sum(axis=1)
            >= min_matches
        )

    def exact_test(self, table: pa.Table) -> PairPredicate:
        """Return a predicate for pairs whose exact full-text similarity meets the threshold."""
        is_candidate, weighted_sets = self.estimate_test(table), []
        for _, texts in iter_text_slices(table["text"].combine_chunks()):
            elements, weights, offsets = compute_weighted_shingles(
                texts.to_pylist(), self.shingle_words
            )
            weighted_sets += [
                (elements[start:stop], weights[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = is_candidate(left, right)
            for i in np.flatnonzero(is_match):
                is_match[i] = (
                    probability_jaccard(weighted_sets[left[i]], weighted_sets[right[i]])
                    >= self.threshold - 1e-12
                )
            return is_match

        return verify_pairs


def _content_hash(text: Column) -> Column:
    return unhex(sha2(coalesce(text.cast("string"), lit("")), 256))


def _find_verified_components(
    distinct_df: DataFrame,
    texts_df: DataFrame,
    settings: MinHashSettings,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return the connected components (node, parent) of verified near-duplicate pairs of distinct texts.

    LSH buckets are first merged into candidate components using signatures alone, so each text is
    shuffled once for verification instead of once per band or candidate pair.
    """
    width = settings.band_registers
    min_share = lit(1 / settings.block_rows)
    band_keys = ", ".join(
        f"xxhash64({n}, substring(signature, {n * width + 1}, {width}))"
        for n in range(settings.bands)
    )
    buckets_df = distinct_df.filter("length(signature) > 0").select(
        expr(f"explode(array({band_keys}))").alias("group"),
        "node",
        min_share.alias("share"),
    )
    links_df = link_within_groups(
        buckets_df,
        distinct_df.select("node", "signature"),
        settings.estimate_test,
        materialize_fn,
    )

    candidates_df = materialize_fn(
        links_df.union(links_df.select("parent", "parent").distinct())
        .join(distinct_df, "node")
        .join(texts_df, "node")
        .filter(_content_hash(col("text")) == col("digest"))
        .dropDuplicates(["node"])
        .withColumn("bytes", octet_length("text"))
    )
    block_share = greatest(
        min_share, least(col("bytes") / settings.block_bytes, lit(0.25))
    )
    members_df = candidates_df.select(
        col("parent").alias("group"), "node", block_share.alias("share")
    )
    return link_within_groups(
        members_df,
        candidates_df.select("node", "signature", "text"),
        settings.exact_test,
        materialize_fn,
    )


def find_near_duplicate_classes(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `class_id` (the lowest id in its component) and `kept` (id equals `class_id`).

    Exact duplicates share a class and are compared once. Null text is treated as empty, a text shorter
    than the shingle size forms a single shingle, and a text without words matches only exact duplicates.
    Rows that share an id are one document; if their texts differ, the one with the highest SHA-256 is used.
    Rows with a null id are dropped. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    texts_df = docs.select(
        docs[id_col].cast("long").alias("node"),
        docs[text_col].cast("string").alias("text"),
    )
    texts_df = texts_df.filter("node IS NOT NULL")
    signature = make_text_udf(settings.signatures, "binary")("text")
    with working_tables(docs.sparkSession) as materialize_fn:
        signatures_df = materialize_fn(
            texts_df.select(
                "node",
                _content_hash(col("text")).alias("digest"),
                signature.alias("signature"),
            )
            .groupBy("node")
            .agg(
                F.max("digest").alias("digest"),
                max_by("signature", "digest").alias("signature"),
            )
        )
        distinct_df = materialize_fn(
            signatures_df.groupBy("digest").agg(
                F.min("node").alias("node"), first("signature").alias("signature")
            )
        )
        components_df = _find_verified_components(
            distinct_df, texts_df, settings, materialize_fn
        )
        return materialize(
            signatures_df.selectExpr("node AS id", "digest")
            .join(distinct_df.select("digest", "node"), "digest")
            .join(components_df, "node", "left")
            .selectExpr(
                "id", "coalesce(parent, node) AS class_id", "id = class_id AS kept"
            )
            .withColumnRenamed("id", id_col)
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per class from `find_near_duplicate_classes`. Rows with a null id pass through."""
    kept_ids_df = (
        find_near_duplicate_classes(docs, settings, id_col, text_col)
        .filter("kept")
        .select(col(id_col).alias("id"))
    )
    keyed_df = docs.select(
        docs[id_col].cast("long").alias("id"), struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("id").orderBy(
        _content_hash(col("row")[text_col]).desc()
    )
    return (
        keyed_df.join(kept_ids_df, "id", "left_semi")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
        .union(docs.filter(docs[id_col].isNull()))
    )
