"""Find near-duplicate vectors with multiprobe cross-polytope LSH (Andoni et al., 2015) and exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, mode, size

from gridloom.functions import named_columns
from gridloom.llm.arrays import union_components, splitmix64
from gridloom.llm.batches import iter_complete_groups
from gridloom.llm.graph import (
    MaterializeFn,
    connected_components,
    build_cross_component_tiles,
)
from gridloom.runtime import materialize, working_tables

# Pad shorter vectors to this length. Below it, there are too few Hadamard rotations to approximate random ones.
_MIN_WIDTH = 64
# Extra bucket key bits beyond those needed to index the vectors, so that random collisions are rare.
_SPARE_BITS = 4
_ROTATION_BATCH_CELLS = 1 << 18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    current, scratch, stride = values.copy(), np.empty(values.shape, values.dtype), 1
    while stride < len(values):
        source, target = (
            array.reshape(len(values) // (2 * stride), 2, -1)
            for array in (current, scratch)
        )
        np.add(source[:, 0], source[:, 1], out=target[:, 0])
        np.subtract(source[:, 0], source[:, 1], out=target[:, 1])
        current, scratch, stride = scratch, current, 2 * stride
    return current


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables keyed by the nearest cross-polytope vertices after independent pseudo-random rotations."""

    key_bits: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, n_vectors: int, dimension: int, cosine: float, recall: float, probes: int
    ) -> CrossPolytopeHash:
        """Choose the key size from `n_vectors`, and enough tables to reach `recall` at similarity `cosine`."""
        trial_hasher = cls(
            n_vectors.bit_length() + _SPARE_BITS, tables=8, probes=probes
        )
        base, orthogonal = np.random.default_rng(0).normal(
            size=(2, 1000, max(dimension, 2))
        )
        base = _l2_normalize(base)
        orthogonal = _l2_normalize(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        a = trial_hasher.buckets(base)
        b = trial_hasher.buckets(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        collides = ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=2)
        collision_prob = (collides.sum() + 0.5) / (collides.size + 1)
        return replace(
            trial_hasher,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys by vector, table and probe. Probe 0 is the home bucket; the rest are next likeliest."""
        width = max(_MIN_WIDTH, 1 << (unit_vectors.shape[1] - 1).bit_length())
        bits_per_hash = width.bit_length()
        axis_counts = [
            1 << (min(bits_per_hash, self.key_bits - used_bits) - 1)
            for used_bits in range(0, self.key_bits, bits_per_hash)
        ]
        random_bits = splitmix64(
            np.arange(len(axis_counts) * 3 * width * self.tables, dtype=np.uint64)
            + np.uint64(self.seed << 40)
        )
        signs = (1 - 2 * (random_bits >> np.uint64(63)).astype(np.float32)).reshape(
            len(axis_counts), 3, width, 1, self.tables
        )
        batch_size = max(1, _ROTATION_BATCH_CELLS // (width * self.tables))
        return np.concatenate(
            [
                self._probe(
                    unit_vectors[start : start + batch_size], signs, axis_counts
                )
                for start in range(0, len(unit_vectors), batch_size)
            ]
        )

    def _probe(
        self, unit_vectors: np.ndarray, signs: np.ndarray, axis_counts: list[int]
    ) -> np.ndarray:
        padded = np.zeros((signs.shape[2], len(unit_vectors), 1), np.float32)
        padded[: unit_vectors.shape[1], :, 0] = unit_vectors.T
        keys = splitmix64(
            np.tile(np.arange(self.tables, dtype=np.uint64), len(unit_vectors))
            + np.uint64(unit_vectors.shape[1] << 32)
        )
        keys, costs = keys[:, None], np.zeros((len(keys), 1), np.float32)
        for flips, n_axes in zip(signs, axis_counts, strict=True):
            rotated = hadamard_transform(
                flips[2]
                * hadamard_transform(flips[1] * hadamard_transform(flips[0] * padded))
            )
            vertices, gaps = self._nearest_vertices(
                rotated[:n_axes].reshape(n_axes, -1).T
            )
            keys = splitmix64(keys[:, :, None] + vertices[:, None, :]).reshape(
                len(keys), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(len(keys), -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return keys.view(np.int64).reshape(len(unit_vectors), self.tables, -1)

    def _nearest_vertices(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest vertices (signed axes) and their gaps to its largest absolute coordinate."""
        magnitudes = np.abs(points, order="C")
        rows = np.arange(len(points))
        vertices, top_magnitudes = [], []
        for _ in range(min(self.probes, points.shape[1])):
            axis = magnitudes.argmax(axis=1)
            vertices.append(2 * axis + (points[rows, axis] < 0))
            top_magnitudes.append(magnitudes[rows, axis])
            magnitudes[rows, axis] = -1
        return np.stack(vertices, axis=1).astype(np.uint64), top_magnitudes[0][
            :, None
        ] - np.stack(top_magnitudes, axis=1)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct dimension."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _l2_normalize(
            vectors.take(rows).flatten().to_numpy().reshape(-1, length)
        )


def _assign_probe_buckets(vectors: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Return one narrow row per vector, table and probe, with the bucket key in `group`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 1024)
            for batch in batches
            for start in range(0, len(batch), 1024)
        ):
            for rows, unit_vectors in _group_by_dimension(chunk["vector"]):
                buckets = hasher.buckets(unit_vectors)
                nodes = np.repeat(chunk["node"].to_numpy()[rows], buckets[0].size)
                is_home = np.arange(buckets.size) % buckets.shape[2] == 0
                yield pa.record_batch(
                    {"group": buckets.ravel(), "node": nodes, "is_home": is_home}
                )

    return vectors.select("node", "vector").mapInArrow(
        hash_batches, "group long, node long, is_home boolean"
    )


def _filter_candidate_buckets(
    assignments: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Keep buckets with multiple probes and at least one home probe, adding each bucket's size and minimum node."""
    buckets = materialize_fn(
        assignments.groupBy("group")
        .agg(
            *named_columns(
                n_visits="count(*)", anchor="min(node)", is_inhabited="bool_or(is_home)"
            )
        )
        .filter("n_visits > 1 AND is_inhabited")
    )
    return materialize_fn(assignments.join(buckets.drop("is_inhabited"), "group"))


def _link_cliques(
    candidates: DataFrame,
    distinct_vectors: DataFrame,
    threshold: float,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return links (node, parent, n_links) for cliques of near-duplicates, using one comparison per vector.

    Each vector is compared with the anchor of its largest bucket. By the triangle inequality, all
    vectors within half the threshold angle of the same anchor are linked to each other.
    """

    def is_near_anchor(vectors: pa.Array, anchors: pa.Array) -> pa.Array:
        cosines = np.zeros(len(vectors))
        for (rows, unit_vectors), (_, unit_anchors) in zip(
            _group_by_dimension(vectors), _group_by_dimension(anchors), strict=True
        ):
            cosines[rows] = (unit_vectors * unit_anchors).sum(axis=1)
        return pa.array(cosines > math.sqrt((1 + threshold) / 2) + 1e-9)

    node_anchors = candidates.groupBy("node").agg(
        *named_columns(anchor="min_by(anchor, (-n_visits, anchor))")
    )
    members = materialize_fn(
        distinct_vectors.join(node_anchors, "node")
        .join(
            distinct_vectors.selectExpr(
                "node AS anchor", "dimension", "vector AS centre"
            ),
            ["anchor", "dimension"],
        )
        .filter(arrow_udf(is_near_anchor, "boolean")("vector", "centre"))
        .select("node", "anchor", "copies")
    )
    totals = materialize_fn(
        members.groupBy("anchor").agg(
            *named_columns(parent="min(node)", total="sum(copies)")
        )
    )
    return materialize_fn(
        members.join(totals, "anchor").selectExpr(
            "node", "parent", "total - copies AS n_links"
        )
    )


def _is_first_shared_bucket(
    bucket: np.ndarray, keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first collision is in `bucket`, so that each link is counted once."""
    is_first = np.zeros(len(low), bool)
    pending = np.arange(len(low))
    for table in range(keys.shape[1]):
        a = keys[low[pending], table]
        b = keys[high[pending], table]
        in_low_home = (b == a[:, :1]).any(axis=1)
        in_high_home = (a == b[:, :1]).any(axis=1)
        collides = in_low_home | in_high_home
        is_first[pending[collides]] = (
            np.where(in_low_home, a[:, 0], b[:, 0])[collides]
            == bucket[pending[collides]]
        )
        pending = pending[~collides]
    return is_first


def _iter_similar_pairs(
    tiles: pa.Table, unit_vectors: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of similar row pairs that share a tile but not a clique and include a home probe."""
    sides, is_home, cliques = (
        tiles[name].to_numpy() for name in ("side", "is_home", "component")
    )
    starts = np.flatnonzero(tiles["starts_tile"].to_numpy()).tolist()
    buffer, n_buffered = [], 0
    for start, stop in pairwise([*starts, len(tiles)]):
        middle = start + np.searchsorted(sides[start:stop], 0)
        left = slice(start, middle if sides[start] else stop)
        right = slice(middle, stop)
        pairs = np.argwhere(unit_vectors[left] @ unit_vectors[right].T >= threshold) + (
            start,
            middle,
        )
        buffer.append(pairs)
        n_buffered += len(pairs)
        if n_buffered >= 1 << 17 or stop == len(tiles):
            pairs = np.concatenate(buffer)
            yield pairs[
                (pairs[:, 0] < pairs[:, 1])
                & is_home[pairs].any(axis=1)
                & np.not_equal(*cliques[pairs].T)
            ]
            buffer, n_buffered = [], 0


def _verify_candidate_pairs(
    tiles: pa.Table,
    unit_vectors: np.ndarray,
    hasher: CrossPolytopeHash,
    threshold: float,
) -> pa.RecordBatch:
    """Count each node's links attributed to these tiles, and reduce those links to a spanning forest."""
    nodes, first_rows, node_indices = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = tiles["copies"].to_numpy()[first_rows]
    buckets = tiles["group"].to_numpy()
    labels = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for pairs in filter(len, _iter_similar_pairs(tiles, unit_vectors, threshold)):
        linked_nodes, endpoints = np.unique(
            np.sort(node_indices[pairs], axis=1), return_inverse=True
        )
        is_first_collision = _is_first_shared_bucket(
            buckets[pairs[:, 0]],
            hasher.buckets(unit_vectors[first_rows[linked_nodes]]),
            *endpoints.T,
        )
        low, high = linked_nodes[endpoints[is_first_collision]].T
        np.add.at(n_links, low, copies[high])
        np.add.at(n_links, high, copies[low])
        labels = union_components(labels, low, high)
    has_links = n_links > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "parent": nodes[labels[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _find_similarity_links(
    distinct_vectors: DataFrame,
    hasher: CrossPolytopeHash,
    threshold: float,
    block_rows: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return spanning links with partial link counts (node, parent, n_links). Candidate pairs are never shuffled."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in iter_complete_groups(
            batches, ("group", "tile", "dimension")
        ):
            table = table.append_column(
                "starts_tile", [np.isin(np.arange(len(table)), offsets)]
            )
            for rows, unit_vectors in _group_by_dimension(
                table["vector"].combine_chunks()
            ):
                yield _verify_candidate_pairs(
                    table.take(rows), unit_vectors, hasher, threshold
                )

    candidates = _filter_candidate_buckets(
        materialize_fn(_assign_probe_buckets(distinct_vectors, hasher)), materialize_fn
    )
    clique_links = _link_cliques(
        candidates, distinct_vectors, threshold, materialize_fn
    )
    members = candidates.join(clique_links, "node", "left").selectExpr(
        "group",
        "node",
        "is_home",
        f"1 / {block_rows} AS share",
        "coalesce(parent, node) AS component",
    )
    verified_links = materialize_fn(
        build_cross_component_tiles(materialize_fn(members), materialize_fn)
        .join(distinct_vectors, "node")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "dimension", "side", "node")
        .mapInArrow(verify_tiles, "node long, parent long, n_links long")
    )
    return clique_links.union(verified_links)


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 3,
    block_rows: int = 512,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs whose double-precision cosine similarity is at least `threshold`.

    Returns one row per vector: its id, `n_links` (number of directly linked vectors), `component_id`
    (minimum id in its connected component) and `kept` (whether it has that id). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability. Exact duplicates are hashed once, cliques of
    near-duplicates are linked without pairwise comparison, and the remaining members of large
    buckets are compared in tiles of `block_rows` by `block_rows`.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Rows are deduplicated by id, keeping the maximum valid
    vector, and rows with a null id are dropped. Other columns are ignored, and empty input returns
    an empty result.
    """
    is_float32 = embeddings.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = embeddings[vector_col].cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    with working_tables(embeddings.sparkSession) as materialize_fn:
        vectors = materialize_fn(
            embeddings.select(
                embeddings[id_col].cast("long").alias("id"), vector.alias("vector")
            )
            .filter("id IS NOT NULL")
            .groupBy("id")
            .agg(expr(f"max(IF({is_valid}, vector, NULL))").alias("vector"))
        )
        valid_vectors = vectors.filter("vector IS NOT NULL")
        distinct_vectors = materialize_fn(
            valid_vectors.groupBy("vector")
            .agg(F.min("id").alias("node"), count("*").alias("copies"))
            .withColumn("dimension", size("vector"))
        )
        n_vectors, dimension = distinct_vectors.agg(
            count("*"), mode("dimension", True)
        ).first()
        hasher = CrossPolytopeHash.for_recall(
            n_vectors, dimension or 1, threshold, recall, probes
        )
        links = _find_similarity_links(
            distinct_vectors, hasher, threshold, block_rows, materialize_fn
        )
        vector_components = materialize_fn(
            distinct_vectors.join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(connected_components(links, materialize_fn), "node", "left")
            .selectExpr(
                "vector",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
                "coalesce(parent, node) AS lowest",
            )
        )
        return materialize(
            valid_vectors.join(vector_components, "vector")
            .select("id", "n_links", "lowest")
            .union(vectors.filter("vector IS NULL").selectExpr("id", "0L", "id"))
            .selectExpr(
                "id", "n_links", "lowest AS component_id", "id = lowest AS kept"
            )
            .withColumnRenamed("id", id_col)
        )
