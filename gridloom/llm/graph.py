"""Connected components, and linking of group members without materialising all candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, expr

from gridloom.functions import named_columns
from gridloom.llm.arrays import union_components, offsets_to_row_indices
from gridloom.llm.batches import iter_complete_groups

MaterializeFn = Callable[[DataFrame], DataFrame]
"""Writes a DataFrame to shared storage and reads it back, as provided by `runtime.working_tables`."""

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes two arrays of row indices and returns a boolean mask of the linked pairs."""

LINK_SCHEMA = "node long, parent long"
# Each block receives about one anchor per this many blocks' worth of sampling: a member is an anchor with
# probability 1 / (_ANCHOR_SPACING * blocks), and anchors are replicated to every block of their group.
_ANCHOR_SPACING = 8


def _build_star_links(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    is_child = labels != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[labels[is_child]]})


def _contract_links(links: DataFrame, links_per_task: int) -> DataFrame:
    """Contract bounded chunks of links within each task into star graphs rooted at their minimum nodes."""

    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in ("node", "parent") for batch in buffer]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        return _build_star_links(
            nodes, union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_buffer(buffer)
                buffer = []
        if buffer:
            yield contract_buffer(buffer)

    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    return (
        links.select("node", "parent")
        .coalesce(n_partitions)
        .mapInArrow(contract_partition, LINK_SCHEMA)
    )


def connected_components(
    links: DataFrame, materialize_fn: MaterializeFn, links_per_task: int = 500_000
) -> DataFrame:
    """Given links (node, parent), return each non-root node with its component's minimum node as `parent`.

    Each iteration contracts links within tasks, hooks a node's other parents to its minimum parent,
    and applies pointer jumping, until only stars remain. No step groups by parent, and both sides
    of each join are materialised, so Spark can split the skewed join key of a giant component.
    """
    links = materialize_fn(links.select("node", "parent"))
    while True:
        stars = materialize_fn(_contract_links(links, links_per_task))
        min_parents = materialize_fn(
            stars.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        links = materialize_fn(
            stars.join(min_parents, "node")
            .join(min_parents.toDF("lowest", "grandparent"), "lowest", "left")
            .groupBy(
                expr("IF(parent = lowest, node, parent)").alias("node"),
                coalesce("grandparent", "lowest").alias("parent"),
            )
            .agg(
                expr("bool_or(parent != lowest OR grandparent IS NOT NULL)").alias(
                    "moved"
                )
            )
        )
        if not links.filter("moved").count():
            return links.drop("moved")


def _find_spanning_links(
    tiles: DataFrame,
    node_data: DataFrame,
    predicate_factory: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Test the pairs in each tile that aren't yet connected, and return a spanning forest of the matches."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in iter_complete_groups(batches, ("group", "tile")):
            are_linked = predicate_factory(table)
            sides = table["side"].to_numpy()
            tile_indices = offsets_to_row_indices(offsets)
            components, component_indices = np.unique(
                table["component"].to_numpy(), return_inverse=True
            )
            labels = np.arange(len(components))
            rows = np.arange(len(table))
            # Compare row i with row i + gap in all tiles at once. A tile of duplicates is fully connected at gap 1.
            for gap in count(1):
                row_labels = labels[component_indices]
                is_unresolved = np.minimum.reduceat(
                    row_labels, offsets[:-1]
                ) < np.maximum.reduceat(row_labels, offsets[:-1])
                rows = rows[
                    is_unresolved[tile_indices[rows]]
                    & (rows + gap < offsets[tile_indices[rows] + 1])
                ]
                if not len(rows):
                    break
                left = rows[
                    (row_labels[rows] != row_labels[rows + gap])
                    & (sides[rows] + sides[rows + gap] == 0)
                ]
                left = left[are_linked(left, left + gap)]
                labels = union_components(
                    labels, component_indices[left], component_indices[left + gap]
                )
            yield _build_star_links(components, labels)

    tiles_with_data = (
        tiles.join(node_data, "node")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "node")
    )
    return tiles_with_data.mapInArrow(link_tiles, LINK_SCHEMA)


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a few anchors across each group's blocks to connect its duplicates."""
    is_anchor = f"pmod(xxhash64(node, 'anchor'), {_ANCHOR_SPACING} * blocks) = 0"
    tiles = (
        f"IF({is_anchor}, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    return members.selectExpr(
        "group", f"explode({tiles}) AS tile", "node", "node AS component", "0 AS side"
    )


def build_cross_component_tiles(
    members: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Build tiles that cover each pair of group members from different components exactly once.

    A group's largest component (its core) gets separate blocks, which are never paired with each other.
    `members` has (group, node, share, component); the result adds `tile` and `side`. A tile holds either
    one block on side 0, or two blocks on sides -1 and 1, in which case only cross-side pairs should be compared.
    """
    unresolved_groups = materialize_fn(
        members.groupBy("group", "component")
        .agg(F.sum("share").alias("share"))
        .groupBy("group")
        .agg(
            *named_columns(
                core="max(struct(share, component))", total="sum(share)", n="count(*)"
            )
        )
        .filter("n > 1")
        .selectExpr(
            "group",
            "core.component AS core",
            "ceil(core.share) AS core_blocks",
            "ceil(total - core.share) AS rest_blocks",
            "n > 2 AS rest_is_mixed",
        )
    )
    in_core = "component = core"
    block = f"IF({in_core}, rest_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rest_blocks))"
    first_partner = f"IF({in_core} OR rest_is_mixed, 0, rest_blocks)"
    partners = (
        f"sequence({first_partner}, rest_blocks + IF({in_core}, 0, core_blocks) - 1)"
    )
    tile = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return (
        members.join(unresolved_groups, "group")
        .selectExpr("*", f"{block} AS block", f"explode({partners}) AS partner")
        .selectExpr(
            *members.columns, f"{tile} AS tile", "int(sign(block - partner)) AS side"
        )
    )


def link_within_groups(
    members: DataFrame,
    node_data: DataFrame,
    predicate_factory: Callable[[pa.Table], PairPredicate],
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return the connected components (node, parent) of all pairs that share a group and satisfy a predicate.

    `members` has (group, node, share), where `share` is the fraction of one task's block that the member
    occupies. `node_data` has one row per node, with the columns that `predicate_factory` reads.

    The result is equivalent to testing every pair, but already connected pairs are skipped. A large
    group is split into blocks that are linked separately; only members outside its largest component
    are then compared with the other blocks. A group of duplicates therefore takes linear time.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n"), ceil(F.sum("share")).alias("blocks")
    )
    members = materialize_fn(
        members.join(materialize_fn(group_sizes.filter("n > 1").drop("n")), "group")
    )
    components = connected_components(
        _find_spanning_links(_build_block_tiles(members), node_data, predicate_factory),
        materialize_fn,
    )
    multi_block_members = members.filter("blocks > 1").join(components, "node", "left")
    labelled_members = materialize_fn(
        multi_block_members.selectExpr(
            "group", "node", "share", "coalesce(parent, node) AS component"
        )
    )
    remaining_tiles = materialize_fn(
        build_cross_component_tiles(labelled_members, materialize_fn)
    )
    if remaining_tiles.isEmpty():
        return components
    return connected_components(
        components.union(
            _find_spanning_links(remaining_tiles, node_data, predicate_factory)
        ),
        materialize_fn,
    )
