"""Approximate nearest-neighbour search for similar days within each operator, avoiding an all-pairs comparison.

Each *tree* sorts an operator's shapes by the signs of random projections and splits the sorted order
into cells of bounded size (an LSH forest: Bawa, Condie and Ganesan, 2005). Exact distances are computed
only within cells, so the cost per tree is linear in the number of days. Trees are added until recall,
measured against an exact search on a bounded sample of days, reaches the target.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from gridloom.functions import named_columns
from gridloom.operators.ordering import with_range_blocks, with_running_totals
from gridloom.runtime import materialize, run_concurrently
from gridloom.schema import DAY_KEY

_CELL_KEY = ["operator_id", "tree", "cell"]
_MATCH_SCHEMA = (
    "shape_id string, match_source_id bigint, match_date date, distance double"
)
_QUERY_BATCH_SIZE = 512
_CODE_BITS = 48
_RECALL_SAMPLE_SIZE = 400


def _to_matrix(shapes: pa.ChunkedArray) -> np.ndarray:
    return shapes.combine_chunks().flatten().to_numpy().reshape(len(shapes), -1)


def _nearest(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the `k` nearest candidates for each query shape within a single cell."""
    k = min(k, len(candidates))
    indices = np.zeros((len(queries), k), int)
    distances = np.zeros((len(queries), k))
    if indices.size:
        query_matrix = _to_matrix(queries["shape"])
        candidate_matrix = _to_matrix(candidates["shape"])
        centroid = candidate_matrix.mean(axis=0)
        centred = candidate_matrix - centroid
        squared_norms = (centred**2).sum(axis=1)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            indices[batch] = np.argpartition(
                squared_norms - 2 * (query_matrix[batch] - centroid) @ centred.T, k - 1
            )[:, :k]
            distances[batch] = np.linalg.norm(
                candidate_matrix[indices[batch]] - query_matrix[batch, None], axis=2
            )
    return pa.table(
        {
            "shape_id": queries["shape_id"].take(np.repeat(np.arange(len(queries)), k)),
            "match_source_id": candidates["source_id"].take(indices.ravel()),
            "match_date": candidates["report_date"].take(indices.ravel()),
            "distance": distances.ravel(),
        }
    )


def _search_neighbours(
    queries: DataFrame, candidates: DataFrame, keys: list[str], k: int
) -> DataFrame:
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references in the cogroup.
    query_df = queries.selectExpr(
        *(f"{name} AS {name}" for name in [*keys, "shape_id", "shape"])
    )
    candidate_df = candidates.selectExpr(
        *(f"{name} AS {name}" for name in [*keys, *DAY_KEY, "shape"])
    )
    return (
        query_df.groupBy(*keys)
        .cogroup(candidate_df.groupBy(*keys))
        .applyInArrow(partial(_nearest, k), _MATCH_SCHEMA)
    )


def _compute_sign_codes(
    centroid: np.ndarray, shapes: pa.Array, trees: pa.Array
) -> pa.Array:
    centred = shapes.flatten().to_numpy().reshape(-1, len(centroid)) - centroid
    trees = trees.to_numpy()
    codes = np.zeros(len(trees), np.int64)
    for tree in np.unique(trees):
        hyperplanes = np.random.default_rng(tree).normal(
            size=(len(centroid), _CODE_BITS)
        )
        codes[trees == tree] = (centred[trees == tree] @ hyperplanes > 0) @ (
            1 << np.arange(_CODE_BITS)
        )
    return pa.array(codes)


def _assign_cells(
    candidates: DataFrame, centroid: np.ndarray, first_tree: int
) -> DataFrame:
    """Return one row per shape and tree, with `cell` set to one of the operator's `n_cells` equal-sized cells."""

    def compute_codes(shapes: pa.Array, trees: pa.Array) -> pa.Array:
        return _compute_sign_codes(centroid, shapes, trees)

    exploded_df = candidates.selectExpr(
        "*", f"explode(sequence({first_tree}, {first_tree} + n_trees - 1)) AS tree"
    )
    hashed_df = exploded_df.withColumn(
        "code", arrow_udf(compute_codes, "long")("shape", "tree")
    )
    sort_cols = ["code", *DAY_KEY]
    blocked_df = with_range_blocks(hashed_df, "operator_id", "tree", *sort_cols)
    ranked_df = with_running_totals(
        blocked_df,
        ["operator_id", "tree"],
        "range_block",
        ", ".join(sort_cols),
        days="1",
    )
    return ranked_df.selectExpr(
        *exploded_df.columns, "days_before * n_cells DIV days_total AS cell"
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches and keep the `k` nearest days for each shape."""
    rank_expr = "dense_rank() OVER (PARTITION BY shape_id ORDER BY distance, match_source_id, match_date)"
    return (
        matches.selectExpr("*", f"{rank_expr} AS rank_no")
        .filter(f"rank_no <= {k}")
        .drop("rank_no")
        .distinct()
    )


def _sample_exact_knn_radii(cells: DataFrame, k: int) -> DataFrame:
    """Return the exact k-th nearest-neighbour distance, across all cells, for a bounded sample of shapes.

    Only operators with multiple cells are sampled, since a single-cell search cannot miss a match.
    """
    sample_df = (
        cells.filter("twin_no = 1 AND n_cells > 1")
        .orderBy("shape_id")
        .limit(_RECALL_SAMPLE_SIZE)
    )
    replicated_df = sample_df.withColumn(
        "cell", expr("explode(sequence(0, n_cells - 1))")
    )
    nearest_df = _top_k_matches(
        _search_neighbours(replicated_df, cells.filter("n_cells > 1"), _CELL_KEY, k), k
    )
    return nearest_df.groupBy("shape_id").agg(*named_columns(radius="max(distance)"))


def _search_forest(
    candidates: DataFrame, k: int, recall: float, trees_per_pass: int
) -> DataFrame:
    """Return each shape's approximate `k` nearest days from the LSH forest. The first match is the shape itself."""
    means = (
        candidates.selectExpr("posexplode(shape)").groupBy("pos").avg("col").collect()
    )
    centroid = np.array([mean for _, mean in sorted(means)])
    best_df = None
    for first_tree in count(0, trees_per_pass):
        cells = _assign_cells(candidates, centroid, first_tree)
        new_matches_df = _search_neighbours(
            cells.filter("twin_no = 1"), cells, _CELL_KEY, k
        )
        top_k_df = _top_k_matches(
            new_matches_df if best_df is None else new_matches_df.union(best_df), k
        )
        exact_df = _sample_exact_knn_radii(cells.filter(f"tree = {first_tree}"), k)
        best_df, radii_df = run_concurrently(
            cells.sparkSession,
            partial(materialize, top_k_df),
            partial(materialize, exact_df),
        )
        miss_rate = (
            best_df.join(broadcast(radii_df), "shape_id")
            .selectExpr("avg(int(distance > radius))")
            .first()[0]
        )
        if (miss_rate or 0) * k / (k - 1) <= 1 - recall:
            return best_df


def find_similar_days(
    shapes: DataFrame,
    k: int = 5,
    cell_size: int = 4096,
    recall: float = 0.95,
    trees_per_pass: int = 8,
) -> DataFrame:
    """For each day with a shape, find the `k` most similar other days of the same operator, with exact distances.

    The search is approximate: a fraction of about `recall` or more of the matches are among the true `k` nearest
    neighbours. Operators with few cells need few trees, so each pass uses at most `n_cells ** 2` trees per operator.
    """
    if cell_size < 2 * (k + 1):
        raise ValueError("Half a cell must hold more than k shapes")
    # Duplicate shapes are queried only once. Fetch one extra neighbour to allow for the self-match.
    n_neighbours = k + 1
    days_df = shapes.selectExpr(
        "*", "md5(concat(operator_id, string(shape))) AS shape_id"
    )
    duplicate_rank_expr = (
        "row_number() OVER (PARTITION BY shape_id ORDER BY source_id, report_date)"
    )
    capped_df = days_df.selectExpr("*", f"{duplicate_rank_expr} AS twin_no").filter(
        f"twin_no <= {n_neighbours}"
    )
    forest_params_df = capped_df.groupBy("operator_id").agg(
        *named_columns(
            n_cells=f"ceil(count(*) / {cell_size})",
            n_trees=f"least(n_cells * n_cells, {trees_per_pass})",
        )
    )
    candidates = materialize(capped_df.join(forest_params_df, "operator_id"))
    matches = _search_forest(candidates, n_neighbours, recall, trees_per_pass)

    rank_expr = "row_number() OVER (PARTITION BY source_id, report_date ORDER BY distance, match_source_id, match_date)"
    return (
        days_df.join(matches, "shape_id")
        .filter("source_id != match_source_id OR report_date != match_date")
        .selectExpr(
            *DAY_KEY,
            f"{rank_expr} AS rank_no",
            "operator_id",
            "match_source_id",
            "match_date",
            "distance",
        )
        .filter(f"rank_no <= {k}")
    )
