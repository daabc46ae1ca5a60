from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import graph
from gridloom.llm.arrays import union_components
from gridloom.llm.batches import iter_complete_groups
from gridloom.llm.words import split_words
from gridloom.runtime import working_tables
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component, using a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


@settings(deadline=None)
@given(st.lists(st.text("abÉß1 ,\n😀́", max_size=20), max_size=5))
def test_split_words_matches_runs_of_letters_marks_and_digits(texts):
    words = split_words(texts)
    expected = [list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts]
    assert np.diff(words.offsets).tolist() == [len(matches) for matches in expected]
    assert list(zip(words.starts, words.ends)) == [
        match.span() for matches in expected for match in matches
    ]
    assert len(set(words.form_hashes())) == len(
        {match[0].lower() for matches in expected for match in matches}
    )


def test_shingles_are_case_insensitive_and_independent_of_adjacent_texts():
    standalone_hashes = split_words(["one two three four"]).shingles(3)[0]
    hashes, offsets = split_words(
        ["x", "", "One, TWO three\nfour!", "世界和平"]
    ).shingles(3)
    assert offsets.tolist() == [0, 1, 1, 3, 5]
    assert hashes[1:3].tolist() == standalone_hashes.tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 5))
def test_groups_are_not_split_at_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    group_keys = [
        rows["key"][start].as_py()
        for rows, offsets in iter_complete_groups(batches, ["key"])
        for start in offsets[:-1]
    ]
    assert group_keys == sorted(set(keys))


def test_finds_connected_components_spanning_partitions(spark):
    path = np.random.default_rng(0).permutation(120).tolist()
    edges = [
        *zip(path, path[1:]),
        *((node, 500) for node in range(200, 300)),
        (-5, 7000),
        (9000, 9000),
    ]
    with working_tables(spark) as materialize:
        components_df = graph.connected_components(
            table(spark, edges, graph.LINK_SCHEMA).repartition(4), materialize, 60
        )
        expected = find_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        assert collect_sorted_rows(components_df) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def test_tiled_groups_match_all_pairs_components(spark):
    values = np.concatenate(
        [np.zeros(150, int), np.random.default_rng(0).integers(0, 400, 150)]
    )
    members = [(node % 3 == 0 and node > 200, node, 1 / 16) for node in range(300)]

    def make_link_predicate(tile):
        tile_values = tile["value"].to_numpy()
        return lambda left, right: np.abs(tile_values[left] - tile_values[right]) <= 2

    with working_tables(spark) as materialize:
        components_df = graph.link_within_groups(
            table(
                spark,
                [(int(group), *rest) for group, *rest in members],
                "group long, node long, share double",
            ),
            table(spark, enumerate(values.tolist()), "node long, value long"),
            make_link_predicate,
            materialize,
        )
        groups = np.array([group for group, *_ in members])
        labels = union_components(
            np.arange(300),
            *np.nonzero(
                (np.abs(values - values[:, None]) <= 2) & (groups == groups[:, None])
            ),
        )
        assert collect_sorted_rows(components_df) == [
            pair for pair in enumerate(labels.tolist()) if pair[0] != pair[1]
        ]


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def are_linked(left, _right):
        n_comparisons.add(len(left))
        return np.ones(len(left), bool)

    nodes_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "1 / 256 AS share"
    )
    with working_tables(spark) as materialize:
        assert (
            graph.link_within_groups(
                nodes_df, nodes_df.select("node"), lambda _: are_linked, materialize
            ).count()
            == 4999
        )
    assert n_comparisons.value < 2 * 5000
