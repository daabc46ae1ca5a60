from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gridloom.llm.arrays import splitmix64
from gridloom.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_classes,
    probability_jaccard,
    probminhash,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_words_and_graph import find_connected_components


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[item], y[item]) for item in x.keys() | y.keys())
    return sum(
        n
        / sum(
            m * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), m in weight_pair_counts.items()
        )
        for (x_i, y_i), n in weight_pair_counts.items()
        if x_i and y_i
    )


def shingles(text: str) -> Counter:
    words = text.split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(n) for shingle, n in counts.items()})


@pytest.mark.parametrize("n_elements", [2, 30, 3000])
def test_signatures_estimate_probability_jaccard_of_weighted_sets(n_elements):
    rng = np.random.default_rng(n_elements)
    signature_size = 8192
    elements = np.sort(splitmix64(np.arange(1, n_elements + 2, dtype=np.uint64)))
    set_a, set_b = (
        (subset, rng.integers(1, 9, n_elements) ** 2.0)
        for subset in (elements[1:], elements[:-1])
    )
    expected = reference_probability_jaccard(
        *(Counter(dict(zip(*weighted_set))) for weighted_set in (set_a, set_b))
    )
    assert probability_jaccard(set_a, set_b) == pytest.approx(expected)

    signature_a, signature_b = probminhash(
        *map(np.concatenate, zip(set_a, set_b)),
        n_elements * np.arange(3),
        signature_size,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        expected, abs=4 * 0.5 / signature_size**0.5
    )
    assert (
        signature_a == probminhash(*set_a, np.array([0, n_elements]), signature_size)[0]
    ).all()


def test_duplicate_classes_match_brute_force_when_groups_span_many_blocks(spark):
    texts = [apply_random_edits(generate_text(200), n % 7, n) for n in range(90)]
    texts += [
        apply_random_edits(generate_text(120, n // 3 + 1), n % 3, n) for n in range(45)
    ]
    texts += [
        f"{generate_text(60, 'passage')} {generate_text(20, n + 100)}"
        for n in range(30)
    ]
    texts += [
        f"{generate_text(40, 'refrain')} " * 50 + generate_text(20, n + 200)
        for n in range(2)
    ]
    for step in range(8):
        texts.append(
            apply_random_edits(texts[-1], 2, step)
            if step
            else generate_text(150, "chain")
        )
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if reference_probability_jaccard(*(shingle_sets[n] for n in pair)) >= 0.8
    ]
    expected = find_connected_components(range(len(texts)), edges)

    classes_df = find_near_duplicate_classes(
        table(spark, enumerate(texts)).repartition(3), MinHashSettings(block_rows=16)
    )
    assert collect_sorted_rows(classes_df) == [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    ]
    assert 50 < len(set(expected.values())) < 120


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    docs = table(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))],
    )
    assert collect_sorted_rows(
        find_near_duplicate_classes(docs), "doc_id", "class_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_dedup_keeps_one_full_row_per_class_with_edge_case_rows(spark):
    long_text = generate_text(200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hi there"),
        (5, " hi\tTHERE"),
        (6, "six"),
        (6, "six"),
        (None, "six"),
    ]
    rows += [
        (7, long_text),
        (8, apply_random_edits(long_text, 500, 0)),
        (9, long_text[: len(long_text) // 2]),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "id row node place digest kept class_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "row") == [
        (doc_id, "clash") for doc_id in (None, 1, 3, 4, 6, 7, 9)
    ]


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(table(spark, [])).isEmpty()
