from __future__ import annotations

import pytest

from gridloom.llm import quality
from gridloom.llm.queries import document_quality, read_corpus_table
from gridloom.runtime import run_concurrently
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(n_words: int, seed: int) -> str:
    """Generate synthetic low-quality text for tests."""
    words = generate_text(n_words, seed).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "".join(f"{word} " * 20 for word in words[::20]),
    ]
    return variants[seed % len(variants)]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_text(150, n) if n % 4 else make_low_quality_text(150, n))
        for n in range(200)
    ] + [(200, None), (201, "")]
    labels = [(n, int(n % 4 > 0)) for n in range(210)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
    ]
    return quality.train_quality_model(
        with_conflicting_columns(table(spark, docs), "id label quality"),
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "id text"),
    )


def test_model_classifies_unseen_texts(model):
    assert (
        model.probabilities([generate_text(100, n) for n in range(500, 530)]).min()
        > 0.9
    )
    assert (
        model.probabilities(
            [make_low_quality_text(200, n) for n in range(500, 530)]
        ).max()
        < 0.1
    )


def test_scoring_handles_edge_case_rows_and_very_long_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(300_000)),
        (4, f"{generate_text(5000)} {make_low_quality_text(300_000, 0)}"),
        *[(None, generate_text(99))] * 2,
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score predicted")
    scored = collect_sorted_rows(
        quality.score_quality(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored if row[0] not in (1, 2)] == [
        (None, 1),
        (None, 1),
        (3, 1),
        (4, 0),
    ]
    assert (
        scored[0] == scored[1]
        and scored[2][1:] == scored[3][1:]
        and all(0 <= row[2] <= 1 for row in scored)
    )
    assert collect_sorted_rows(
        quality.filter_by_quality(docs_df, model), "doc_id", "score"
    ) == [(n, "clash") for n in (None, None, 3)]


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0)], 0, 0.1)]
)
def test_model_with_fewer_than_two_classes_predicts_class_prior(
    spark, labels, low, high
):
    model = quality.train_quality_model(
        table(spark, [(1, generate_text(50))]), table(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high
        for score in model.probabilities(
            [generate_text(50, 1), make_low_quality_text(50, 0), ""]
        )
    )
    assert quality.score_quality(table(spark, []), model).isEmpty()


def test_held_out_documents_are_scored_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    flipped_label_expr = (
        "IF(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_df, flipped_df = run_concurrently(
        spark,
        lambda: document_quality(spark, medium_dir),
        lambda: document_quality(spark, str(tmp_path)),
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(flipped_df)
    held_out_df = baseline_df.filter("held_out").join(labels_df, "doc_id")
    accuracy, mean_squared_error = held_out_df.selectExpr(
        "avg(int(quality = predicted))", "avg(pow(quality - score, 2))"
    ).first()
    assert accuracy >= 0.96 and mean_squared_error <= 0.03
