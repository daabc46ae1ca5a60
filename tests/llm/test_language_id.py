from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from gridloom.llm import language_id
from gridloom.llm.crf import forward_backward
from gridloom.llm.queries import document_languages, read_corpus_table
from gridloom.runtime import run_concurrently
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    generate_unknown_script_text,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(80, n, language), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        rows[0],
        (100, None, "aa"),
        (101, "", "zz"),
        (102, generate_text(9), None),
        (None, generate_text(9), "zz"),
    ]
    return language_id.train_language_model(
        with_conflicting_columns(table(spark, rows, SCHEMA), "id label place")
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.cumsum([0, 1, 7, 2, 6, 1, 1, 5, 7, 4])
    scores, transitions, initial = (
        3 * rng.normal(size=shape) for shape in ((3, bounds[-1]), (3, 3), 3)
    )
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, stop in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        positions = np.arange(start, stop)
        path_scores = (
            initial[paths[:, 0]]
            + scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        path_probs = (np.exp(path_scores) / np.exp(path_scores).sum())[:, None]
        np.add.at(marginals, (paths, positions), path_probs)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs)
    actual = forward_backward(
        scores, np.isin(np.arange(bounds[-1]), bounds), transitions, initial
    )
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_trained_model_favours_self_transitions(model):
    assert model.languages == [*SYLLABLES]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_code_switched_text_into_language_spans(spark, model):
    segments = [
        (language, generate_text(12, "unseen", language))
        for language in ("bb", "aa", "cc", "aa")
    ]
    text = "! ".join(segment for _, segment in segments)
    labelled_df = language_id.label_language_spans(
        table(spark, [(1, text), (2, None), (3, "42")]), model
    )
    spans, *other_spans = (
        row.lang_spans for row in labelled_df.orderBy("doc_id").collect()
    )
    assert [(span.lang, text[span.start : span.end]) for span in spans] == segments
    assert other_spans == [[], []]


def test_handles_edge_case_rows_and_long_texts(spark, model):
    mostly_bb_text = (
        f"{generate_text(50_000, 1, 'aa')} {generate_text(150_000, 1, 'bb')}"
    )
    mixed_text = " ".join(generate_text(30, 2, language) for language in SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (4, mostly_bb_text),
        (5, mixed_text),
        *[(None, generate_text(5, 3, "cc"))] * 2,
    ]
    docs = with_conflicting_columns(table(spark, rows), "lang_pred score lang")
    predictions_df = language_id.identify_language(docs, model).filter(
        "doc_id IS DISTINCT FROM 5"
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "round(score, 2)"
    ) == [
        *[(None, "cc", 1)] * 2,
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "bb", 0.75),
    ]
    filtered_df = language_id.filter_by_language(docs, model)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (n, "clash") for n in (None, None, 4, 5)
    ]
    assert collect_sorted_rows(
        language_id.filter_by_language(docs, model, ["aa", "bb"]), "doc_id"
    ) == [(4,), (5,)]
    assert collect_sorted_rows(
        language_id.filter_by_language(docs, model, ["bb"]), "doc_id"
    ) == [(4,)]
    assert language_id.filter_by_language(docs, model, []).isEmpty()


def test_filters_out_text_mostly_in_unknown_language(spark, model):
    texts = [
        generate_unknown_script_text(80),
        f"{generate_text(20)} {generate_unknown_script_text(60)}",
        "xqzj wvvy qqxd jjzw " * 20,
        f"{generate_text(60)} {generate_unknown_script_text(20)}",
    ]
    assert collect_sorted_rows(
        language_id.filter_by_language(table(spark, enumerate(texts)), model), "doc_id"
    ) == [(3,)]


def test_untrained_model_predicts_undetermined(spark):
    empty_df = table(spark, [], SCHEMA)
    untrained_model = language_id.train_language_model(empty_df)
    assert language_id.identify_language(empty_df, untrained_model).isEmpty()
    assert collect_sorted_rows(
        language_id.identify_language(table(spark, [(1, "ka")]), untrained_model)
    ) == [(1, "ka", "und", 0)]
    assert collect_sorted_rows(
        language_id.filter_by_language(
            table(spark, [(1, "ka"), (2, "42")]), untrained_model
        )
    ) == [(1, "ka")]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_corpus_table(spark, medium_dir, "documents")
    masked_lang_expr = "IF(crc32(binary(string(doc_id))) % 4 = 2, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_lang_expr).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df, masked_predictions_df = run_concurrently(
        spark,
        lambda: document_languages(spark, medium_dir),
        lambda: document_languages(spark, str(tmp_path)),
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        masked_predictions_df
    )
    assert (
        predictions_df.filter("held_out")
        .join(docs, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )
