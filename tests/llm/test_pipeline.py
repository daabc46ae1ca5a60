from __future__ import annotations

import pytest

import corpus_pipeline
from gridloom.runtime import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    generate_unknown_script_text,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_quality import LABELS_SCHEMA, make_low_quality_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = list(range(120))
FOREIGN = list(range(160, 172))
NULL, EMPTY, MIXED, COPY, NEAR_COPY, PRIVATE, LONG = range(200, 207)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output for a synthetic corpus with a test case for every stage."""
    rows = [
        (n, generate_text(150, n, language), language)
        for n, language in zip(CLEAN, [*SYLLABLES] * 40)
    ]
    rows += [(n, make_low_quality_text(150, n), "aa") for n in range(120, 150)]
    rows += [(n, generate_unknown_script_text(150, n), None) for n in FOREIGN]
    rows += [
        rows[0],
        (NULL, None, "aa"),
        (EMPTY, "", None),
        (None, generate_text(150, "no id"), None),
    ]
    rows += [
        (
            MIXED,
            " ".join(generate_text(60, "mixed", language) for language in SYLLABLES),
            None,
        )
    ]
    rows += [
        (COPY, rows[1][1], "bb"),
        (NEAR_COPY, apply_random_edits(rows[2][1], 1, 0), "cc"),
        (LONG, generate_text(50_000, "long"), "aa"),
    ]
    # The email address is synthetic.
    rows += [(PRIVATE, f"{generate_text(150, 'private')} jo.doe@mail.test", "aa")]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, int(n < 120)) for n in range(150) if n % 5] + [
        (n, 1) for n in FOREIGN
    ]
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{corpus_dir}/labels.parquet")

    docs = table(
        spark, [(*row, None, row[1] and len(row[1]) or None) for row in rows], SCHEMA
    )
    results = {
        "input": with_conflicting_columns(
            docs, "score quality lang_pred kept row pii_spans start tokens"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], corpus_dir))
    return results


@pytest.mark.parametrize(
    ("stage", "extra_ids"),
    [
        ("quality", [0, MIXED, COPY, NEAR_COPY, *FOREIGN]),
        ("language", [0, MIXED, COPY, NEAR_COPY]),
        ("near_duplicates", [MIXED]),
        ("pii", [MIXED]),
    ],
)
def test_each_stage_drops_expected_rows_and_preserves_schema(stages, stage, extra_ids):
    assert stages[stage].dtypes == stages["input"].dtypes
    expected_ids = [None, *sorted([*CLEAN, PRIVATE, LONG, *extra_ids])]
    assert collect_sorted_rows(stages[stage], "doc_id", "score", "pii_spans") == [
        (n, "clash", "clash") for n in expected_ids
    ]


def test_pii_stage_only_modifies_documents_with_pii(stages):
    [changed_row] = stages["pii"].exceptAll(stages["near_duplicates"]).collect()
    assert (
        changed_row.doc_id == PRIVATE
        and "jo.doe" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )


def test_packs_all_remaining_documents(stages):
    packed_df = stages["packing"]
    assert_contiguous_packing(packed_df, 4096)
    assert collect_sorted_rows(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(stages["pii"], "doc_id")
    assert packed_df.selectExpr(
        "sum(length(tokens) / 4) = sum(IF(start = 0, doc_tokens, 0))"
    ).first()[0]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
