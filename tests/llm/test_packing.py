from __future__ import annotations

import math
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gridloom.llm import cutting_stock, packing
from gridloom.llm.queries import WORD_VOCABULARY_FILE, packed_pieces, read_corpus_table
from gridloom.llm.tokens import resolve_vocabulary_path
from gridloom.llm.word_tokenizer import WordTokenizer
from tests.brute_force import group_by_first_column
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\xa0'.,!\"|1sAÉßÿΣ×",
    "J\u030c",
    "\u0301",
    "'RE",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(max_codepoint=255)
    | st.characters(exclude_categories=["Cs"])
)


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(resolve_vocabulary_path(WORD_VOCABULARY_FILE))


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequences = group_by_first_column(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(tokenizer, t) for t in texts
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_best_pattern_containing_each_item(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(4, 31), 4, replace=False))
    values = rng.uniform(-0.2, 1, 4)
    feasible_patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if lengths @ counts <= 30]
    )
    patterns = cutting_stock.find_best_patterns(lengths, values, 30)
    assert (patterns @ lengths <= 30).all()
    assert patterns @ values == pytest.approx(
        [
            (feasible_patterns[feasible_patterns[:, item] > 0] @ values).max()
            for item in range(4)
        ]
    )


def test_column_generation_solves_textbook_instance():
    # From Chvátal's Linear Programming (1983): the LP relaxation needs 452.25 rolls and the integer optimum is 453.
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_relaxation(lengths, 1000 * demand, 100, gap=0)[
        1
    ].sum() == pytest.approx(452_250, abs=1)
    assert (
        sum(
            count
            for _, count in cutting_stock.solve_cutting_stock(
                lengths, demand, 100, gap=0
            )
        )
        == 453
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**10)),
    st.integers(1, 64),
)
def test_cutting_plan_meets_demand_exactly(counts_by_length, max_classes):
    histogram = np.array([counts_by_length.get(length, 0) for length in range(65)])
    lengths = cutting_stock.choose_length_classes(histogram, max_classes)
    demand = np.diff(histogram.cumsum()[lengths], prepend=0)
    plan = cutting_stock.solve_cutting_stock(lengths, demand, 64)
    assert (
        len(lengths) == min(len(counts_by_length), max_classes)
        and demand.sum() == histogram.sum()
    )
    assert all(pattern @ lengths <= 64 and count > 0 for pattern, count in plan)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()


def test_sequences_preserve_all_tokens_of_edge_case_rows_and_long_texts(
    spark, tokenizer, many_tasks
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(40_000)),
        (4, "a " * 63),
        *[(5, generate_text(8))] * 60,
    ]
    docs = with_conflicting_columns(
        table(spark, rows),
        "start length offset sequence_id piece row tokens doc_tokens",
    )
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(packing.tokenize(docs, tokenizer, end_id=2), 64), 64
    )
    assert_contiguous_packing(packed_df, 64)
    sequences = {}
    for row in packing.assemble_sequences(
        packed_df, pad_id=70_000, capacity=64
    ).collect():
        token_ids = sequences[row.sequence_id] = np.frombuffer(
            row.tokens, "<u4"
        ).tolist()
        assert token_ids[row.n_tokens :] == [70_000] * (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )

    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
            row.row,
        )
        for row in packed_df.collect()
    ]
    tokenized_rows = [
        (doc_id, [*reference_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, ids[start : start + 64], "clash")
        for doc_id, ids in tokenized_rows
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark):
    schema = "doc_id long, start long, length long"
    assert packing.pack_pieces(table(spark, [], schema)).isEmpty()
    with pytest.raises(PySparkException, match="does not fit"):
        packing.pack_pieces(table(spark, [(1, 0, 4097)], schema))


def test_packs_sample_documents_with_low_padding_overhead(spark, medium_dir, tokenizer):
    packed_df, expected = packed_pieces(spark, medium_dir), []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*reference_token_ids(tokenizer, text), 2], "<u4")
        pieces = (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces
        ]
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert assert_contiguous_packing(packed_df, 4096) <= 1.01 * math.ceil(
        sum(row[2] for row in expected) / 4096
    )
