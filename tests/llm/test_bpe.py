from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.bpe import BytePairCodec, RankQueue, bpe_decode, bpe_encode
from gridloom.llm.pre_tokens import SPLIT_PATTERN, split_pre_tokens
from gridloom.llm.queries import BYTE_RANKS_FILE, bpe_round_trip, read_corpus_table
from gridloom.llm.tokens import resolve_vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(codec):
    return make_reference_encoder(codec.ranks)


def test_rank_queue_returns_ascending_ranks_across_all_levels():
    queue = RankQueue(300_000)
    ranks = [0, 63, 64, 4095, 4096, 262_143, 262_144, 299_999]
    actual = []
    for rank in ranks[::-1] * 2:
        queue.push(rank, 7)
    while (rank := queue.lowest()) is not None:
        actual.append(rank)
        queue.unmark(rank)
    assert actual == ranks and len(queue.levels) == 4


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n\t'sa1\x1c\x85\xa0")
        )
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text("  \n\xa0''''stremvllde1é.😀", max_size=24), max_size=4))
def test_pre_tokenization_matches_split_regex(texts):
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert split_pre_tokens(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("seed", range(10))
def test_random_merge_ranks_match_tiktoken_with_full_cache(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    codec = BytePairCodec(ranks)
    reference_encode = make_reference_encoder(ranks)
    codec.memo.capacity = 20
    for _ in range(3):
        texts = [
            "".join(rng.choices("aaabbb ", k=rng.randrange(80))) for _ in range(100)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == [
            reference_encode(text) for text in texts
        ]


def test_handles_edge_case_rows_and_long_pre_tokens(spark, codec, expected_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "twice",
        "twice",
        "a" * 60_001,
        generate_text(15_000).replace(" ", ""),
        " " * 5000,
    ]
    docs = table(
        spark,
        [(None, text, text) for text in texts],
        "doc_id long, text string, own string",
    )
    rows = bpe_decode(
        bpe_encode(with_conflicting_columns(docs, "token_ids decoded"), codec), codec
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.token_ids, row.decoded.decode()) == (
            expected_ids(row.own or ""),
            row.own or "",
        )
    assert bpe_decode(bpe_encode(table(spark, []), codec), codec).isEmpty()


def test_unknown_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [64], [64, None], [64, -1], [10**6], [127]]
    decoded_df = bpe_decode(
        table(spark, enumerate(id_lists), "n long, token_ids array<int>").coalesce(1),
        codec,
    )
    assert [row[1] for row in collect_sorted_rows(decoded_df, "n", "decoded")] == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_sample_documents_round_trip(spark, small_dir, expected_ids):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = collect_sorted_rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text in rows
        for ids in [expected_ids(text)]
    ]
