"""Byte-level BPE encoding and decoding, using a bucket queue to handle very long pre-tokens efficiently.

Tokens are nodes of a linked list. Each mergeable pair is queued in the bucket for its rank, and a
hierarchical bitmap finds the lowest non-empty bucket. A merge updates only its two neighbours;
stale entries are deleted lazily, by skipping them when they are popped.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridloom.llm.arrays import lengths_to_offsets, find_run_offsets
from gridloom.llm.batches import (
    from_binary_array,
    map_column,
    broadcast_model,
    slice_by_size,
    iter_text_slices,
)
from gridloom.llm.pre_tokens import split_pre_tokens
from gridloom.llm.tokens import LOOKUP_BYTES, TokenCache, interleave

_MERGE_BATCH_BYTES = 1 << 15
_SENTINEL = -1


class RankQueue:
    """A bucket queue of linked-list positions by rank, with a 64-ary hierarchical bitmap of non-empty buckets."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self.levels = [[0] * ((n_ranks + 63) >> 6)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * ((len(self.levels[-1]) + 63) >> 6))

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for `rank`."""
        bucket = self.buckets[rank]
        if not bucket:
            for level in self.levels:
                level[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6
        bucket.append(position)

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its corresponding rank."""
        order = np.argsort(ranks, kind="stable")
        run_offsets = find_run_offsets(ranks[order])
        positions = positions[order].tolist()
        for rank, (start, stop) in zip(
            ranks[order[run_offsets[:-1]]].tolist(),
            pairwise(run_offsets.tolist()),
            strict=True,
        ):
            self.push(rank, positions[start])
            self.buckets[rank] += positions[start + 1 : stop]

    def lowest(self) -> int | None:
        """Return the lowest rank set in the bitmap, or None, using one find-first-set per level."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        return rank

    def unmark(self, rank: int) -> None:
        """Clear the bit for a rank whose bucket is now empty."""
        for level in self.levels:
            level[rank >> 6] &= ~(1 << (rank & 63))
            rank >>= 6
            if level[rank]:
                break


class BytePairCodec:
    """A byte-level BPE tokenizer in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self.ranks = dict(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pair_ranks = np.array(
            [
                [ranks.get(bytes([a, b]), _SENTINEL) for b in range(256)]
                for a in range(256)
            ]
        )
        self.queue, self.memo = RankQueue(len(self.tokens)), TokenCache(
            self._encode_pre_tokens
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to a batch of pre-tokens using one queue: lowest rank first, then leftmost first.

        Tokens are indexed by the position of their first byte. `ids` holds the token id, `next_pos` and
        `prev_pos` the linked-list pointers, and `merge_ranks` the rank of merging with the next token.
        """
        values, offsets = from_binary_array(pre_tokens, np.uint8)
        merge_ranks = np.append(self.pair_ranks[values[:-1], values[1:]], _SENTINEL)
        prev_pos = np.arange(-1, len(values))
        merge_ranks[offsets[1:] - 1] = prev_pos[offsets] = _SENTINEL
        self.queue.push_all(
            merge_ranks[merge_ranks >= 0], np.flatnonzero(merge_ranks >= 0)
        )
        ids = self.byte_ids[values].tolist()
        merge_ranks = merge_ranks.tolist()
        prev_pos = prev_pos.tolist()
        data = values.tobytes()
        next_pos = list(range(1, len(values) + 2))
        get_rank = self.ranks.get
        queue = self.queue
        push = self.queue.push

        # A merge can create a lower-ranked pair, which preempts the current bucket. All resulting tokens are
        # longer than that bucket's token, so it receives no new entries in the meantime and stays sorted.
        preempted_ranks = set()
        while (rank := queue.lowest()) is not None:
            bucket, is_lowest = queue.buckets[rank], True
            if rank not in preempted_ranks:
                bucket.sort(reverse=True)
            while bucket and is_lowest:
                position = bucket.pop()
                if merge_ranks[position] != rank:
                    continue
                removed = next_pos[position]
                left = prev_pos[position]
                right = next_pos[position] = next_pos[removed]
                ids[position] = rank
                ids[removed] = merge_ranks[removed] = merge_ranks[position] = _SENTINEL
                if prev_pos[right] >= 0:
                    prev_pos[right] = position
                    if (
                        new_rank := get_rank(data[position : next_pos[right]])
                    ) is not None:
                        merge_ranks[position], is_lowest = new_rank, new_rank > rank
                        push(new_rank, position)
                if left >= 0:
                    merge_ranks[left] = new_rank = get_rank(data[left:right], _SENTINEL)
                    if new_rank >= 0:
                        is_lowest = is_lowest and new_rank > rank
                        push(new_rank, left)
            if bucket:
                preempted_ranks.add(rank)
            else:
                preempted_ranks.discard(rank)
                queue.unmark(rank)

        ids = np.array(ids, np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens by direct vocabulary lookup, falling back to BPE merges for the rest."""
        vocab_ids = pc.index_in(pre_tokens.cast(pa.binary()), self.tokens)
        matched_ids = vocab_ids.drop_null()
        unmatched = pre_tokens.filter(vocab_ids.is_null())
        parts = [pa.ListArray.from_arrays(np.arange(len(matched_ids) + 1), matched_ids)]
        parts += [
            self._merge(unmatched[rows])
            for rows in slice_by_size(
                pc.binary_length(unmatched).to_numpy(), _MERGE_BATCH_BYTES
            )
        ]
        return interleave(parts, vocab_ids.is_null())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, treating null as an empty string."""
        pre_token_chunks = [
            split_pre_tokens(part) for _, part in iter_text_slices(texts)
        ]
        return self.memo.encode_rows(
            pa.chunked_array(pre_token_chunks, pa.list_(pa.string())).combine_chunks()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        values = ids.flatten()
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        is_known = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_known, values, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def bpe_encode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Replace the text column with a column of token ids, without a shuffle.

    Special tokens are not recognised and are encoded as ordinary text. Null and empty texts produce
    no ids. Runtime is near-linear in text length, even for a single long pre-token. Duplicate rows
    are preserved, an existing `ids_col` is overwritten, and empty input returns an empty result.
    """
    broadcast_codec = broadcast_model(codec)
    text_df = docs.withColumn(text_col, docs[text_col].cast("string"))
    return map_column(
        text_df,
        text_col,
        lambda texts: broadcast_codec.value.encode(texts),
        ids_col,
        "array<int>",
        LOOKUP_BYTES,
    )


def bpe_decode(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes. Decoding all the ids of a text yields its UTF-8 encoding.

    A list that is null or contains a null or unknown id decodes to null. An existing `bytes_col` is overwritten.
    """
    broadcast_codec = broadcast_model(codec)
    return map_column(
        df,
        ids_col,
        lambda ids: broadcast_codec.value.decode(ids),
        bytes_col,
        "binary",
        keep_source=True,
    )
