"""Pack tokenized documents into training sequences by solving a cutting-stock problem over their lengths.

The steps are `tokenize`, `split_into_pieces`, `pack_pieces` and `assemble_sequences`. Only documents
longer than a sequence are split, and only the histogram of piece lengths is collected to the driver.

Token ids are stored in `tokens`, a binary column of little-endian unsigned 32-bit integers. Training loaders
memory-map this format, and Spark slices, stores and shuffles it far more cheaply than an array column.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gridloom.llm.arrays import lengths_to_offsets
from gridloom.llm.batches import to_binary_array, map_column, broadcast_model
from gridloom.llm.bpe import BytePairCodec
from gridloom.llm.cutting_stock import solve_cutting_stock, choose_length_classes
from gridloom.llm.tokens import LOOKUP_BYTES
from gridloom.llm.word_tokenizer import WordTokenizer
from gridloom.runtime import materialize

SEQUENCE_TOKENS = 4096

_ID_BYTES = 4
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def _append_end_token(token_ids: pa.ListArray, end_id: int) -> pa.Array:
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    values = np.insert(
        token_ids.flatten().to_numpy().astype("<i4", copy=False), offsets[1:], end_id
    )
    return to_binary_array(values, offsets + np.arange(len(offsets)))


def tokenize(
    docs: DataFrame,
    tokenizer: WordTokenizer | BytePairCodec,
    end_id: int,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with `tokens`, terminated by `end_id`. Null or empty texts yield only `end_id`."""
    tokenizer_bc = broadcast_model(tokenizer)
    texts_df = docs.withColumn(text_col, docs[text_col].cast("string"))
    return map_column(
        texts_df,
        text_col,
        lambda batch: _append_end_token(tokenizer_bc.value.encode(batch), end_id),
        "tokens",
        "binary",
        LOOKUP_BYTES,
    )


def split_into_pieces(
    tokenized_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each row's `tokens` into full-length pieces and a remainder, adding `start`, `length` and `doc_tokens`.

    Rows with null or empty `tokens` are dropped, and existing output columns are overwritten.
    """
    n_tokens = expr(f"length(tokens) DIV {_ID_BYTES}")
    return (
        tokenized_df.withColumn("doc_tokens", n_tokens)
        .filter("doc_tokens > 0")
        .withColumn("start", expr(f"explode(sequence(0L, doc_tokens - 1, {capacity}))"))
        .withColumn(
            "tokens",
            expr(
                f"substring(tokens, int({_ID_BYTES} * start + 1), {_ID_BYTES * capacity})"
            ),
        )
        .withColumn("length", n_tokens)
    )


def _build_sequence_lookup(
    histogram: np.ndarray, partition_sizes: np.ndarray, capacity: int, max_classes: int
) -> Callable[[str], Column]:
    """Build a UDF that maps a piece's row id in the length-sorted DataFrame to its sequence id.

    When ordered by length class, the plan's slots map one-to-one to the ranked pieces.
    """
    lengths = choose_length_classes(histogram, max_classes)
    plan = solve_cutting_stock(
        lengths, np.diff(histogram.cumsum()[lengths], prepend=0), capacity
    )
    slots = (
        np.array([pattern for pattern, _ in plan], np.int64)
        .reshape(len(plan), len(lengths))
        .T
    )
    pattern_counts = np.array([count for _, count in plan], np.int64)
    classes, patterns = np.nonzero(slots)
    per_sequence = slots[classes, patterns]
    first_sequences = lengths_to_offsets(pattern_counts)[patterns]
    first_ranks = lengths_to_offsets(per_sequence * pattern_counts[patterns])
    partition_offsets = lengths_to_offsets(partition_sizes)

    def lookup_sequence_ids(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_numbers = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
        ranks = partition_offsets[partition_ids] + row_numbers
        run_indices = np.searchsorted(first_ranks, ranks, side="right") - 1
        return pa.array(
            first_sequences[run_indices]
            + (ranks - first_ranks[run_indices]) // per_sequence[run_indices]
        )

    return arrow_udf(lookup_sequence_ids, "long")


def _count_by_value(df: DataFrame, value_expr: str) -> np.ndarray:
    """Return row counts indexed by `value_expr`, which must evaluate to a small non-negative integer."""
    counts = dict(df.groupBy(expr(value_expr)).count().collect())
    return np.array(
        [counts.get(n, 0) for n in range(max(counts, default=0) + 1)], np.int64
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_classes: int = 256,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Lengths are rounded up to at most `max_classes` classes for the linear program. Pieces are then
    range-partitioned and ranked by length, id and start, which avoids skew even when most have the same
    length. These steps use a narrow projection; the other columns are shuffled once, in the final join.

    Duplicate rows and rows with a null id are packed normally. Existing output columns are overwritten,
    and empty input returns an empty DataFrame. A length outside 1 to `capacity` raises an error.
    """
    keyed_df = materialize(
        pieces_df.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("row")
        )
    )
    length_expr = f"IF(row.length BETWEEN 1 AND {capacity}, row.length, raise_error('A piece does not fit a sequence'))"
    sort_cols = ["length", "id", "start", "piece"]
    ranked_df = materialize(
        keyed_df.select(
            "piece",
            col("row")[id_col].alias("id"),
            "row.start",
            expr(length_expr).alias("length"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("piece", "length", monotonically_increasing_id().alias("place"))
    )
    partition_sizes = _count_by_value(ranked_df, f"shiftright(place, {_ROW_BITS})")
    sequence_id_udf = _build_sequence_lookup(
        _count_by_value(ranked_df, "length"), partition_sizes, capacity, max_classes
    )
    layout_df = ranked_df.withColumn(
        "sequence_id", sequence_id_udf("place")
    ).selectExpr(
        "piece",
        "sequence_id",
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY place DESC) - length AS offset",
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces_df.drop("sequence_id", "offset").columns
    ]
    return keyed_df.join(layout_df, "piece").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame,
    pad_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `tokens`, and the `doc_ids` and `offsets` of its pieces.

    Sequences are padded to `capacity` unless their length is already a power of two.
    """
    piece = struct("offset", col(id_col).alias("id"), "tokens")
    concat_expr = "aggregate(pieces.tokens, X'', (whole, part) -> concat(whole, part))"
    n_bytes_expr = (
        f"int({_ID_BYTES} * IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    padded_expr = f"rpad({concat_expr}, {n_bytes_expr}, X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}') AS tokens"
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            padded_expr,
            "pieces.id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
