"""Process Arrow batches in Python in slices of bounded size, regardless of row length."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from gridloom.llm.arrays import lengths_to_offsets, find_run_offsets

SLICE_BYTES = 1 << 20
# Minimum size counted per row, which caps the number of rows in a slice of short texts.
_ROW_BYTES = 256


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most their last row."""
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield `(row slice, texts)` pairs of about `limit` bytes without splitting a text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in slice_by_size(np.maximum(sizes, _ROW_BYTES), limit):
        yield row_slice, texts[row_slice].fill_null("")


def make_text_udf(
    batch_fn: Callable[[list[str]], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to a list or array. Nulls become empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.array(batch_fn(texts.to_pylist()), arrow_type)

    udf = arrow_udf(process_batches, return_type)
    return lambda text: udf(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def map_column(
    df: DataFrame,
    input_col: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    output_col: str,
    output_type: str,
    limit: int = SLICE_BYTES,
    keep_source: bool = False,
) -> DataFrame:
    """Compute a column from a text or array column, about `limit` bytes or elements at a time.

    Unlike a UDF, this is evaluated once per row, however often the result is referenced downstream.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() != output_col.lower() and (keep_source or name != input_col)
    ]
    df = df.drop(
        *(name for name in df.columns if name not in (*passthrough_cols, input_col))
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch[input_col].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(batch[input_col]).fill_null(0).to_numpy(), limit
            ):
                columns = {name: batch[name][row_slice] for name in passthrough_cols}
                yield pa.record_batch(
                    columns | {output_col: batch_fn(batch[input_col][row_slice])}
                )
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    fields = [
        *(df.schema[name] for name in passthrough_cols),
        StructField(output_col, DataType.fromDDL(output_type)),
    ]
    return df.mapInArrow(process_batches, StructType(fields))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, buffering about one slice of input and output at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for output_row in transform(
            row for batch in _parts(batches) for row in batch.to_pylist()
        ):
            buffer.append(output_row)
            buffer_size += _ROW_BYTES + sum(
                len(value)
                for value in output_row.values()
                if isinstance(value, str | bytes)
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by integer keys into tables of complete groups, yielding each with its group offsets.

    This replaces `applyInArrow` when there are too many small groups to make one call per group.
    """
    buffer: list[pa.RecordBatch] = []

    def flush() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table, find_run_offsets(*(table[key].to_numpy() for key in keys))

    for batch in _parts(batches):
        last_group_start = find_run_offsets(*(batch[key].to_numpy() for key in keys))[
            -2
        ]
        if last_group_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            buffer.append(batch.slice(0, last_group_start))
            yield flush()
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield flush()


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the raw bytes of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: Any
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array. This is the inverse of `to_binary_array`."""
    array = (
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    ).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even in a process that can't import the object's class."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(model: Any) -> Broadcast:
    """Broadcast a fixed-size model. Each Python worker loads it once and caches it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))
