"""Shared tokenizer utilities: vocabulary path resolution and a cache of encoded strings."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Bytes of text per cache lookup. Each lookup rehashes all cached keys, so smaller batches would be slow.
LOOKUP_BYTES = 8 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def interleave(
    chunks: list[pa.ListArray], in_second_group: pa.BooleanArray
) -> pa.ListArray:
    """Restore the input order of token IDs for strings that were encoded in two consecutive groups."""
    return (
        pa.chunked_array(chunks, TOKEN_IDS_TYPE)
        .combine_chunks()
        .take(pc.sort_indices(pc.sort_indices(in_second_group)))
    )


class TokenCache:
    """Encodes each distinct string once and caches up to `capacity` strings across batches.

    Entries are never evicted, since frequent words tend to appear early. Keys and IDs are stored in Arrow
    arrays, which use a fraction of the memory of a dict and support vectorized lookups.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 700_000
    ) -> None:
        self.encode, self.capacity = encode, capacity
        self.keys = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)

    def encode_rows(self, rows: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token IDs for each row of strings, in order."""
        n_cached = len(self.keys)
        dict_array = pa.concat_arrays(
            [self.keys, rows.flatten().cast(pa.string())]
        ).dictionary_encode()
        keys = dict_array.dictionary
        ids = pa.concat_arrays(
            [self.ids, self.encode(dict_array.dictionary[n_cached:])]
        )
        token_ids = ids.take(dict_array.indices[n_cached:])

        cache_size = min(len(keys), self.capacity)
        if keys[:cache_size].nbytes <= 32 * self.capacity:
            self.keys, self.ids = keys[:cache_size], ids[:cache_size]
        row_offsets = rows.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(row_offsets - row_offsets[0]), token_ids.values
        )
