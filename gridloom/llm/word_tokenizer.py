"""Bulk text encoding with a CLIP-style `tokenizers` model, producing the same token IDs as the library.

These models lowercase text, drop whitespace and split letters from punctuation, so a text's token IDs
are the concatenation of its words' IDs and each distinct word only needs to be encoded once. The library
spends most of its time on normalization and pre-tokenization, which plain alphabetic words don't need,
so those go directly to the model's BPE merges. All other words go through the full pipeline.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridloom.llm.batches import to_binary_array, from_binary_array
from gridloom.llm.tokens import TOKEN_IDS_TYPE, TokenCache, interleave

_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Punctuation that ends a run of letters and cannot start a contraction or be part of a special token.
_CLOSING_PUNCTUATION = '!"#$%&)*,.:;?]'
_PROBE_TEXTS = ["Éé,", "don't", " A\n b!?"]
_ENCODE_BATCH_SIZE = 4096


class WordTokenizer:
    """A tokenizer loaded from a file, with a cache of encoded words."""

    def __init__(self, path: str | Path) -> None:
        self.tokenizer, self.memo = Tokenizer.from_file(str(path)), TokenCache(
            self._encode_words
        )
        self.merges, word_suffix = Tokenizer(self.tokenizer.model), getattr(
            self.tokenizer.model, "end_of_word_suffix", ""
        )
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in self.tokenizer.get_vocab().items()
                if token.endswith(word_suffix or "")
            ]
        ] = True
        if not word_suffix or self.encode(
            pa.array(_PROBE_TEXTS)
        ) != self._through_pipeline(pa.array(_PROBE_TEXTS)):
            raise ValueError(
                f"{path} is not a lower-casing model that drops white space and marks word ends"
            )

    def _through_pipeline(self, words: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _through_merges(self, words: pa.Array) -> pa.ListArray:
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        for letter in {*text} - {*map(chr, range(128))}:
            text = text.replace(
                letter, ByteLevel(add_prefix_space=False).pre_tokenize_str(letter)[0][0]
            )
        [encoding] = self.merges.encode_batch_fast(
            [text.split()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Spark allocates one core per task, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        needs_pipeline = pc.invert(
            pc.and_(
                pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
                pc.utf8_is_lower(words),
            )
        )
        plain_words = words.filter(pc.invert(needs_pipeline))
        pipeline_words = words.filter(needs_pipeline)
        chunks = [
            encode(group[start : start + _ENCODE_BATCH_SIZE])
            for encode, group in (
                (self._through_merges, plain_words),
                (self._through_pipeline, pipeline_words),
            )
            for start in range(0, len(group), _ENCODE_BATCH_SIZE)
        ]
        return interleave(chunks, needs_pipeline)

    def _encode_spellings(self, raw_words: pa.Array) -> pa.ListArray:
        """Encode raw words like "Word," as a lowercase word plus trailing punctuation, to raise the cache hit rate."""
        stripped = pc.ascii_rtrim(raw_words, _CLOSING_PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD_PATTERN)
        data, offsets = from_binary_array(
            pc.if_else(is_plain, pc.utf8_lower(raw_words), raw_words), np.uint8
        )
        split_offsets = (
            offsets[:-1]
            + pc.binary_length(pc.if_else(is_plain, stripped, raw_words)).to_numpy()
        )
        segments = to_binary_array(
            data, np.append(np.column_stack([offsets[:-1], split_offsets]), offsets[-1])
        )
        return self.memo.encode_rows(
            pa.ListArray.from_arrays(2 * np.arange(len(offsets)), segments)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Nulls are treated as empty strings."""
        return TokenCache(self._encode_spellings, capacity=0).encode_rows(
            pc.ascii_split_whitespace(texts.fill_null(""))
        )
