"""Split batches of texts into words and word shingles.

By default, a word is a lowercased run of letters, marks and digits. In scripts written without
spaces (Chinese and Japanese), each character is treated as a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gridloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from gridloom.llm.batches import to_binary_array, from_binary_array

# Sets of major Unicode categories that can count as word characters.
LETTERS = "LM"
ALPHANUMERIC = "LMN"
VISIBLE = "LMNPS"

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")


@dataclass(frozen=True)
class WordBatch:
    """The flattened, dictionary-encoded words of a batch of texts. A *form* is a distinct word."""

    offsets: np.ndarray
    """The offset of each text's first word."""
    forms: np.ndarray
    """The form index of each word."""
    starts: np.ndarray
    """The start position of each word in its text, in code points."""
    letters: np.ndarray
    """The concatenated code points of all forms."""
    form_offsets: np.ndarray
    """The offset of each form in `letters`."""

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end position of each word."""
        return self.starts + np.diff(self.form_offsets)[self.forms]

    def form_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each form that is stable across batches and processes."""
        positions = (
            np.arange(len(self.letters))
            - self.form_offsets[offsets_to_row_indices(self.form_offsets)]
        )
        char_hashes = splitmix64(
            (positions.astype(np.uint64) << np.uint64(32)) | self.letters
        )
        return splitmix64(np.add.reduceat(char_hashes, self.form_offsets[:-1]))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles, in order, and their per-text offsets.

        A text with fewer than `width` words produces one shingle, and a text with no words produces none.
        """
        n_words = np.diff(self.offsets)
        padded_starts = lengths_to_offsets(n_words + width)
        padded = np.zeros(padded_starts[-1] + width, np.uint64)
        padded[concat_ranges(padded_starts[:-1], n_words)] = self.form_hashes()[
            self.forms
        ]
        hashes = np.zeros(padded_starts[-1], np.uint64)
        for position in range(width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[position : position + len(hashes)]
        n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        return splitmix64(
            hashes[concat_ranges(padded_starts[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)


def _build_character_tables(
    code_points: np.ndarray, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point.

    The first holds the lowercase code point, or 0 for a word separator. The second flags
    characters that can join adjacent characters in the same word.
    """
    counts = np.bincount(code_points)
    lowercase = np.zeros(len(counts), np.uint32)
    is_joinable = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        character = chr(code_point)
        if unicodedata.category(character)[0] in categories:
            folded = character.casefold()
            lowercase[code_point] = ord(
                folded if len(folded) == 1 else character.lower()[0]
            )
            is_joinable[code_point] = not unicodedata.name(character, "").startswith(
                _UNSPACED_SCRIPTS
            )
    return lowercase, is_joinable


def split_words(texts: Sequence[str], categories: str = ALPHANUMERIC) -> WordBatch:
    """Split texts into words, defined as runs of characters in the given Unicode categories."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    lowercase, is_joinable = (
        table.take(code_points)
        for table in _build_character_tables(code_points, categories)
    )
    in_word = lowercase != 0
    continues_word = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)

    encoded = to_binary_array(
        lowercase[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    offsets = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(offsets))
    return WordBatch(
        offsets,
        encoded.indices.to_numpy(),
        starts,
        *from_binary_array(encoded.dictionary, np.uint32),
    )
