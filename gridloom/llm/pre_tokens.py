"""Vectorized pre-tokenization of text batches using the GPT-2 split pattern.

Except for contractions, whether a match starts at a character depends only on the character classes
of that character and its two neighbors. All boundaries can therefore be found with array comparisons,
which is several times faster than a regex that creates a Python string for each match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from gridloom.llm.arrays import lengths_to_offsets
from gridloom.llm.batches import to_binary_array, from_binary_array

# The pre-tokenization pattern for GPT-2-style vocabularies, and the contractions it matches first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\S)|(\s)")
_WHITE_SPACE, _TEXT_EDGE = 4, 5


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        class_lookup[code_point] = _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
    return class_lookup.take(code_points)


def _match_start_mask(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a match. The first and last must be `_TEXT_EDGE` sentinels."""
    is_non_whitespace = classes < _WHITE_SPACE
    is_start = np.zeros(len(code_points), bool)
    # Each run of one character class is a match, except that the last whitespace character before a
    # non-whitespace run is split off and, if it is a space, prepended to that run.
    is_start[1:] = (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-1] |= (classes[:-1] == _WHITE_SPACE) & is_non_whitespace[1:]

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    return is_start


def split_pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Return the matches of `SPLIT_PATTERN` in each text. Texts must not be null."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\0".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    classes = _classify_code_points(code_points)
    classes[
        lengths_to_offsets(np.array([len(text) + 1 for text in strings], np.int64))
    ] = _TEXT_EDGE

    data, text_offsets = from_binary_array(texts, np.uint8)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[data & 0xC0 != 0x80] = _match_start_mask(code_points, classes)[
        classes != _TEXT_EDGE
    ]
    boundaries = np.append(np.flatnonzero(is_boundary), len(data))
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets),
        to_binary_array(data, boundaries).view(pa.string()),
    )
