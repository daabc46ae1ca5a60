"""License detection using MinHash LSH over sliding windows, with candidates verified by exact containment.

Templates are grouped by length. Each group's windows are two strides long and advance by one stride, so
any passage up to one stride long is fully contained in a window. This gives a lower bound on the Jaccard
similarity between a template and a window containing it, which determines the group's LSH band settings.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from gridloom.llm.arrays import splitmix64, lengths_to_offsets, offsets_to_row_indices
from gridloom.llm.batches import broadcast_model, make_text_udf
from gridloom.llm.license_templates import TEMPLATES, LicenseTemplate
from gridloom.llm.words import split_words

_MIN_STRIDE = 8
# Allow a matching passage to be longer than its template by this factor, to tolerate inserted words.
_WINDOW_STRETCH_FACTOR = 1.25
_FILTER_MASK = np.uint32((1 << 21) - 1)
_WINDOWS_PER_BATCH = 1024

_MATCHES_SCHEMA = "array<struct<license: string, template: string, containment: double, start: long, end: long>>"


def choose_band_settings(
    similarity: float, recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return (bands, rows per band) so that sets with this Jaccard similarity collide with probability `recall`.

    Picks the longest, most selective bands that fit in `max_hashes`, exceeding that limit if recall requires it.
    """
    settings = (
        (math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows)
        for rows in count(1)
    )
    return [
        next(settings),
        *takewhile(lambda setting: math.prod(setting) <= max_hashes, settings),
    ][-1]


class _BandTable:
    """LSH buckets for the templates of one stride, indexed by (band, key)."""

    def __init__(
        self, bands: int, rows: int, template_ids: list[int], signatures: np.ndarray
    ) -> None:
        self.bands, self.rows = bands, rows
        keys = self._keys(signatures)
        self.is_used = np.zeros(_FILTER_MASK + 1, bool)
        self.is_used[keys & _FILTER_MASK] = True
        self.buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
        for (band, column), key in np.ndenumerate(keys):
            self.buckets[band, int(key)].append(template_ids[column])

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        keys = signatures[: self.bands]
        for row in range(1, self.rows):
            keys = (
                keys * np.uint32(0x9E3779B1)
                + signatures[row * self.bands : (row + 1) * self.bands]
            )
        return keys

    def collisions(self, signatures: np.ndarray) -> set[tuple[int, int]]:
        """Return the (window, template) pairs that collide in any band. Each column of `signatures` is a window."""
        pairs = set()
        for batch_start in range(0, signatures.shape[1], _WINDOWS_PER_BATCH):
            keys = self._keys(
                signatures[:, batch_start : batch_start + _WINDOWS_PER_BATCH]
            )
            bands, windows = np.divmod(
                np.flatnonzero(self.is_used.take(keys & _FILTER_MASK)), keys.shape[1]
            )
            for band, window, key in zip(
                bands.tolist(),
                windows.tolist(),
                keys[bands, windows].tolist(),
                strict=True,
            ):
                if (band, key) in self.buckets:
                    pairs.update(
                        (batch_start + window, template_id)
                        for template_id in self.buckets[band, key]
                    )
        return pairs


@dataclass(frozen=True)
class _Match:
    template: int
    shared: int
    containment: float
    first: int
    last: int

    def overlaps(self, other: _Match) -> bool:
        return self.first <= other.last and other.first <= self.last


def _find_shortest_span(positions: list[int], shingles: list[int]) -> tuple[int, int]:
    """Return the first and last position of the shortest span that contains every distinct shingle."""
    n_distinct = len(set(shingles))
    window_counts = Counter()
    left = 0
    spans = []
    for position, shingle in zip(positions, shingles, strict=True):
        window_counts[shingle] += 1
        while window_counts[shingles[left]] > 1:
            window_counts[shingles[left]] -= 1
            left += 1
        if len(window_counts) == n_distinct:
            spans.append((position - positions[left], positions[left], position))
    return min(spans)[1:]


class LicenseIndex:
    """LSH index of license templates. Its size depends on the configured templates, not on the corpus.

    A passage matches if it contains at least `containment` of a template's distinct word shingles. A match
    up to 25% longer than the template is retrieved with probability at least `recall`.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        containment: float = 0.8,
        recall: float = 0.9999,
        shingle_words: int = 3,
        max_hashes: int = 256,
    ) -> None:
        self.templates = sorted(templates)
        self.shingle_words = shingle_words
        words = split_words([template.text for template in self.templates])
        if not templates or np.diff(words.offsets).min() < shingle_words:
            raise ValueError(
                f"A scan needs templates, each of at least {shingle_words} words"
            )
        hashes, offsets = words.shingles(shingle_words)
        self.shingles = [np.unique(part) for part in np.split(hashes, offsets[1:-1])]
        sizes = np.array([len(shingles) for shingles in self.shingles])
        self.needed = np.ceil(containment * sizes - 1e-9)

        strides = np.maximum(
            _MIN_STRIDE,
            2
            ** np.ceil(np.log2(_WINDOW_STRETCH_FACTOR * np.diff(offsets))).astype(int),
        )
        min_similarity = self.needed / (2 * strides + sizes - self.needed)
        groups = {
            stride: np.flatnonzero(strides == stride).tolist()
            for stride in np.unique(strides).tolist()
        }
        settings = {
            stride: choose_band_settings(
                min_similarity[members].min(), recall, max_hashes
            )
            for stride, members in groups.items()
        }
        n_hashes = max(map(math.prod, settings.values()))
        self.multipliers = splitmix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        signatures = np.hstack(
            [self._minima(shingles[:, None]) for shingles in self.shingles]
        )
        self.tables = {
            stride: _BandTable(*settings[stride], members, signatures[:, members])
            for stride, members in groups.items()
        }

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each column of shingles."""
        hashes32 = shingles.astype(np.uint32) | np.uint32(1)
        return np.array(
            [
                (hashes32 * multiplier).min(axis=0) >> np.uint32(1)
                for multiplier in self.multipliers
            ]
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, window start, window end, template index) for each LSH collision.

        Shingles are hashed only once. A window's signature is the element-wise minimum of its two stride
        signatures, and every second window is reused as a stride at the next level.
        """
        stride_offsets = lengths_to_offsets(-(-np.diff(offsets) // _MIN_STRIDE))
        text_ids = offsets_to_row_indices(stride_offsets)
        starts = offsets[text_ids] + _MIN_STRIDE * (
            np.arange(len(text_ids)) - stride_offsets[text_ids]
        )
        stride_sigs = self._minima(
            hashes[
                np.minimum(
                    starts + np.arange(_MIN_STRIDE)[:, None], offsets[text_ids + 1] - 1
                )
            ]
        )
        stride = _MIN_STRIDE
        while stride <= max(self.tables):
            window_sigs = stride_sigs.copy()
            np.minimum(
                stride_sigs[:, :-1],
                stride_sigs[:, 1:],
                out=window_sigs[:, :-1],
                where=text_ids[:-1] == text_ids[1:],
            )
            for window, template_id in (
                self.tables[stride].collisions(window_sigs)
                if stride in self.tables
                else ()
            ):
                text_id, start = text_ids[window], starts[window]
                yield text_id, start, min(
                    start + 2 * stride, offsets[text_id + 1]
                ), template_id
            stride *= 2
            is_aligned = (starts - offsets[text_ids]) % stride == 0
            stride_sigs = window_sigs.compress(is_aligned, axis=1)
            text_ids = text_ids[is_aligned]
            starts = starts[is_aligned]

    def scan(
        self, texts: Sequence[str]
    ) -> list[list[tuple[str, str, float, int, int]]]:
        """Return each text's matches as (license, template, containment, start, end), ordered by position."""
        words = split_words(texts)
        hashes, offsets = words.shingles(self.shingle_words)
        verified = defaultdict(set)
        for text_id, start, stop, template_id in self._candidates(hashes, offsets):
            positions = start + np.flatnonzero(
                np.isin(hashes[start:stop], self.shingles[template_id])
            )
            hits = hashes[positions].tolist()
            if (n_shared := len(set(hits))) >= self.needed[template_id]:
                containment = n_shared / len(self.shingles[template_id])
                verified[text_id].add(
                    _Match(
                        template_id,
                        n_shared,
                        containment,
                        *_find_shortest_span(positions.tolist(), hits),
                    )
                )

        results, ends = [[] for _ in texts], words.ends
        for text_id, matches in verified.items():
            shift = words.offsets[text_id] - offsets[text_id]
            for match in self._best_per_passage(matches):
                span = (
                    words.starts[match.first + shift],
                    ends[match.last + shift + self.shingle_words - 1],
                )
                results[text_id].append(
                    (
                        *self.templates[match.template][:2],
                        match.containment,
                        *map(int, span),
                    )
                )
        return results

    def _best_per_passage(self, matches: set[_Match]) -> list[_Match]:
        """Resolve overlapping matches by keeping the one with the highest count of matched minus missing shingles."""

        def score_match(match: _Match) -> tuple:
            return (
                2 * match.shared - len(self.shingles[match.template]),
                match.first - match.last,
                -match.template,
            )

        best_matches: list[_Match] = []
        for match in sorted(
            matches, key=lambda match: (match.first, score_match(match))
        ):
            if best_matches and best_matches[-1].overlaps(match):
                best_matches[-1] = max(best_matches[-1], match, key=score_match)
            else:
                best_matches.append(match)
        return best_matches


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per license passage, scanning full texts of any length without a shuffle.

    Each row has the document id, `license`, `template`, the exact `containment`, and the passage's
    `start` and `end` as zero-based code point offsets. Matching ignores case, punctuation and line
    breaks. Ties between templates are broken by license, then template name.

    Null texts, empty texts and texts without a match produce no rows. Duplicate rows and rows with a null
    id are scanned normally, other columns are ignored, and empty input returns an empty DataFrame.
    """
    index_bc = broadcast_model(index or LicenseIndex())
    scan_udf = make_text_udf(lambda texts: index_bc.value.scan(texts), _MATCHES_SCHEMA)
    return docs.select(docs[id_col], inline(scan_udf(docs[text_col])))
