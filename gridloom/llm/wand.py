"""Exact top-k retrieval over one shard of an inverted index, using block-max WAND (Ding and Suel, 2011).

Blocks are aligned on document numbers, and cursors advance one window of documents at a time, so
each move is a single vectorized operation instead of one interpreter step per posting. For each window:

1. Pivot selection. The query's longest posting lists are marked as trailing (non-essential) while their
   maximum scores sum to less than the threshold. No document can reach the top k on those lists alone,
   so the pivots are the documents in the remaining, leading (essential) lists.
2. Shallow move. A pivot is pruned unless its leading score plus the trailing lists' block maxima
   reaches the threshold.
3. Deep move. Trailing lists advance to the remaining pivots, shortest list first. Their exact scores
   replace their block maxima, and the check in step 2 is repeated.

The remaining pivots are fully scored and merged into the top k, which raises the threshold for the next window.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from gridloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BLOCK_DOCS = 64

_FIRST_WINDOW_DOCS = 256
_WINDOW_GROWTH = 8
# Lists with at least one posting per this many documents can be trailing lists. They are also stored as dense arrays.
_TRAILING_SPACING = 32
_MAX_TRAILING_LISTS = 1024
_LISTS_PER_MOVE = 12
# Random access to one pivot costs as much as sequentially scanning this many documents.
_JUMP_COST = 8
# Each posting is packed into one integer, with the document number in the low bits.
_DOC_BITS = 16
_DOC_MASK = (1 << _DOC_BITS) - 1


class BlockMaxIndex:
    """Posting lists with per-block maximum scores. Scores are positive integers, so sums and ties are exact."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Build the index from posting lists in CSR layout.

        List n holds the ascending 16-bit document numbers `docs[offsets[n]:offsets[n + 1]]`, scored by `impacts`.
        """
        self.doc_ids, self.postings_read = doc_ids, 0
        self.postings = memoryview(
            impacts.astype(np.int64, copy=False) << _DOC_BITS | docs
        )
        n_docs = -(-len(doc_ids) // BLOCK_DOCS) * BLOCK_DOCS
        lengths = np.diff(offsets)

        long_lists = np.flatnonzero(_TRAILING_SPACING * lengths >= n_docs)
        self.long_lists = long_lists[np.argsort(-lengths[long_lists], kind="stable")][
            :_MAX_TRAILING_LISTS
        ]
        self.rows = np.full(len(lengths), -1)
        self.rows[self.long_lists] = np.arange(len(self.long_lists))
        posting_indices = concat_ranges(
            offsets[self.long_lists], lengths[self.long_lists]
        )
        long_impacts = impacts.take(posting_indices)
        sum_fits_int32 = int(long_impacts.max(initial=0)) * _LISTS_PER_MOVE < 2**31
        self.by_doc = np.zeros(
            (len(self.long_lists), n_docs), np.int32 if sum_fits_int32 else np.int64
        )
        self.by_doc[
            offsets_to_row_indices(lengths_to_offsets(lengths[self.long_lists])),
            docs.take(posting_indices),
        ] = long_impacts
        self.block_max = np.maximum.reduceat(
            self.by_doc, np.arange(0, n_docs, BLOCK_DOCS), axis=1
        )

        # Skip pointers: map each window boundary to each list's first posting at or after that document number.
        self.skips = {0: offsets[:-1]}
        boundary = _FIRST_WINDOW_DOCS
        while boundary < n_docs:
            self.skips[boundary] = offsets[:-1] + np.diff(
                np.flatnonzero(docs < boundary).searchsorted(offsets)
            )
            boundary *= _WINDOW_GROWTH
        self.skips[n_docs] = offsets[1:]

    def _leading_scores(
        self, list_ids: np.ndarray, window: tuple[int, int]
    ) -> np.ndarray:
        """Sum the scores of each document in the window over the given posting lists."""
        bounds = zip(
            *(self.skips[boundary][list_ids].tolist() for boundary in window),
            strict=True,
        )
        postings = np.frombuffer(
            b"".join([self.postings[lo:hi] for lo, hi in bounds if lo < hi]), np.int64
        )
        scores = np.zeros(window[1], np.int64)
        np.add.at(scores, postings & _DOC_MASK, postings >> _DOC_BITS)
        self.postings_read += len(postings)
        return scores[window[0] :]

    def _trailing_scores(
        self, rows: np.ndarray, window: tuple[int, int], pivots: np.ndarray
    ) -> np.ndarray:
        """Sum each pivot's scores over the given long lists. For dense pivots, a scan is cheaper than random access."""
        start, stop = window
        if len(pivots) * _JUMP_COST >= stop - start:
            return (
                self.by_doc[rows, start:stop]
                .sum(axis=0, dtype=self.by_doc.dtype)
                .take(pivots)
            )
        return self.by_doc.take(
            (rows * self.by_doc.shape[1] + start)[:, None] + pivots
        ).sum(axis=0)

    def _score_window(
        self,
        window: tuple[int, int],
        short_lists: np.ndarray,
        rows: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document numbers and scores of the documents in the window that reach the threshold."""
        start, stop = window
        block_maxima = self.block_max[rows, start // BLOCK_DOCS : stop // BLOCK_DOCS]
        n_trailing = int(block_maxima.max(axis=1).cumsum().searchsorted(threshold))
        scores = self._leading_scores(
            np.concatenate([short_lists, self.long_lists[rows[n_trailing:]]]), window
        )

        block_thresholds = threshold - block_maxima[:n_trailing].sum(axis=0)
        pivots = np.flatnonzero(
            scores.reshape(-1, BLOCK_DOCS) >= block_thresholds[:, None]
        )
        scores = scores.take(pivots)
        for batch_stop, batch_start in pairwise(
            [*range(n_trailing, 0, -_LISTS_PER_MOVE), 0]
        ):
            if not len(pivots):
                break
            scores += self._trailing_scores(
                rows[batch_start:batch_stop], window, pivots
            )
            block_thresholds += block_maxima[batch_start:batch_stop].sum(
                axis=0, dtype=block_maxima.dtype
            )
            [candidate_indices] = (
                scores >= block_thresholds.take(pivots // BLOCK_DOCS)
            ).nonzero()
            pivots = pivots.take(candidate_indices)
            scores = scores.take(candidate_indices)
        return start + pivots, scores

    def top_k(
        self, list_ids: np.ndarray, k: int, min_score: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top k documents in the given lists that score at least `min_score`.

        Ties are broken by ascending document ID.
        """
        rows = self.rows[list_ids]
        short_lists = list_ids[rows < 0]
        rows = np.sort(rows[rows >= 0])
        ids = self.doc_ids[:0]
        scores = np.zeros(0, np.int64)
        threshold = max(min_score, 1)
        # The small initial windows only establish a threshold, so use a single window when `min_score` provides one.
        for window in [(0, max(self.skips))] if min_score else pairwise(self.skips):
            docs, new_scores = self._score_window(window, short_lists, rows, threshold)
            if len(docs):
                ids = np.concatenate([ids, self.doc_ids[docs]])
                scores = np.concatenate([scores, new_scores])
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                threshold = int(scores[-1]) if len(top_indices) == k else threshold
        return ids, scores
