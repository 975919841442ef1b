"""Exact top-k search over sparse non-negative vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Rows are grouped into
blocks, and each term's posting list stores its maximum weight per block. These maxima give an upper bound on any
score in the block, so blocks are scanned by descending bound until no remaining block can reach the k-th score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_ROWS = 64

_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex(NamedTuple):
    """Inverted index stored as runs, where a run holds one term's postings within one block."""

    term_runs: np.ndarray
    run_postings: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_rows: int = BLOCK_ROWS,
    ) -> BlockMaxIndex:
        """Index the entries of a sparse matrix, clustering rows by highest-weighted term to tighten block bounds."""
        weight_order = np.lexsort((-weights, rows))
        _, top_entries, row_of_entry = np.unique(
            rows[weight_order], return_index=True, return_inverse=True
        )
        row_positions = np.argsort(
            np.argsort(terms[weight_order][top_entries], kind="stable")
        )
        blocks = np.empty(len(rows), np.int64)
        blocks[weight_order] = row_positions[row_of_entry] // block_rows

        order = np.lexsort((rows, blocks, terms))
        rows = rows[order]
        terms = terms[order]
        weights = weights[order]
        blocks = blocks[order]
        starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
        )
        term_runs = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            term_runs,
            np.append(starts, len(rows)),
            blocks[starts],
            maxima,
            rows,
            weights,
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` rows with the largest positive dot products, and their scores. Lower row ids win ties."""
        runs, term_of_run = _ranges(self.term_runs, terms)
        run_weights = weights[term_of_run]
        run_blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(run_blocks, run_weights * self.run_maxima[runs]) * (
            1 + _ROUNDING_TOLERANCE
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        best_rows = self.rows[:0]
        best_scores = self.weights[:0]
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.isin(run_blocks, pending_blocks[:batch_size], kind="table")
            postings, run_of_posting = _ranges(self.run_postings, runs[in_batch])
            rows, row_of_posting = np.unique(self.rows[postings], return_inverse=True)
            scores = np.bincount(
                row_of_posting,
                self.weights[postings] * run_weights[in_batch][run_of_posting],
            )
            rows = np.concatenate([best_rows, rows])
            scores = np.concatenate([best_scores, scores])
            top_k = np.lexsort((rows, -scores))[:k]
            best_rows = rows[top_k]
            best_scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= best_scores[-1]
                ]
        return best_rows, best_scores


def _ranges(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in `[offsets[c], offsets[c + 1])` for each `c` in `chosen`, and their index in `chosen`."""
    starts = offsets[chosen]
    lengths = offsets[chosen + 1] - offsets[chosen]
    range_ids = np.repeat(np.arange(len(chosen)), lengths)
    return (
        np.arange(len(range_ids)) + (starts - lengths.cumsum() + lengths)[range_ids],
        range_ids,
    )
