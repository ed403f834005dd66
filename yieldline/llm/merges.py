"""Vectorized byte-pair encoding (BPE) merges over a batch of independent fragments."""

from __future__ import annotations

import heapq

import numpy as np

# Longer fragments use a heap-based merge to avoid quadratic time in the fragment length.
MAX_MATRIX_WIDTH = 48

GAP = -1


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        pair_keys = (merges[:, 0] << 32) | merges[:, 1]
        sort_order = np.argsort(pair_keys)
        self._never = len(merges)
        self._pairs = np.append(pair_keys[sort_order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(sort_order, self._never)
        self._rank_of = dict(zip(pair_keys.tolist(), range(len(merges))))
        self._merged = merges[:, 2]

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge within each fragment, lowest rank and leftmost first, until no merge applies.

        The result has the same length as ``symbols``. Each fragment contains its tokens in order,
        with ``GAP`` in the unused positions.
        """
        tokens = np.full(len(symbols), GAP)
        starts, sizes = bounds[:-1], np.diff(bounds)
        for fragment in np.flatnonzero(sizes > MAX_MATRIX_WIDTH):
            span = slice(bounds[fragment], bounds[fragment + 1])
            tokens[span] = self._merge_long(symbols[span].tolist())

        # Batch equal-width fragments into a matrix. Each merge moves a row to the next width down.
        max_width = min(MAX_MATRIX_WIDTH, sizes.max(initial=0))
        row_starts, rows, ranks = starts[:0], *np.zeros((2, 0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_rows.shape, self._never)
            new_ranks[:, :-1] = self._ranks(new_rows[:, :-1], new_rows[:, 1:])
            row_starts = np.concatenate((row_starts, new_starts))
            rows = np.vstack((rows, new_rows))
            ranks = np.vstack((ranks, new_ranks))
            best_columns = ranks.argmin(axis=1)
            done = ranks[np.arange(len(rows)), best_columns] == self._never
            tokens[row_starts[done, None] + np.arange(width)] = rows[done]
            row_starts = row_starts[~done]
            rows, ranks = self._merge_at(rows[~done], ranks[~done], best_columns[~done])
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left << 32) | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._never
        )

    def _merge_at(
        self, rows: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row and recompute the ranks of the two adjacent pairs."""
        row_ids = np.arange(len(rows))
        width = rows.shape[1] - 1
        rows[row_ids, columns + 1] = self._merged[ranks[row_ids, columns]]
        keep_mask = np.arange(width + 1) != columns[:, None]
        rows, ranks = (
            matrix[keep_mask].reshape(len(row_ids), width) for matrix in (rows, ranks)
        )
        for left in (columns - 1, columns):
            row = np.flatnonzero((left >= 0) & (left < width - 1))
            ranks[row, left[row]] = self._ranks(
                rows[row, left[row]], rows[row, left[row] + 1]
            )
        return rows, ranks

    def _merge_long(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        symbols.append(GAP)
        prev_pos = list(range(-1, size))
        next_pos = [*range(1, size + 1), size]

        def get_rank(pos: int) -> int:
            return self._rank_of.get(
                (symbols[pos] << 32) | symbols[next_pos[pos]], self._never
            )

        heap = sorted((get_rank(pos), pos) for pos in range(size))
        while heap[0][0] != self._never:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right = next_pos[pos]
                symbols[pos], symbols[right] = int(self._merged[rank]), GAP
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return symbols[:size]
