"""Exact similarity bounds for periodic passages, which repeat a small set of shingles.

Jaccard similarity compares sets, so a shingle counts once however often it occurs. Counting matching
positions would make all texts that repeat the same word candidates for one another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yieldline.llm.compact_windows import sliding_reduce

_WORD_BITS = 64
_ONE = np.uint64(1)


@dataclass(frozen=True)
class ShingleSets:
    """The shingle ``sets`` of a text's passages, encoded as bitmaps.

    For each of the sorted distinct ``shingles``, ``bits`` is its mask and ``places`` its first index.
    """

    shingles: np.ndarray
    places: np.ndarray
    bits: np.ndarray
    sets: np.ndarray
    width: int

    @classmethod
    def of(
        cls, hashes: np.ndarray, first: int, last: int, width: int
    ) -> ShingleSets | None:
        """Build the sets for passages of at least ``width`` shingles that overlap ``[first, last]``.

        Return None if no shingle repeats or there are too many distinct shingles for a bitmap.
        """
        shingles, positions, shingle_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        if len(shingles) > _WORD_BITS or len(shingles) == len(hashes):
            return None
        bits = _ONE << np.arange(len(shingles), dtype=np.uint64)
        window_sets = sliding_reduce(np.bitwise_or, bits[shingle_ids], width)
        run_starts = np.flatnonzero(
            np.append(True, window_sets[1:] != window_sets[:-1])
        )
        run_ends = np.append(run_starts[1:], len(window_sets)) - 1
        suffix_matrix = np.triu(np.tile(window_sets[run_starts], (len(run_starts), 1)))
        unions = np.bitwise_or.accumulate(suffix_matrix, axis=1)
        sets = np.unique(unions[np.ix_(run_starts <= last, run_ends + width > first)])
        return cls(shingles, positions, bits, sets[sets > 0], width)

    def rarest(self, frequencies: np.ndarray, threshold: float) -> list[int]:
        """Return positions of rare shingles such that every source contains at least one.

        Uses prefix filtering: take each set's shingles, rarest first, until the remainder cannot
        reach ``threshold``. The result is empty if no source is possible.
        """
        sizes = np.bitwise_count(self.sets).astype(np.int64)
        remaining, positions = sizes.copy(), []
        for shingle_id in np.argsort(frequencies[self.places], kind="stable"):
            in_prefix = (self.sets & self.bits[shingle_id] > 0) & (
                remaining / sizes >= threshold
            )
            remaining -= in_prefix
            if frequencies[self.places[shingle_id]] and in_prefix.any():
                positions.append(int(self.places[shingle_id]))
        return positions

    def best_similarity(self, source_hashes: np.ndarray) -> float:
        """Return an upper bound on the similarity between any source passage and any of the sets."""
        if len(source_hashes) < self.width:
            return 0.0
        shingle_ids = np.minimum(
            np.searchsorted(self.shingles, source_hashes), len(self.shingles) - 1
        )
        is_shared = self.shingles[shingle_ids] == source_hashes
        shared_sets = sliding_reduce(
            np.bitwise_or, self.bits[shingle_ids] * is_shared, self.width
        )
        # Unmatched shingles may collide on a bit, which only loosens the bound.
        unmatched_sets = sliding_reduce(
            np.bitwise_or, (_ONE << source_hashes % _WORD_BITS) * ~is_shared, self.width
        )
        n_unmatched = np.bitwise_count(unmatched_sets).astype(np.int64)
        order = np.argsort(n_unmatched, kind="stable")
        shared_sets, first_idx = np.unique(shared_sets[order], return_index=True)
        union_sizes = (
            np.bitwise_count(self.sets[:, None] | shared_sets)
            + n_unmatched[order[first_idx]]
        )
        max_shared = np.bitwise_count(self.sets & np.bitwise_or.reduce(shared_sets))
        return float((max_shared / union_sizes.min(axis=1)).max(initial=0))
