"""Wu-Manber (1994) multi-pattern search, with words as the alphabet."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from yieldline.llm.words import Words, sequence_hashes

# The text is split into lanes of this many words, whose cursors all advance in one NumPy step.
_LANE_WORDS = 256
_HALF_BITS = np.uint64(32)


class PatternTable:
    """An index of the ``size``-word patterns at the word indices ``pattern_starts`` of ``source``.

    Words in ``source`` must be separated by single spaces. The shift table gives the distance a
    cursor can skip after reading a block of words. On a zero shift, the suffix and prefix block
    hashes select a bucket of candidate patterns, which are compared with the text byte for byte.
    """

    def __init__(self, source: Words, pattern_starts: np.ndarray, size: int) -> None:
        self.size = size
        self._block = min(3, (size + 1) // 2)
        self._last_block = size - self._block
        block_hashes = sequence_hashes(source.hashes(), self._block)

        max_distinct_blocks = min(
            len(block_hashes), len(pattern_starts) * (self._last_block + 1)
        )
        self._bits = (8 * max_distinct_blocks).bit_length()
        self._shifts = np.full(
            1 << self._bits, self._last_block + 1, np.min_scalar_type(size)
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(block_hashes[pattern_starts + offset])] = (
                self._last_block - offset
            )

        buckets = _bucket_key(
            block_hashes[pattern_starts + self._last_block],
            block_hashes[pattern_starts],
        )
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        pattern_starts = pattern_starts[order]
        self._contents = source.contents
        entries = (
            source.starts[pattern_starts],
            source.ends[pattern_starts + size - 1],
            source.text_of(pattern_starts),
        )
        self._entries = np.column_stack(entries).astype(np.uint32)

    def search(self, words: Words) -> Iterator[tuple[int, int, frozenset[int]]]:
        """Yield (text index, first word index, matching source text indices) for each match."""
        starts, suffix_hashes = self._stops(words)
        text_indices = words.text_of(starts)
        buckets = _bucket_key(suffix_hashes, self._block_hashes(words, starts))
        bucket_starts = np.searchsorted(self._buckets, buckets, "left")
        bucket_ends = np.searchsorted(self._buckets, buckets, "right")
        is_candidate = (bucket_starts < bucket_ends) & (
            starts + self.size <= words.bounds[text_indices + 1]
        )

        @cache
        def find_sources(phrase: bytes, low: int, high: int) -> frozenset[int]:
            entries = self._entries[low:high].tolist()
            return frozenset(
                source_index
                for start, end, source_index in entries
                if self._contents[start:end] == phrase
            )

        candidates = np.column_stack(
            (text_indices, starts, bucket_starts, bucket_ends)
        )[is_candidate]
        for text_index, word_index, low, high in candidates.tolist():
            if sources := find_sources(words.phrase(word_index, self.size), low, high):
                yield text_index, word_index, sources

    def _stops(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate start positions (zero shift) and their suffix block hashes."""
        n_positions = len(words) - self.size + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        suffix_hashes = [np.zeros(0, np.uint64)]
        while len(cursors):
            block_hashes = self._block_hashes(words, cursors + self._last_block)
            shifts = self._shifts[self._slots(block_hashes)]
            candidates.append(cursors[shifts == 0])
            suffix_hashes.append(block_hashes[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates), np.concatenate(suffix_hashes)

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        word_indices = np.arange(self._block)[:, None] + starts
        hashes = words.hashes(word_indices.ravel()).reshape(word_indices.shape)
        return sequence_hashes(hashes, self._block)[0]

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return (block_hashes >> np.uint64(64 - self._bits)).view(np.int64)


def _bucket_key(suffix_hashes: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    return (suffix_hashes << _HALF_BITS) | (prefix_hashes >> _HALF_BITS)
