"""Minimal perfect hashing of 128-bit keys using about three bits per key (Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np

from yieldline.llm import arrays

_POSITIONS_PER_KEY = 2


class PerfectHash:
    """Maps a fixed set of keys to consecutive slots. Keys are rows of two ``uint64`` values.

    Each level is a bit array. A key sets its bit in the first level where it collides with no other
    remaining key, and its slot is that bit's rank (the number of set bits before it).
    """

    def __init__(self, bits: bytes, level_sizes: list[int]) -> None:
        self.bits, self.level_sizes = bits, level_sizes
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = arrays.sizes_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for ``keys``, which must be distinct."""
        levels: list[bytes] = []
        while len(keys):
            size = 64 * (_POSITIONS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_positions(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").tobytes())
            keys = keys[~is_singleton[positions]]
        return cls(b"".join(levels), [8 * len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            word_idx, bit_idx = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = self._words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits.view(np.int64) < 0
            rank = self._set_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = arrays.mix64(keys[:, 0] + arrays.rehash(keys[:, 1], level))
    return (hashes % np.uint64(size)).view(np.int64)
