"""Length-limited canonical Huffman coding with table-based decoding of independent blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from yieldline.llm import arrays

BLOCK_TOKENS = 256

# A code must fit into a 32-bit window at any bit offset within a byte.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate((leaves, packages))
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id ``lengths``. Codes are ordered by length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._in_order].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        padded_codes = arrays.sizes_to_offsets(self._spans)[:-1].astype(np.uint64)
        self._left_aligned[self._in_order] = padded_codes << np.uint64(64 - self._width)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Encode each list, returning its byte-padded payload and the bit offsets of its blocks."""
        counts = np.diff(bounds)
        unpadded = arrays.sizes_to_offsets(self.lengths[ids])
        byte_bounds = arrays.sizes_to_offsets((np.diff(unpadded[bounds]) + 7) // 8)
        positions = unpadded[:-1] + np.repeat(
            (8 * byte_bounds - unpadded[bounds])[:-1], counts
        )

        # Use a 64-bit buffer per 32-bit word, because a code may spill into the next word.
        buffers = np.zeros(byte_bounds[-1] // 4 + 1, np.uint64)
        word_indices = positions >> 5
        offsets = (positions & 31).view(np.uint64)
        starts = np.flatnonzero(np.diff(word_indices, prepend=-1) > 0)
        buffers[word_indices[starts]] = np.add.reduceat(
            self._left_aligned[ids] >> offsets, starts
        )
        words = (buffers >> np.uint64(32)).astype(np.uint32)
        words[1:] |= buffers[:-1].astype(np.uint32)
        payloads = arrays.binaries_of(words.astype(">u4").view(np.uint8), byte_bounds)

        n_blocks = -(-counts // BLOCK_TOKENS)
        list_start = np.repeat(bounds[:-1], n_blocks)
        block_start = list_start + BLOCK_TOKENS * arrays.concat_ranges(0, n_blocks)
        checkpoints = unpadded[block_start] - unpadded[list_start]
        return payloads, arrays.lists_of(checkpoints, arrays.sizes_to_offsets(n_blocks))

    def decode(
        self, payloads: pa.Array, checkpoints: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        """Decode complete payloads into one flat array of ids."""
        data, byte_bounds = arrays.flatten_bytes(payloads)
        n_blocks = np.diff(arrays.get_list_offsets(checkpoints))
        offsets = (
            np.repeat(8 * byte_bounds[:-1], n_blocks) + checkpoints.flatten().to_numpy()
        )
        remaining = np.repeat(counts, n_blocks) - BLOCK_TOKENS * arrays.concat_ranges(
            0, n_blocks
        )
        return self.decode_blocks(data, offsets, np.minimum(remaining, BLOCK_TOKENS))

    def decode_blocks(
        self, data: bytes, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets, advancing all blocks one token per step."""
        n_steps = int(sizes.max(initial=0))
        windows = arrays.sliding_integers(data + bytes(3 * n_steps), ">u4").astype(
            np.int64
        )
        entries = np.empty((n_steps, len(offsets)), np.int32)
        cursors = offsets.astype(np.int64)
        for step in range(n_steps):
            lookahead = windows[cursors >> 3] >> (32 - self._width - (cursors & 7))
            entries[step] = self._table[lookahead & ((1 << self._width) - 1)]
            cursors += entries[step] & 31
        return entries.T[np.arange(n_steps) < sizes[:, None]] >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from lookahead bits to token id, with the code length in the low 5 bits."""
        entries = (self._in_order << 5) | self.lengths[self._in_order]
        return np.resize(np.repeat(entries, self._spans), 1 << self._width).astype(
            np.int32
        )
