"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldline.llm import arrays

SHINGLE_WORDS = 5

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


def _ascii_other_than(characters: str) -> str:
    return "".join(
        chr(code_point)
        for code_point in range(128)
        if chr(code_point) not in characters
    )


# Byte translation tables that map separators to spaces. All but the first also lowercase A-Z.
CASE_SENSITIVE = _build_translation_table(string.whitespace, fold_case=False)
CASE_FOLDED = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    _ascii_other_than(string.ascii_letters + string.digits), fold_case=True
)
ALPHABETIC = _build_translation_table(
    _ascii_other_than(string.ascii_letters), fold_case=True
)


class Words:
    """The words of ``texts``, indexed consecutively across the batch.

    Word ``i`` is ``contents[starts[i]:ends[i]]``. Text ``j`` begins at byte ``text_bounds[j]`` and
    contains the words from ``bounds[j]`` (inclusive) to ``bounds[j + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        text_bytes, self.text_bounds = arrays.flatten_bytes(
            pc.binary_join_element_wise(texts, "", " ")
        )
        self.contents = text_bytes.translate(translation_table)
        self.starts, self.ends = arrays.find_true_runs(
            np.frombuffer(self.contents, np.uint8) != _SPACE
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self._eight_bytes = arrays.sliding_integers(self.contents, "<u8")

    def __len__(self) -> int:
        return len(self.starts)

    def phrase(self, start: int, size: int) -> bytes:
        """Return ``size`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.contents[self.starts[start] : self.ends[start + size - 1]].split()
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        mask = self.contents.translate(
            bytes(byte in byte_values for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, self.text_bounds))

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, computed in eight-byte chunks."""
        starts = self.starts[word_indices]
        ends = self.ends[word_indices]
        sizes = ends - starts
        hashes = arrays.rehash(self._leading_bytes(starts, sizes), sizes)
        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        chunk_words = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * arrays.concat_ranges(1, n_extra_chunks)
        chunks = self._leading_bytes(
            starts[chunk_words] + chunk_offsets, sizes[chunk_words] - chunk_offsets
        )
        np.add.at(
            hashes, chunk_words, arrays.rehash(arrays.mix64(chunks), chunk_offsets)
        )
        return hashes

    def _leading_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes along the first axis."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= arrays.GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return arrays.mix64(combined)


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles, and their offsets per text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    shingle_starts = arrays.concat_ranges(bounds[:-1], counts)
    return sequence_hashes(hashes, size)[shingle_starts], arrays.sizes_to_offsets(
        counts
    )
