"""Cache token ids per word, for tokenizers that encode each word independently."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from yieldline.llm import arrays
from yieldline.sources.files import Files

# Larger than other batch sizes, because the cache misses of a batch are tokenized together.
BATCH_BYTES = 2 << 20

# Tokenizer pipeline steps whose effects never cross ASCII whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PUNCTUATION = ".,!?;:#$%&*"
_IS_SPACE, _IS_MARK = (
    bytes(chr(byte) in characters for byte in range(256))
    for characters in (string.whitespace, _PUNCTUATION)
)

# Whether a byte pair ends in a letter that stays a letter after normalization and lowercasing.
_ENDS_IN_LETTER = np.zeros((256, 256), bool)
_LETTERS = [
    unicodedata.normalize("NFC", chr(code_point)).lower().isalpha()
    for code_point in range(0x800)
]
_ENDS_IN_LETTER[:, :0x80] = _LETTERS[:0x80]
_ENDS_IN_LETTER[0xC2:0xE0, 0x80:0xC0] = np.reshape(_LETTERS[0x80:], (-1, 0x40))

_SLOT_BITS = 21
_SLOT_BYTES = 16
_SLOT_IDS = 8

# Masks selecting the slot bytes that a word occupies, indexed by word length.
_SLOT_MASKS = (0xFF * np.tri(_SLOT_BYTES + 1, _SLOT_BYTES, -1, np.uint8)).view(
    np.uint64
)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read the JSON of a tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``."""
    if "/" not in path:
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{path}"
    return Files(spark, path).read_text(path)


def is_wordwise(tokenizer_json: str) -> bool:
    """Return whether the tokenizer lowercases and always splits at whitespace and after letter runs."""
    config = json.loads(tokenizer_json)
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        {"type": "Lowercase"} in steps
        and all(step in _WORDWISE_NORMALIZERS for step in steps)
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
        == _SPACE_DROPPING_SPLIT
        and set("".join(added_tokens)).isdisjoint(string.whitespace + _PUNCTUATION)
        and not any(token[0].isalpha() for token in added_tokens)
    )


def gather_and_concat_ids(
    ids: pa.ListArray, indices: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Gather id lists by ``indices``, which may repeat, and concatenate between adjacent ``bounds``."""
    gathered = ids.take(indices)
    return arrays.lists_of(
        gathered.flatten(), arrays.get_list_offsets(gathered)[bounds]
    )


class WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words, local to a Python worker.

    Each slot stores the word's bytes as its key, so results never depend on the cache's contents.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], id_type: np.dtype
    ) -> None:
        self._encode = encode
        self._words = np.zeros((1 << _SLOT_BITS, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((1 << _SLOT_BITS, _SLOT_IDS), id_type)
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        text_bytes, starts, sizes, part_offsets = _split_word_parts(texts)
        keys = _cache_keys(text_bytes, starts, sizes)
        hashes = arrays.mix64(keys[:, 0] * arrays.GOLDEN_RATIO_64 + keys[:, 1])
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        key_diffs = self._words.take(slots, axis=0) ^ keys
        misses = np.flatnonzero((key_diffs[:, 0] | key_diffs[:, 1]) != 0)

        contents = text_bytes[arrays.concat_ranges(starts[misses], sizes[misses])]
        words = arrays.binaries_of(
            contents, arrays.sizes_to_offsets(sizes[misses])
        ).view(pa.string())
        words = words.dictionary_encode()
        miss_ids = self._encode(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        miss_ids = miss_ids.take(words.indices)

        # Read the cached ids from every word's slot, then overwrite those of the cache misses.
        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = np.diff(arrays.get_list_offsets(miss_ids))
        offsets = arrays.sizes_to_offsets(counts)
        ids = self._ids.take(
            arrays.concat_ranges(_SLOT_IDS * slots, counts), mode="clip"
        ).astype(np.int32)
        ids[arrays.concat_ranges(offsets[misses], counts[misses])] = miss_ids.flatten()
        self._remember(slots[misses], keys[misses], sizes[misses], miss_ids)
        return arrays.lists_of(ids, offsets[part_offsets])

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, sizes: np.ndarray, ids: pa.ListArray
    ) -> None:
        counts = np.diff(arrays.get_list_offsets(ids))
        cacheable = np.flatnonzero((sizes < _SLOT_BYTES) & (counts <= _SLOT_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_indices]
        self._words[slots], self._counts[slots] = keys[to_insert], counts[to_insert]
        flat_indices = arrays.concat_ranges(_SLOT_IDS * slots, counts[to_insert])
        self._ids.reshape(-1)[flat_indices] = ids.take(to_insert).flatten()


def _split_word_parts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into word parts, so that "Word," and "word." share a cache entry.

    Returns the byte buffer, the start and size of each part, and each text's offset into the parts.
    A leading capital is lowercased only before an ASCII byte, as a combining mark might compose
    differently.
    """
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    contents, offsets = arrays.flatten_bytes(padded_texts)
    contents += b" " * _SLOT_BYTES
    text_bytes = np.frombuffer(contents, np.uint8).copy()
    is_space, is_punct = (
        np.frombuffer(contents.translate(table), bool)
        for table in (_IS_SPACE, _IS_MARK)
    )
    follows_space = np.append(True, is_space[:-1])
    is_start = follows_space > is_space
    is_end = follows_space < is_space
    punct_positions = np.flatnonzero(is_punct)
    split_points = punct_positions[
        _ENDS_IN_LETTER[
            text_bytes[punct_positions - 2], text_bytes[punct_positions - 1]
        ]
    ]
    is_start[split_points] = is_end[split_points] = True
    starts = np.flatnonzero(is_start)
    first_bytes = text_bytes.take(starts)
    uppercase_starts = starts[(first_bytes >= ord("A")) & (first_bytes <= ord("Z"))]
    text_bytes[uppercase_starts[text_bytes[uppercase_starts + 1] < 128]] |= 0x20
    return (
        text_bytes,
        starts,
        np.flatnonzero(is_end) - starts,
        np.searchsorted(starts, offsets),
    )


def _cache_keys(
    text_bytes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build a fixed-width cache key from each word's leading bytes and size."""
    sizes = np.minimum(sizes, _SLOT_BYTES)
    windows = np.ndarray(
        len(text_bytes) - _SLOT_BYTES, f"V{_SLOT_BYTES}", text_bytes, strides=(1,)
    )
    keys = windows[starts].view(np.uint64).reshape(-1, _SLOT_BYTES // 8)
    keys &= _SLOT_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes
    return keys
