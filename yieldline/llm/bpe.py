"""Byte-pair encoding (BPE) and decoding, using forced token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Text is split
between all such bytes, the fragments are merged independently, and their ids are concatenated.
The ``tokenizers`` library supplies only the normaliser and pre-tokenizer set in the tokenizer file.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer

from yieldline.llm import arrays
from yieldline.llm.merges import GAP, MergeTable
from yieldline.llm.tasks import (
    make_batched_udf,
    ship_library,
    whole_text,
    with_struct_fields,
)
from yieldline.llm.word_cache import (
    BATCH_BYTES,
    WordCache,
    is_wordwise,
    read_tokenizer,
    gather_and_concat_ids,
)

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_CHAR = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]
_CODEPOINT_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)
}


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Tokenize each text into an ``ids`` column using the byte-level BPE file ``tokenizer``.

    The ids match the output of the ``tokenizers`` library without added special tokens, truncation
    or padding. If ``decode`` is set, the same pass adds a ``decoded`` column. Rows are encoded
    independently with no shuffle. Null or empty text produces an empty array.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(BpeCodec(read_tokenizer(spark, tokenizer)))

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        return arrays.make_struct_array(
            ids=ids, **({"decoded": codec.value.decode(ids)} if decode else {})
        )

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_struct_fields(
        docs, make_batched_udf(spark, encode, schema, BATCH_BYTES)(whole_text())
    )


def decode_ids(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    spark = df.sparkSession
    ship_library(spark)
    codec = spark.sparkContext.broadcast(BpeCodec(read_tokenizer(spark, tokenizer)))

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, codec.value.size - 1)
    )
    return df.withColumn(
        "decoded", decode(coalesce(valid_ids, array()).cast("array<int>"))
    )


class BpeCodec:
    """Byte-level BPE encoder and decoder that supports an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer(config)
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._wordwise = is_wordwise(tokenizer_json)
        self._preparation = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_symbols = np.array([vocabulary[c] for c in _BYTE_TO_CHAR])
        self._final_symbols = np.array(
            [vocabulary[c + word_suffix] for c in _BYTE_TO_CHAR]
        )

        data, bounds = _concat_bytes(
            [token.removesuffix(word_suffix) for token in vocabulary]
        )
        inner_positions = np.setdiff1d(np.arange(len(data)), bounds)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[data[inner_positions - 1], data[inner_positions]] = True

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self.size = max(id_to_token) + 1
        tokens = [id_to_token.get(token_id, "") for token_id in range(self.size)]
        self._decodes_bytes = config["decoder"] is not None
        self._tokens = pa.array(
            map(_token_to_bytes, tokens) if self._decodes_bytes else tokens
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return (
            self._cache.encode(texts)
            if self._wordwise
            else self._encode(texts.to_pylist())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Tokens are joined with spaces if no decoder is configured."""
        tokens = arrays.lists_of(
            self._tokens.take(ids.flatten()), arrays.get_list_offsets(ids)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, " ")
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets in ``data`` that no token can span."""
        return np.flatnonzero(~self._joinable[data[:-1], data[1:]]) + 1

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode, np.min_scalar_type(self.size))

    @cached_property
    def _steps(self) -> Tokenizer:
        return Tokenizer.from_str(self._preparation)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        pieces, bounds = self._split(texts)
        encoded = pa.array(pieces, pa.string()).dictionary_encode()
        return gather_and_concat_ids(
            self._encode_pieces(encoded.dictionary.to_pylist()), encoded.indices, bounds
        )

    def _split(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """Return pre-tokens and per-text offsets. Added tokens are marked with a leading space."""
        pipeline = self._steps
        normalize = (
            pipeline.normalizer.normalize_str
            if pipeline.normalizer is not None
            else str
        )
        pre_tokenize = pipeline.pre_tokenizer.pre_tokenize_str
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        split_on_added_tokens = re.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split
        pieces, bounds = [], [0]
        for text in texts:
            for part in split_on_added_tokens(text):
                if part in self._added:
                    pieces.append(f" {part}")
                else:
                    pieces += [piece for piece, _ in pre_tokenize(normalize(part))]
            bounds.append(len(pieces))
        return pieces, bounds

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        added_ids = {
            i: self._added[piece[1:]]
            for i, piece in enumerate(pieces)
            if piece[0] == " "
        }
        data, bounds = _concat_bytes(
            [" " if piece[0] == " " else piece for piece in pieces]
        )
        symbols = self._inner_symbols[data]
        last_indices = bounds[1:] - 1
        symbols[last_indices] = self._final_symbols[data[last_indices]]
        symbols[last_indices[list(added_ids)]] = list(added_ids.values())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[self.forced_cuts(data)] = True
        tokens = self._merges.merge(symbols, np.flatnonzero(is_boundary))
        is_token = tokens != GAP
        return arrays.lists_of(
            tokens[is_token].astype(np.int32), arrays.sizes_to_offsets(is_token)[bounds]
        )


def _concat_bytes(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = "".join(pieces).translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
    return np.frombuffer(data, np.uint8), arrays.sizes_to_offsets(
        list(map(len, pieces))
    )


def _token_to_bytes(token: str) -> bytes:
    if all(ord(character) in _CODEPOINT_TO_BYTE for character in token):
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
    return token.encode()


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
