"""Write a corpus as Huffman-coded token ids, and read it back.

A token folder holds three Parquet tables, so that Spark commits its files on any file system:

- ``code``: the code length in ``bits`` of each ``token_id`` in use. These define the canonical code.
- ``shards``: one row per document, sorted by ``doc_id`` within and across files. ``payload`` holds
  its ``n_tokens`` codes, most significant bit first. ``checkpoints`` are the bit offsets of its
  blocks of 256 tokens, which decode independently. ``offset`` is its token offset in its ``shard``.
- ``index``: the global token offset (``shard_start``) of each shard. It is written last.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from yieldline.llm import arrays
from yieldline.llm.huffman import HuffmanCode, compute_code_lengths
from yieldline.llm.tasks import (
    make_batched_udf,
    materialize_rows,
    slices_by_size,
    whole_text,
    workspace,
)
from yieldline.llm.word_cache import BATCH_BYTES, WordCache, is_wordwise, read_tokenizer
from yieldline.sources.scratch import materialize, scratch_scope

_CODE_SCHEMA = "token_id long, bits long"
_ENCODED_SCHEMA = "n_tokens long, checkpoints array<long>, payload binary"
_SHARD_SCHEMA = f"doc_id long, {_ENCODED_SCHEMA}, shard int, offset long"
_INDEX_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 20,
) -> None:
    """Write the token ids of each text, followed by ``end_id``, to a new token folder.

    Texts are tokenized once, by the ``tokenizers`` library. The Huffman code is built from token
    frequencies, so the driver collects at most one count per vocabulary id. Documents are encoded
    before sorting, so only compressed bytes are shuffled. Each shuffle partition becomes a shard.

    A null or empty text produces only ``end_id``. Every row is written: null ``doc_id`` values sort
    first, and duplicates are ordered by payload hash so that a hot key can span several shards.
    """
    spark = docs_df.sparkSession
    encoder = spark.sparkContext.broadcast(
        _Encoder(read_tokenizer(spark, tokenizer_path), end_id)
    )
    id_type = encoder.value.id_type
    n_ids = encoder.value.n_ids

    def tokenize(texts: pa.Array) -> pa.BinaryArray:
        return encoder.value.encode(texts)

    with workspace(spark) as outer_scope:
        with scratch_scope(spark):
            ids_col = make_batched_udf(spark, tokenize, "binary", BATCH_BYTES)(
                whole_text()
            )
            tokenized_df = materialize(
                docs_df.select(col("doc_id").cast("long"), ids_col.alias("ids"))
            )
            code_lengths = compute_code_lengths(
                _count_ids(tokenized_df, id_type, n_ids), max_code_bits
            )
            encoded_df = materialize_rows(
                _compress(tokenized_df, id_type, HuffmanCode(code_lengths)),
                within=outer_scope,
            )
        used_ids = np.flatnonzero(code_lengths)
        code_df = spark.createDataFrame(
            pa.table({"token_id": used_ids, "bits": code_lengths[used_ids]}),
            _CODE_SCHEMA,
        )
        code_df.coalesce(1).write.parquet(f"{output_dir}/code")

        sort_keys = "doc_id", xxhash64("payload")
        (
            encoded_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys, "payload", "n_tokens")
            .withColumn("shard", spark_partition_id())
            .mapInArrow(_with_offsets, _SHARD_SCHEMA)
            .write.parquet(f"{output_dir}/shards", compression="none")
        )

    by_shard = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{output_dir}/shards")
        .groupBy("shard")
    )
    cumulative_tokens = F.sum(F.sum("n_tokens")).over(Window.orderBy("shard"))
    index_df = by_shard.agg(
        (cumulative_tokens - F.sum("n_tokens")).alias("shard_start")
    )
    index_df.write.parquet(f"{output_dir}/index")


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    lengths_by_id = dict(
        spark.read.schema(_CODE_SCHEMA).parquet(f"{input_dir}/code").collect()
    )
    code_lengths = np.zeros(max(lengths_by_id, default=0) + 1, np.uint8)
    code_lengths[list(lengths_by_id)] = list(lengths_by_id.values())
    code = HuffmanCode(code_lengths)

    def decompress(
        payloads: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        counts = n_tokens.to_numpy()
        ids = code.decode(payloads, checkpoints, counts).astype("<i4", copy=False)
        return (arrays.binaries_of if as_bytes else arrays.lists_of)(
            ids, arrays.sizes_to_offsets(counts)
        )

    decompress_udf = make_batched_udf(
        spark, decompress, "binary" if as_bytes else "array<int>"
    )
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{input_dir}/shards")
    return shards_df.join(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index"), "shard"
    ).select(
        "doc_id",
        (col("shard_start") + col("offset")).alias("start"),
        "n_tokens",
        decompress_udf("payload", "checkpoints", "n_tokens").alias("ids"),
    )


class _Encoder:
    """A ``tokenizers`` wrapper that caches token ids per word when that gives the same result."""

    # Words are tokenized in groups joined by this separator, which halves the cost per word.
    _MARK = "~"
    _GROUP_WORDS = 64

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = is_wordwise(tokenizer_json)
        self._end_id = end_id
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.n_ids - 1).newbyteorder("<")
        self._spellings, self._ends_word = {}, np.zeros(self.n_ids, bool)
        if self._wordwise and (word_suffix := _end_of_word_suffix(tokenizer_json)):
            self._spellings = _letter_encodings(self._tokenizer)
            for token, token_id in self._tokenizer.get_vocab().items():
                self._ends_word[token_id] = token.endswith(word_suffix)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text followed by the end id, packed as ``id_type``."""
        ids = (
            self._cache.encode(texts)
            if self._wordwise
            else self._each(texts.to_pylist())
        )
        offsets = arrays.get_list_offsets(ids)
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(self.id_type), offsets[1:], self._end_id
        )
        return arrays.binaries_of(terminated_ids, offsets + np.arange(len(offsets)))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._new_words, self.id_type)

    @cached_property
    def _model(self) -> Tokenizer:
        """A tokenizer that only splits on whitespace and runs the model, for preprocessed words."""
        model = Tokenizer(self._tokenizer.model)
        model.pre_tokenizer = WhitespaceSplit()
        return model

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, texts), pa.list_(pa.int32()))

    def _groups(self, words: list[str]) -> Iterator[list[str]]:
        return (
            words[i : i + self._GROUP_WORDS]
            for i in range(0, len(words), self._GROUP_WORDS)
        )

    def _new_words(self, words: list[str]) -> pa.ListArray:
        """Tokenize uncached words.

        Letter-only words skip normalization and pre-tokenization, which cost more than the model.
        """
        letters = frozenset(map(chr, self._spellings))
        word_array = np.array(words, object)
        is_alpha = np.fromiter(map(letters.issuperset, words), bool, len(words))
        ids = self._of_letters(word_array[is_alpha].tolist()), self._in_groups(
            word_array[~is_alpha].tolist()
        )
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays(ids).take(indices)

    def _of_letters(self, words: list[str]) -> pa.ListArray:
        normalized = (
            " ".join(group).translate(self._spellings) for group in self._groups(words)
        )
        encoded = (self._model.encode_batch_fast([text])[0].ids for text in normalized)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._each(words)
        return arrays.lists_of(ids, np.append(0, word_ends))

    def _in_groups(self, words: list[str]) -> pa.ListArray:
        delimited_groups = (
            f" {self._MARK} ".join([*group, ""]) for group in self._groups(words)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, delimited_groups)), np.int32
        )
        candidate_positions = np.flatnonzero(np.isin(ids, self._ids(self._MARK)))

        # A word containing the separator may also produce its id; those are not word boundaries.
        embedded_counts = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            if self._MARK in word:
                embedded_counts[i] = np.isin(
                    self._ids(word), self._ids(self._MARK)
                ).sum()
        if len(candidate_positions) != len(words) + embedded_counts.sum():
            return self._each(words)
        separator_positions = candidate_positions[np.cumsum(embedded_counts + 1) - 1]
        offsets = np.append(0, separator_positions - np.arange(len(words)))
        return arrays.lists_of(np.delete(ids, separator_positions), offsets)


def _end_of_word_suffix(tokenizer_json: str) -> str | None:
    """Return the end-of-word suffix if every pre-tokenizer after the first is ``ByteLevel``."""
    config = json.loads(tokenizer_json)
    later_steps = config["pre_tokenizer"].get("pretokenizers", [])[1:]
    if any(step["type"] != "ByteLevel" for step in later_steps):
        return None
    return config["model"].get("end_of_word_suffix")


def _letter_encodings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map cased letters to their normalized, pre-tokenized form in a wordwise tokenizer.

    Letters that split a word are omitted. Cased letters never compose with one another, so the
    mapping holds in any word made up of them.
    """
    encodings = {}
    for code_point in range(0x10000):
        if unicodedata.category(chr(code_point)) in ("Ll", "Lu"):
            word = tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
            (piece, _), *other_pieces = tokenizer.pre_tokenizer.pre_tokenize_str(word)
            if not other_pieces and piece[0] == piece[-1] == "a":
                encodings[code_point] = piece[1:-1]
    return encodings


def _count_ids(tokenized_df: DataFrame, id_type: np.dtype, n_ids: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for row_slice in slices_by_size(batch["ids"], 1 << 20):
                ids = np.frombuffer(
                    arrays.flatten_bytes(batch["ids"][row_slice])[0], id_type
                )
                counts += np.bincount(ids, minlength=n_ids)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = dict(partial_counts_df.groupBy("token_id").sum("n").collect())
    return np.array([totals.get(token_id, 0) for token_id in range(n_ids)])


def _compress(
    tokenized_df: DataFrame, id_type: np.dtype, code: HuffmanCode
) -> DataFrame:
    def compress(packed_ids: pa.Array) -> pa.StructArray:
        contents, byte_offsets = arrays.flatten_bytes(packed_ids)
        offsets = byte_offsets // id_type.itemsize
        payloads, checkpoints = code.encode(
            np.frombuffer(contents, id_type).astype(int), offsets
        )
        return arrays.make_struct_array(
            n_tokens=np.diff(offsets), checkpoints=checkpoints, payload=payloads
        )

    encoded_col = make_batched_udf(
        tokenized_df.sparkSession, compress, _ENCODED_SCHEMA, 1 << 18
    )("ids")
    return tokenized_df.select("doc_id", encoded_col.alias("coded")).select(
        "doc_id", "coded.*"
    )


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + arrays.sizes_to_offsets(batch["n_tokens"].to_numpy())
        base_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
