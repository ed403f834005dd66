"""Test BPE encoding and token files against the tokenizers library."""

import os
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)
from yieldline.llm import arrays
from yieldline.llm.bpe import BpeCodec, decode_ids, encode_texts
from yieldline.llm.huffman import BLOCK_TOKENS, HuffmanCode, compute_code_lengths
from yieldline.llm.token_files import _Encoder, read_token_files, write_token_files

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "The",
    "J",
    "\u030c",
    ",",
    "~",
    " ",
    "\n",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "".join(TEXT_FRAGMENTS),
    "~ a~b ~~ Word, word.",
    "ab" * 5_000,
    generate_prose(3_000, 1),
]
CASED_TEXT_STRATEGY = st.text(st.characters(categories=("Ll", "Lu")))


def get_tokenizer_path(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def library(name):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@pytest.fixture(scope="module")
def codec(name):
    return BpeCodec(get_tokenizer_path(name).read_text())


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_codec_matches_library_on_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_library(library, text) for text in texts]
    assert codec.decode(ids).to_pylist() == library.decode_batch(ids.to_pylist(), False)


@pytest.fixture(scope="module")
def encoder(name):
    return _Encoder(get_tokenizer_path(name).read_text(), 1)


def encode_and_unpack_ids(encoder, texts):
    packed = encoder.encode(pa.array(texts)).to_pylist()
    return [np.frombuffer(buffer, encoder.id_type).tolist() for buffer in packed]


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text() | CASED_TEXT_STRATEGY | st.sampled_from(TEXT_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_file_encoder_matches_library_on_arbitrary_text(encoder, library, texts):
    assert encode_and_unpack_ids(encoder, texts) == [
        encode_with_library(library, text) + [1] for text in texts
    ]


def test_unicode_in_words_and_before_punctuation_matches_library(
    codec, encoder, library
):
    characters = map(
        chr, (*range(0x2E00), *range(0xA640, 0xAC00), *range(0xFB00, 0x10000))
    )
    texts = [f"{c} A{c} {c}{c}z o{c}. {c}!? {c * 8}" for c in characters]
    expected = [encode_with_library(library, text) for text in texts]
    for _ in ("new words", "remembered words"):
        assert codec.encode(pa.array(texts)).to_pylist() == expected
        assert encode_and_unpack_ids(encoder, texts) == [ids + [1] for ids in expected]


def test_alphabetic_words_skip_normalization_and_pretokenization(monkeypatch):
    encoder = _Encoder(get_tokenizer_path(TOKENIZER_FILES[0]).read_text(), 1)
    slow_path_inputs = []
    encode_slow_path = encoder._ids
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda text: slow_path_inputs.append(text) or encode_slow_path(text),
    )
    text = "Élan, café. Straße ΟΔΟΣ слово! plain WORDS incomprehensibilities it's 42"
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILES[0])))
    assert encode_and_unpack_ids(encoder, [text]) == [
        encode_with_library(tokenizer, text) + [1]
    ]
    assert set(" ".join(slow_path_inputs).split()) == {",", ".", "!", "it's", "42", "~"}


def test_forced_splits_occur_only_at_byte_boundaries_no_token_spans(codec):
    assert codec.forced_cuts(np.frombuffer("the漢".encode(), np.uint8)).tolist()[
        :1
    ] == [3]


def test_documents_are_encoded_and_decoded(spark, name, library):
    encoded_df = encode_texts(create_documents_df(spark, TEXTS), name)
    for text, row in zip(
        TEXTS, collect_sorted_by_id(decode_ids(encoded_df, name)), strict=True
    ):
        assert row["ids"] == encode_with_library(library, text)
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.sql("VALUES (NULL), (array(-1, NULL, 64, 999999)) AS lists (ids)")
    assert values(decode_ids(ids_df, TOKENIZER_FILES[1]), "decoded") == ["", "a"]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 2, 5, 13, 40])
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = compute_code_lengths(np.append(counts, 0), max_bits)
    assert lengths[-1] == 0 and lengths[:-1].tolist() in decodable.tolist()
    assert lengths[:-1] @ counts == (decodable @ counts).min()


def test_huffman_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    payloads, _ = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert payloads.to_pylist() == [bytes([0b0_10_110_11, 0b1_0000000])]


def test_blocks_decode_independently_and_in_batch():
    counts = np.array([1, BLOCK_TOKENS, 0, 3 * BLOCK_TOKENS + 1])
    ids = np.random.default_rng(0).integers(40, size=counts.sum())
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 24))
    payloads, checkpoints = code.encode(ids, arrays.sizes_to_offsets(counts))
    assert code.decode(payloads, checkpoints, counts).tolist() == ids.tolist()
    third_block = np.array([checkpoints[3][2].as_py()]), np.array([BLOCK_TOKENS])
    decoded_block = code.decode_blocks(payloads[3].as_py(), *third_block)
    assert decoded_block.tolist() == ids[-BLOCK_TOKENS - 1 : -1].tolist()


def test_token_files_contain_all_rows_sorted_by_id(
    spark, configure, tmp_path, name, library
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*zip(range(50, -50, -7), TEXTS), (None, "no id"), (9, "twin"), (9, "twin")]
    ids, texts = zip(*rows)
    write_token_files(
        create_documents_df(spark, texts, ids), str(tmp_path), name, 1, max_code_bits=12
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    tokens = [encode_with_library(library, text) + [1] for _, text in rows]
    starts = accumulate(map(len, tokens), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, starts, tokens)
    ]
    assert values(read_token_files(spark, str(tmp_path)).orderBy("start")) == expected
    files = sorted(tmp_path.glob("shards/*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_ids == [row[0] for row in rows]


def test_null_doc_ids_do_not_cause_shard_skew(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_prose(8, seed) for seed in range(300)]
    write_token_files(
        create_documents_df(spark, texts, [None] * len(texts)),
        str(tmp_path),
        TOKENIZER_FILES[0],
        1,
    )
    shard_sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("shards/*.parquet")
    ]
    assert sum(shard_sizes) == 300 and max(shard_sizes) < 150
    tokens_df = read_token_files(spark, str(tmp_path)).orderBy("start")
    starts, counts = zip(*values(tokens_df, "start", "n_tokens"))
    assert starts == tuple(accumulate(counts[:-1], initial=0))


def test_single_token_corpus_round_trips(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [None]),
        str(tmp_path),
        TOKENIZER_FILES[0],
        end_id=70_000,
    )
    (row,) = collect_records(read_token_files(spark, str(tmp_path), as_bytes=True))
    assert row["ids"] == (70_000).to_bytes(4, "little")
