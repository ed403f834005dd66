"""Run each corpus operator on a directory's ``documents`` table and return per-document results.

Large outputs are reported as digests, so two runs can be compared without storing the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from yieldline.llm.bpe import encode_texts
from yieldline.llm.decontamination import flag_contamination
from yieldline.llm.language import fit_language_model, identify_language
from yieldline.llm.licences import fit_licence_model, scan_licences
from yieldline.llm.line_dedup import drop_repeated_lines
from yieldline.llm.near_duplicates import near_duplicate_classes
from yieldline.llm.passages import find_repeated_passages, remove_passages
from yieldline.llm.pii import find_personal_data, fit_span_model
from yieldline.llm.pii_candidates import RULE_BASED_DETECTORS, KINDS
from yieldline.llm.pii_examples import generate_synthetic_examples
from yieldline.llm.quality import apply_quality_rules
from yieldline.llm.spreading import repartition_if_needed
from yieldline.llm.token_files import read_token_files, write_token_files
from yieldline.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_with_digests(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Tokenize documents into ``ids``, with ``n_tokens`` and digests of the ids and decoded text."""
    return encode_texts(docs.select("doc_id", "text"), tokenizer, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        "ids",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(repartition_if_needed(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return encode_with_digests(
        repartition_if_needed(_read_texts(spark, data_dir)), tokenizer
    ).drop("ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are near-duplicates of passages in an earlier document."""
    docs = _read_texts(spark, data_dir)
    source_ids = sort_array(array_distinct("passages.source_id")).alias(
        "source_doc_ids"
    )
    return remove_passages(docs, find_repeated_passages(docs)).select(
        "doc_id", "n_words", "n_removed_words", source_ids, "passages", "kept_text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality from text statistics and the text left after line filtering."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text", "clean_text")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the items in the ``benchmark`` table."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence and the paragraphs that contain a licence notice."""
    docs = _read_texts(spark, data_dir)
    scanned = scan_licences(docs, fit_licence_model(docs))
    return scanned.select("doc_id", "licence_family", "licence", "findings")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_duplicate_classes(_read_texts(spark, data_dir))


def token_output(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return per-document checksums.

    If ``target`` is not set, the output directory is temporary and lasts until the application ends.
    """
    output_dir = target or create_scratch_folder(spark, "tokens")
    write_token_files(
        repartition_if_needed(_read_texts(spark, data_dir)),
        output_dir,
        tokenizer,
        end_id,
    )
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and hash the remaining text."""
    return drop_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with a count per rule-based kind."""
    model = fit_span_model(generate_synthetic_examples(spark))
    detections = find_personal_data(
        repartition_if_needed(_read_texts(spark, data_dir)), model
    )
    rule_based_kinds = [detector.kind for detector in RULE_BASED_DETECTORS]

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return detections.select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_based_kinds
        ),
        _sha256(concat_ws(",", *map(format_spans, rule_based_kinds))).alias(
            "base_sha256"
        ),
        concat_ws(",", *map(format_spans, KINDS)).alias("spans"),
    )


JOBS = (
    language_id,
    bpe_round_trip,
    substring_dedup,
    quality_rules,
    decontamination,
    licence_scan,
    near_dedup,
    token_output,
    line_dedup,
    personal_data,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
