"""Turn a raw ``documents`` table into token ids for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous stage. All stages except the last preserve the
input schema and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from yieldline.llm.decontamination import flag_contamination
from yieldline.llm.jobs import encode_with_digests, read_table
from yieldline.llm.line_dedup import drop_repeated_lines
from yieldline.llm.near_duplicates import drop_near_duplicates
from yieldline.llm.quality import apply_quality_rules
from yieldline.llm.spreading import repartition_if_needed
from yieldline.llm.tasks import materialize_rows, workspace
from yieldline.session import start_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts."""
    evaluated_df = apply_quality_rules(_pack_rows(docs))
    return _unpack_rows(evaluated_df.filter("kept"), col("clean_text"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents. Documents left empty are retained."""
    return _unpack_rows(drop_repeated_lines(_pack_rows(docs)), col("kept_text"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table in ``sf_dir``."""
    flagged_df = flag_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = repartition_if_needed(read_table(spark, sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as stage_workspace:
        for _, stage in filter_stages:
            docs = materialize_rows(stage(spark, docs, sf_dir), within=stage_workspace)
        return materialize_rows(final_stage(spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unpack_rows(packed_df: DataFrame, text: Column) -> DataFrame:
    row = col("row").withField("text", text)
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text).cast("long"))
    return packed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(start_session(), corpus).write.parquet(output)
