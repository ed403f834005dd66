"""Tests for the jobs and the pipeline on sample tables, edge-case rows and empty input."""

import hashlib
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_records, values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_words,
    generate_prose,
)
from yieldline.llm import jobs, statements
from yieldline.llm.jobs import JOBS
from yieldline.llm.tasks import materialize_rows

FOOTER = generate_prose(8, 1)
QUESTION = generate_prose(16, 2)
ROWS = [
    (1, f"Home | Shop | About\n{generate_prose(160, 3)}\n{FOOTER}"),
    (2, f"{replace_words(generate_prose(160, 3), 50)}\n{FOOTER}"),
    (3, f"{generate_prose(40, 4)} {QUESTION}"),
    (4, f"{generate_prose(40, 5)}\n{FOOTER}"),
    (5, generate_prose(40, 6)),
    (5, generate_prose(40, 6)),
    (6, generate_prose(40_000, 7)),
    (None, generate_prose(40, 8)),
    *enumerate(EDGE_CASE_TEXTS, 10),
]


def save(data_dir, rows):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([text and "aa" for _, text in rows], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.repeat("mine", len(rows))),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    items = pa.table({"item_id": [7], "text": [QUESTION]})
    pq.write_table(items[: len(rows)], data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return save(tmp_path_factory.mktemp("odd"), ROWS)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return save(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def results(spark, odd, empty):
    def run_job(job, data_dir):
        return collect_records(job(spark.newSession(), data_dir))

    runs = [
        (corpus_pipeline.run, empty),
        *((job, data_dir) for job in JOBS for data_dir in (odd, empty)),
    ]
    with ThreadPoolExecutor(4) as pool:
        return {args: pool.submit(run_job, *args) for args in runs}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row(results, odd, empty, job):
    doc_id_counts = Counter(row["doc_id"] for row in results[job, odd].result())
    assert doc_id_counts == Counter(doc_id for doc_id, _ in ROWS)
    assert results[job, empty].result() == []


def test_token_digests_match_reference_tokenizer(results, odd, library):
    def get_result_row(job):
        return next(row for row in results[job, odd].result() if row["doc_id"] == 1)

    ids = library.encode(ROWS[0][1], add_special_tokens=False).ids
    texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    assert tuple(get_result_row(jobs.bpe_round_trip).values()) == (
        1,
        len(ids),
        *digests,
    )
    assert get_result_row(jobs.token_output)["ids_crc32"] == zlib.crc32(
        np.array([*ids, 1], "<u4")
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.decontamination, statements.DECONTAMINATION_SQL),
        (jobs.line_dedup, statements.LINE_DEDUP_SQL),
    ],
    ids=["decontamination", "line_dedup"],
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    assert sorted(values(job(spark, str(data_dir)))) == sorted(
        connection.sql(statement).fetchall()
    )


def test_each_stage_consumes_previous_stage_output(spark, odd, library):
    docs, doc_ids_by_stage = jobs.read_table(spark, odd, "documents"), {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        schema, docs = docs.dtypes, materialize_rows(stage(spark, docs, odd))
        doc_ids_by_stage[name] = [row["doc_id"] for row in collect_sorted_by_id(docs)]
        assert docs.dtypes == schema
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 3, 4, 5, 5, 6, 16],
        "line_dedup": [None, 1, 2, 3, 4, 5, 5, 6, 16],
        "near_dedup": [None, 1, 3, 4, 5, 6, 16],
        "decontamination": [None, 1, 4, 5, 6, 16],
    }

    rows = {row["doc_id"]: row for row in collect_records(docs)}
    assert (rows[1]["text"], rows[4]["text"]) == (generate_prose(160, 3), ROWS[3][1])
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())
    assert {row[name] for row in rows.values() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
    encoded = dict(values(encode(spark, docs, odd), "doc_id", "ids"))
    assert encoded.keys() == rows.keys()
    assert (
        encoded[1]
        == library.encode(generate_prose(160, 3), add_special_tokens=False).ids
    )
