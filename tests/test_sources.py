"""Tests for CSV sources, the warehouse and scratch folders."""

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tests.compare import values
from yieldline import Warehouse
from yieldline.schema import EXPORT_LINES, Table
from yieldline.sources import warehouse as storage
from yieldline.sources.csv_files import (
    read_records,
    restore_files,
    scan_lines,
    drop_headers,
)
from yieldline.sources.files import Files
from yieldline.sources.scratch import materialize, scratch_scope, get_shared_folder

NUMBERS = Table("numbers", {"id": "bigint"})
OTHERS = Table("others", {"id": "bigint"})
DAYS = Table("days", {"day": "date", "units": "bigint"}, key=("day",), month_of="day")


def read_sorted_rows(spark, root, table):
    return sorted(values(Warehouse(spark, root).read(table), *table.columns))


def test_record_numbers_do_not_depend_on_splits(spark, configure, tmp_path):
    lines = [f"b{i}" for i in range(500)]
    (tmp_path / "b.csv").write_text("header\r\n" + "\r\n  \r\n".join(lines))
    (tmp_path / "a 1+1%.csv").write_text("\ufeffheader\na1\n\t\nheader\n")
    (tmp_path / "B.csv.gz").write_bytes(gzip.compress(b"header\nzipped\n"))
    (tmp_path / "empty.csv").write_text("")
    expected = [
        ("B.csv.gz", "zipped"),
        *(("a 1+1%.csv", line) for line in ("a1", "\t", "header")),
    ]
    expected += [("b.csv", line) for line in lines]

    for split_bytes in ("128m", "300"):
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        result = sorted(values(read_records(spark, str(tmp_path))))
        assert result == [
            (record_no, *record) for record_no, record in enumerate(expected, 1)
        ]


def test_multipart_archive_restore_preserves_records(spark, tmp_path):
    names = ["007", "_x/y=z%20.csv", "é.csv"]
    lines = [
        (name, line_no, f' {name},"{line_no}')
        for name in names
        for line_no in range(1, 120)
    ]
    archive_df = spark.createDataFrame(lines[::-1], EXPORT_LINES.ddl)
    restore_files(archive_df, str(tmp_path / "files"), lines_per_part=10)
    result = read_records(spark, str(tmp_path / "files")).orderBy("record_no")
    assert values(result, "file_name", "line") == [
        (name, text) for name, i, text in lines if i > 1
    ]


def test_changes_become_visible_atomically_on_publish(spark, target):
    initial_writer = Warehouse(spark, target)
    initial_writer.replace({NUMBERS: spark.range(2), OTHERS: spark.range(1)})
    assert not Warehouse(spark, target).has(NUMBERS)
    initial_writer.publish()

    reader = Warehouse(spark, target)
    writer = Warehouse(spark, target)
    writer.replace({NUMBERS: spark.range(5, 6)})
    writer.append({OTHERS: spark.range(7, 8)})
    assert (
        read_sorted_rows(spark, target, NUMBERS),
        read_sorted_rows(spark, target, OTHERS),
    ) == ([0, 1], [0])
    writer.publish()
    assert (
        read_sorted_rows(spark, target, NUMBERS),
        read_sorted_rows(spark, target, OTHERS),
    ) == ([5], [0, 7])
    assert reader.read(NUMBERS).count() == 2


def test_second_concurrent_writer_fails_to_publish(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.replace({NUMBERS: spark.range(1)})
    second_writer.replace({NUMBERS: spark.range(2)})
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert read_sorted_rows(spark, target, NUMBERS) == [0]


def test_missing_table_raises_unless_using_read_or_empty(spark, target):
    warehouse = Warehouse(spark, target)
    with pytest.raises(FileNotFoundError, match="numbers"):
        warehouse.read(NUMBERS)
    assert values(warehouse.read_or_empty(NUMBERS)) == []


def test_upsert_rewrites_only_affected_partitions(spark, target):
    january = date(2026, 1, 31)
    february = date(2026, 2, 1)
    march = date(2026, 3, 1)
    warehouse = Warehouse(spark, target)
    rows = [(january, 1), (february, 2), (date(2026, 2, 2), 3), (march, 4)]
    warehouse.replace({DAYS: spark.createDataFrame(rows, DAYS.ddl)})
    original_files = set(warehouse.read(DAYS).inputFiles())

    changes = spark.createDataFrame(
        [(february, 20), (march, 0), (date(2026, 4, 1), 5)], DAYS.ddl
    )
    warehouse.upsert(DAYS, changes, delete_when=col("units") == 0)
    warehouse.publish()
    assert [units for _, units in read_sorted_rows(spark, target, DAYS)] == [
        1,
        20,
        3,
        5,
    ]
    reused_files = original_files & set(warehouse.read(DAYS).inputFiles())
    assert reused_files and all("month=2026-01" in path for path in reused_files)
    unused_partitions = [Path(folder).name for folder in warehouse.unused_folders()]
    assert unused_partitions == ["month=2026-02", "month=2026-03"]


def test_table_metadata_is_preserved_on_rewrite_and_cleared_on_replace(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.marks(NUMBERS)["batch"] = 3
    warehouse.rewrite({NUMBERS: spark.range(1)})
    warehouse.publish()
    reopened = Warehouse(spark, target)
    assert reopened.marks(NUMBERS) == {"batch": 3}
    reopened.replace({NUMBERS: spark.range(1)})
    assert reopened.marks(NUMBERS) == {}


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(path).path) for path in df.inputFiles()]

    unscoped = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped = get_input_paths(materialize(spark.range(3)))
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    assert all(path.is_relative_to(shared_dir) for path in unscoped + scoped)
    assert all(path.exists() for path in unscoped) and not any(
        path.exists() for path in scoped
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    settings = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=settings))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_blank_first_line_is_treated_as_header(spark, configure, tmp_path, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (tmp_path / "a.csv").write_text("\none\n" + " \n" * 400 + "two\n\n")
    (tmp_path / "b.csv").write_text("  \n\nthree")
    (tmp_path / "c.csv").write_text("\n\n")
    records = values(read_records(spark, str(tmp_path)), "record_no", "line")
    assert sorted(records) == [(1, "one"), (2, "two"), (3, "three")]
    unordered_df = drop_headers(scan_lines(spark.read, str(tmp_path)))
    assert sorted(values(unordered_df, "line")) == ["one", "three", "two"]


def test_appends_are_compacted_and_reads_avoid_listing_releases(
    spark, monkeypatch, target
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    warehouse = Warehouse(spark, target)
    for i in range(5):
        warehouse.append({NUMBERS: spark.range(i, i + 1)})
        warehouse.publish()
    assert (
        len({Path(path).parent for path in warehouse.read(NUMBERS).inputFiles()}) <= 2
    )

    with monkeypatch.context() as patch:
        patch.delattr(Files, "last_name")
        assert read_sorted_rows(spark, target, NUMBERS) == list(range(5))
    min(Path(target).glob("_releases/*.json")).unlink()
    assert read_sorted_rows(spark, target, NUMBERS) == list(range(5))
