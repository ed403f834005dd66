"""Incremental loads that append to or correct existing tables without a full refresh."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, to_json, xxhash64

from yieldline.functions.dates import utc_date
from yieldline.functions.exact import to_wide_integer
from yieldline.model import Model
from yieldline.operators.checks import CheckFailed
from yieldline.operators.dedup import flag_duplicates
from yieldline.plans.loading import used_keys
from yieldline.plans.loading.cleaning import (
    DUPLICATE_ROW_NUMBER,
    DUPLICATE_SERIAL,
    STORED_ROW_NUMBER,
    STORED_SERIAL,
    UNKNOWN_LOT,
    KeyHistory,
    as_rejects,
    as_tests,
    has_reason,
    judge,
    select_valid_tests,
    concat_reasons,
    require_unique_codes,
    validate_rows,
    exclude_rejects,
    rejection_reason,
)
from yieldline.plans.loading.parsing import parsed
from yieldline.plans.loading.summary import update_summary
from yieldline.schema import EXPORT_FIELDS, REJECTS, TESTS, WITHDRAWN_RESULTS, Table
from yieldline.sources.scratch import materialize, scratch_scope
from yieldline.sources.warehouse import Warehouse

_MERGED_PREFIX = "merged "


def copy_missing_tables(
    warehouse: Warehouse, source: Warehouse, *tables: Table
) -> None:
    """Copy any of ``tables`` missing in the warehouse from ``source``, and publish them."""
    if missing := [table for table in tables if not warehouse.has(table)]:
        warehouse.replace({table: source.read(table) for table in missing})
        warehouse.publish()


def latest_model(source: Warehouse, target: Warehouse) -> Model:
    """Return a model that reads each table from ``target``, falling back to ``source``."""
    return Model(
        lambda table, days: (target if target.has(table) else source).read(table, days)
    )


def content_id(raw: DataFrame) -> str:
    """Return a content hash of an export's records and ids, ignoring file layout and load time."""
    record = to_json(struct("raw_id", *EXPORT_FIELDS, "raw_line"))
    checksums = raw.agg(
        count("*"),
        F.sum(to_wide_integer(xxhash64(record))),
        F.sum(to_wide_integer(F.hash(record))),
    )
    return hashlib.sha256(repr(tuple(checksums.first())).encode()).hexdigest()[:24]


def merge_export(
    warehouse: Warehouse, raw: DataFrame, model: Model, export_id: str | None = None
) -> None:
    """Insert an export's new units into the fact table and quarantine the remaining rows.

    Existing tests are never updated, and only the first merge scans their keys. The daily summary
    is also updated if it exists. The merge is idempotent: an already merged export, identified by
    ``export_id`` or else by its content hash, is skipped.
    """
    export_id = export_id or content_id(raw)
    if _MERGED_PREFIX + export_id in warehouse.marks(TESTS):
        return
    require_unique_codes(model)
    with scratch_scope(warehouse.spark):
        validated = materialize(validate_rows(raw, model))
        existing_keys = used_keys.look_up_used_keys(
            warehouse, validated, kept_only=True
        )
        rejects = as_rejects(
            materialize(_find_rejected_keys(validated, existing_keys)), export_id
        )
        new_id = col("test_result_id") + _id_offset(validated, warehouse)
        inserted = exclude_rejects(validated, rejects).withColumn(
            "test_result_id", new_id
        )
        append_results(warehouse, inserted, rejects, model)
    warehouse.marks(TESTS)[_MERGED_PREFIX + export_id] = 1


def append_results(
    warehouse: Warehouse, tests: DataFrame, rejects: DataFrame, model: Model
) -> None:
    """Append tests, rejects and their used keys, then update the summary."""
    keys = used_keys.build_key_rows(tests, rejects)
    warehouse.append({TESTS: tests, REJECTS: rejects, used_keys.USED_KEYS: keys})
    update_summary(warehouse, model, tests)


def require_own_raw_ids(warehouse: Warehouse) -> None:
    """Raise ``CheckFailed`` if an export was merged, since its ids belong to another raw layer."""
    if any(marker.startswith(_MERGED_PREFIX) for marker in warehouse.marks(TESTS)):
        raise CheckFailed(
            f"{warehouse.root} holds merged exports; merge further ones as well"
        )


def replay_rejects(warehouse: Warehouse, raw: DataFrame, model: Model) -> DataFrame:
    """Reprocess rejects whose lot now exists in the model, and return the recovered tests.

    The tables must have been built from all of ``raw``. The result matches a full refresh, so a
    recovered row displaces any existing test with the same row number that arrived later.
    """
    require_own_raw_ids(warehouse)
    unknown_lot_rejects = warehouse.read(REJECTS).filter(has_reason(UNKNOWN_LOT))
    unknown_lot_rejects = unknown_lot_rejects.select(
        "raw_id", has_reason(DUPLICATE_SERIAL).alias(DUPLICATE_SERIAL)
    )
    revalidated = validate_rows(
        raw.join(unknown_lot_rejects, "raw_id"), model, DUPLICATE_SERIAL
    )
    classified = _resolve_row_number_conflicts(
        revalidated.filter(isnotnull("lot_id")), warehouse.read(TESTS)
    )
    recovered, displaced = _changed_tests(classified)
    _apply_corrections(warehouse, model, warehouse.read(REJECTS), classified, displaced)
    return recovered


def withdraw_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    model: Model,
    first: date | str,
    last: date | str,
) -> DataFrame:
    """Roll back the raw rows loaded in an inclusive UTC date range; return each affected ``raw_id``.

    The tables must have been built from ``raw``. The result matches a full refresh of the remaining
    rows. Only rows rejected for duplicating a withdrawn serial or row number are reprocessed.
    """
    require_own_raw_ids(warehouse)
    date_bounds = (lit(date.fromisoformat(str(day))) for day in (first, last))
    raw_in_range = raw.filter(utc_date("loaded_at").between(*date_bounds))
    withdrawn = materialize(
        raw_in_range.join(
            warehouse.read_or_empty(WITHDRAWN_RESULTS), "raw_id", "left_anti"
        )
    )
    withdrawn_ids = withdrawn.select("raw_id")
    if withdrawn.isEmpty():
        return withdrawn_ids

    rejects = warehouse.read(REJECTS)
    removed = warehouse.read(TESTS).join(
        withdrawn_ids.toDF("test_result_id"), "test_result_id", "left_semi"
    )
    removed = materialize(removed)
    serial_duplicates = rejects.filter(has_reason(DUPLICATE_SERIAL))
    released_serials = withdrawn.join(serial_duplicates, "raw_id", "left_anti").select(
        parsed("serial_number")
    )
    serial_candidates = (
        serial_duplicates.join(withdrawn_ids, "raw_id", "left_anti")
        .groupBy("serial_number")
        .agg(F.min("raw_id").alias("raw_id"))
        .join(released_serials, "serial_number", "left_semi")
    )
    row_number_duplicates = rejects.filter(has_reason(DUPLICATE_ROW_NUMBER)).join(
        withdrawn_ids, "raw_id", "left_anti"
    )
    row_number_candidates = (
        raw.join(row_number_duplicates, "raw_id", "left_semi")
        .select("raw_id", parsed("source_row_number"))
        .join(removed, "source_row_number", "left_semi")
    )
    replay_ids = materialize(
        serial_candidates.select("raw_id").union(row_number_candidates.select("raw_id"))
    )
    revalidated = validate_rows(raw.join(replay_ids, "raw_id"), model).withColumn(
        DUPLICATE_SERIAL, lit(False)
    )

    remaining = warehouse.read(TESTS).join(removed, "test_result_id", "left_anti")
    classified = _resolve_row_number_conflicts(revalidated, remaining)
    recovered, displaced = _changed_tests(classified)
    rejects = rejects.join(withdrawn_ids, "raw_id", "left_anti")
    _apply_corrections(
        warehouse, model, rejects, classified, removed.unionByName(displaced)
    )
    warehouse.append({WITHDRAWN_RESULTS: withdrawn})
    return withdrawn_ids.union(recovered.union(displaced).select("test_result_id"))


def _resolve_row_number_conflicts(
    revalidated: DataFrame, tests: DataFrame
) -> DataFrame:
    """Flag duplicate row numbers across revalidated rejects and conflicting ``stored`` tests."""
    revalidated = materialize(revalidated)
    is_eligible = (col("faults") == "") & ~col(DUPLICATE_SERIAL)
    row_numbers = revalidated.filter(is_eligible).select("source_row_number").distinct()
    conflicting_tests = (
        tests.join(row_numbers, "source_row_number", "left_semi")
        .withColumnRenamed("test_result_id", "raw_id")
        .withColumns(
            {"faults": lit(""), DUPLICATE_SERIAL: lit(False), "stored": lit(True)}
        )
    )
    candidates = revalidated.withColumn("stored", lit(False)).unionByName(
        conflicting_tests
    )
    candidates = flag_duplicates(
        candidates, "source_row_number", "raw_id", DUPLICATE_ROW_NUMBER, is_eligible
    )
    return materialize(candidates.withColumn("rejection_reason", rejection_reason()))


def _changed_tests(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the tests recovered by conflict resolution and the existing tests they displaced."""
    displaced = classified.filter(col("stored") & col(DUPLICATE_ROW_NUMBER))
    return select_valid_tests(classified.filter(~col("stored"))), as_tests(displaced)


def _apply_corrections(
    warehouse: Warehouse,
    model: Model,
    rejects: DataFrame,
    classified: DataFrame,
    removed: DataFrame,
) -> None:
    """Write the conflict resolution results. Only fact partitions with deletes are rewritten."""
    recovered, _ = _changed_tests(classified)
    warehouse.upsert(TESTS, removed, delete_when=lit(True))
    warehouse.append({TESTS: recovered})
    unchanged_rejects = rejects.join(classified, "raw_id", "left_anti")
    warehouse.rewrite({REJECTS: unchanged_rejects.unionByName(as_rejects(classified))})
    update_summary(warehouse, model, recovered, removed)
    used_keys.invalidate(warehouse)


def _find_rejected_keys(validated: DataFrame, stored: KeyHistory) -> DataFrame:
    """Return keys and reasons for rows rejected within the export or conflicting with stored tests.

    Only accepted rows are joined to the stored keys. Their keys are unique, which avoids skew.
    """
    classified = materialize(
        judge(validated).select("raw_id", *TESTS.unique, "rejection_reason")
    )
    accepted = classified.filter(col("rejection_reason") == "")
    keys_by_reason = {
        STORED_SERIAL: stored.serials,
        STORED_ROW_NUMBER: stored.row_numbers,
    }
    for reason, keys in keys_by_reason.items():
        accepted = accepted.join(
            keys.distinct().withColumn(reason, lit(True)), keys.columns, "left"
        )
    accepted = accepted.withColumn(
        "rejection_reason", concat_reasons({name: col(name) for name in keys_by_reason})
    )
    return classified.unionByName(accepted.drop(*keys_by_reason)).filter(
        col("rejection_reason") != ""
    )


def _id_offset(validated: DataFrame, warehouse: Warehouse) -> int:
    """Return the offset that shifts an export's raw ids above the highest stored test id."""
    (min_raw_id,) = validated.agg(F.min("raw_id")).first()
    max_stored_id = warehouse.statistics(TESTS)["last_id"]
    return (
        0
        if None in (min_raw_id, max_stored_id)
        else max(max_stored_id - min_raw_id + 1, 0)
    )
