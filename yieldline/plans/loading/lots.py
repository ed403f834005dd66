"""Load and upsert the lot plan. Unlike the master data, the lot table grows with production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    translate,
    trim,
    when,
)

from yieldline.functions.csv import split_fields
from yieldline.functions.text import blank_to_null, clean_code
from yieldline.model import Model
from yieldline.operators.checks import any_of
from yieldline.operators.dedup import deduplicate_and_flag_conflicts
from yieldline.operators.ordering import with_position
from yieldline.schema import LOTS, MAX_LENGTHS, STAGED_LOTS, Table
from yieldline.sources.csv_files import scan_lines, drop_headers
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse

REJECTED_LOTS = Table("left_out_lots", {**STAGED_LOTS.columns, "reason": "string"})

_CODE_COLUMNS = ("lot_code", "line_code", "product_code")
_PLAN_COLUMNS = ("line_id", "product_id", "planned_start_date")
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DATE_PATTERN = r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"

# Each record is one line, so line breaks inside a code are escaped as Unicode control pictures.
_LINE_BREAKS = "\n\r"
_BREAK_PICTURES = "\u240a\u240d"


def read_lot_plan(spark: SparkSession, path: str) -> DataFrame:
    """Read a lot plan from a CSV file or folder, skipping headers and mapping columns by position.

    As in all input files, each line is one record and an unclosed quote ends at the line break.
    Malformed records get a null date so that validation reports and rejects them.
    """
    records = drop_headers(scan_lines(spark.read, path))
    *codes, start_date = (get("fields", i) for i in range(len(STAGED_LOTS.columns)))
    is_valid = (size("fields") == len(STAGED_LOTS.columns)) & trim(start_date).rlike(
        _DATE_PATTERN
    )
    return (
        records.select(split_fields(col("line")).alias("fields"))
        .select(
            *(
                blank_to_null(translate(code, _BREAK_PICTURES, _LINE_BREAKS))
                for code in codes
            ),
            when(is_valid, start_date.try_cast("date")),
        )
        .toDF(*STAGED_LOTS.columns)
    )


def write_lot_plan(staged: DataFrame, folder: str) -> None:
    """Write staged lots to a folder of CSV files with headers, preserving whitespace."""
    escaped_codes = {
        code: translate(code, _LINE_BREAKS, _BREAK_PICTURES) for code in _CODE_COLUMNS
    }
    staged.withColumns(escaped_codes).write.csv(folder, **_CSV_FORMAT)


def validate_lot_plan(staged: DataFrame, model: Model) -> DataFrame:
    """Clean and deduplicate the plan, look up its ids, and set ``reason`` on rejected rows."""
    reason = (
        when(any_of(map(isnull, STAGED_LOTS.columns)), "missing_field")
        .when(
            ~length("lot_code").between(1, MAX_LENGTHS["lot_code"]), "invalid_lot_code"
        )
        .when(isnull("line_id"), "unknown_line")
        .when(isnull("product_id"), "unknown_product")
    )
    rows = (
        staged.withColumns({code: clean_code(code) for code in _CODE_COLUMNS})
        .join(model.lines.select("line_code", "line_id"), "line_code", "left")
        .join(
            model.products.select("product_code", "product_id"), "product_code", "left"
        )
        .withColumn("reason", reason)
    )
    deduplicated = deduplicate_and_flag_conflicts(
        rows.filter(isnull("reason")), ["lot_code"]
    )
    return (
        deduplicated.withColumn(
            "reason", when(col("conflicting"), "conflicting_repeat")
        )
        .drop("conflicting")
        .unionByName(rows.filter(isnotnull("reason")))
    )


def load_lots(warehouse: Warehouse, staged: DataFrame, model: Model) -> None:
    """Overwrite the lot table with the plan's valid lots, assigning ids in code order."""
    plan = materialize(validate_lot_plan(staged, model))
    _write_lots(
        warehouse,
        with_position(_select_valid_lots(plan), [], ["lot_code"], "lot_id"),
        plan,
    )


def upsert_lots(warehouse: Warehouse, staged: DataFrame, model: Model) -> DataFrame:
    """Upsert a plan into the model's lots and return the resulting lots with ``change_kind``.

    Existing lots keep their ids, since tests reference them, and are never deleted.
    """
    plan = materialize(validate_lot_plan(staged, model))
    plan_values = struct(*_PLAN_COLUMNS)
    revisions = _select_valid_lots(plan).select(
        "lot_code", plan_values.alias("revision")
    )
    existing_lots = model.lots.join(revisions, "lot_code", "left").select(
        "lot_code",
        "lot_id",
        *(coalesce(f"revision.{name}", name).alias(name) for name in _PLAN_COLUMNS),
        when(col("revision") != plan_values, "updated")
        .otherwise("unchanged")
        .alias("change_kind"),
    )
    new_lots = _select_valid_lots(plan).join(model.lots, "lot_code", "left_anti")
    max_id = model.lots.agg(F.max("lot_id")).first()[0] or 0
    inserted = with_position(new_lots, [], ["lot_code"], "lot_id").withColumns(
        {"lot_id": col("lot_id") + max_id, "change_kind": lit("inserted")}
    )
    lots = existing_lots.unionByName(inserted)
    _write_lots(warehouse, lots, plan)
    return lots


def _select_valid_lots(plan: DataFrame) -> DataFrame:
    return plan.filter(isnull("reason")).select("lot_code", *_PLAN_COLUMNS)


def _write_lots(warehouse: Warehouse, lots: DataFrame, plan: DataFrame) -> None:
    warehouse.replace({LOTS: lots, REJECTED_LOTS: plan.filter(isnotnull("reason"))})
