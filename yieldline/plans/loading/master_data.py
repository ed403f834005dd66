"""Load and upsert the five master dimensions: plants, lines, products, stations, failure modes.

All five follow the same rules, so they are processed together as *entries* with a common schema:
``dimension`` (the file name without ``.csv``), ``code`` and up to three more string fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    size,
    struct,
    substring_index,
    trim,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from yieldline.functions.csv import split_fields
from yieldline.functions.text import blank_to_null, lookup, parse_decimal
from yieldline.model import Model
from yieldline.operators.checks import union_by_name
from yieldline.operators.dedup import deduplicate_and_flag_conflicts
from yieldline.schema import (
    FAILURE_MODES,
    LINES,
    MAX_LENGTHS,
    PLANTS,
    PRODUCTS,
    SECONDS_TYPE,
    STATIONS,
    TEST_TYPES,
    Table,
)
from yieldline.sources.csv_files import scan_lines, drop_headers
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse

ENTRY_KEY = ["dimension", "code"]
ENTRY_VALUES = ["field_2", "field_3", "field_4"]

REJECTED_MASTER_ROWS = Table(
    "left_out_master_rows",
    dict.fromkeys([*ENTRY_KEY, *ENTRY_VALUES, "reason", "line"], "string"),
)


@dataclass(frozen=True)
class MasterFile:
    """A master data file, its fields in column order, and its target table."""

    dimension: str
    table: Table
    fields: tuple[str, ...]

    @property
    def file_name(self) -> str:
        """The expected file name in a delivery."""
        return f"{self.dimension}.csv"

    def as_entry(self) -> list[Column]:
        """Return column expressions that map this file's fields to the common entry schema."""
        values = [*map(col, self.fields), lit(None)]
        aliased = (
            v.cast("string").alias(n) for n, v in zip(["code", *ENTRY_VALUES], values)
        )
        return [lit(self.dimension).alias("dimension"), *aliased]


MASTER_FILES = (
    MasterFile(
        "plants", PLANTS, ("plant_code", "plant_name", "country", "timezone_name")
    ),
    MasterFile("lines", LINES, ("line_code", "plant_code", "line_name")),
    MasterFile(
        "products",
        PRODUCTS,
        ("product_code", "product_name", "product_family", "target_cycle_seconds"),
    ),
    MasterFile("stations", STATIONS, ("station_code", "station_name", "test_type")),
    MasterFile(
        "failure_modes",
        FAILURE_MODES,
        ("failure_code", "failure_category", "failure_description"),
    ),
)


def load_master_data(warehouse: Warehouse, path: str | list[str]) -> None:
    """Overwrite the five dimensions from the files at ``path``, assigning ids in code order."""
    entry_id = row_number().over(
        Window.partitionBy("dimension", "reason").orderBy("code")
    )
    incoming = materialize(
        read_master_files(warehouse.spark, path).withColumn("entry_id", entry_id)
    )
    _write_dimensions(warehouse, incoming.filter(isnull("reason")), incoming)


def upsert_master_data(
    warehouse: Warehouse, model: Model, path: str | list[str]
) -> DataFrame:
    """Upsert the files at ``path`` into the dimensions and return entries with ``change_kind``.

    Ids never change and nothing is deleted, because historical tests may reference an entry that
    is no longer in the source files.
    """
    incoming = materialize(read_master_files(warehouse.spark, path))
    values = struct(*ENTRY_VALUES)
    old = as_entries(model).select(*ENTRY_KEY, "entry_id", values.alias("old"))
    new = incoming.filter(isnull("reason")).select(*ENTRY_KEY, values.alias("new"))

    dimension_window = Window.partitionBy("dimension")
    running_insert_count = count_if(isnull("old")).over(
        dimension_window.orderBy("code")
    )
    next_id = (
        zeroifnull(F.max("entry_id").over(dimension_window)) + running_insert_count
    )
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "retained")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    entries = materialize(
        old.join(new, ENTRY_KEY, "full").select(
            *ENTRY_KEY,
            coalesce("entry_id", next_id).alias("entry_id"),
            *(coalesce("new", "old")[name].alias(name) for name in ENTRY_VALUES),
            change_kind.alias("change_kind"),
        )
    )
    _write_dimensions(warehouse, entries, incoming)
    return entries


def read_master_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the master files at ``path`` as cleaned entries, with a ``reason`` on rejected rows."""
    rows = _clean_records(drop_headers(scan_lines(spark.read, path)))
    entries = deduplicate_and_flag_conflicts(rows, [*ENTRY_KEY, "reason"]).withColumn(
        "reason", coalesce("reason", when(col("conflicting"), "conflicting_repeat"))
    )
    is_line = col("dimension") == "lines"
    is_valid_plant = (col("dimension") == "plants") & isnull("reason")
    plant_window = Window.partitionBy(
        when(is_line, col("field_2")).otherwise(col("code"))
    )
    is_orphan = is_line & ~bool_or(is_valid_plant).over(plant_window)
    return entries.withColumn(
        "reason", coalesce("reason", when(is_orphan, "unknown_plant"))
    )


def as_entries(model: Model) -> DataFrame:
    """Union the five stored dimensions into the common entry schema, including ``entry_id``."""
    dimensions = []
    for file in MASTER_FILES:
        rows = model[file.table]
        if file.table is LINES:
            rows = rows.join(model.plants, "plant_id", "left")
        dimensions.append(
            rows.select(*file.as_entry(), col(file.table.key[0]).alias("entry_id"))
        )
    return union_by_name(*dimensions).select(*ENTRY_KEY, "entry_id", *ENTRY_VALUES)


def _clean_records(records: DataFrame) -> DataFrame:
    """Map each record's fields to its file's field names, then clean and validate them by name."""
    fields_by_file = {file.file_name: file.fields for file in MASTER_FILES}
    rows = records.select(
        "*",
        lookup(col("file_name"), fields_by_file, "array<string>").alias("names"),
        split_fields(col("line")).alias("texts"),
    ).withColumn("values", zip_with("names", "texts", _clean_field))
    invalid_fields = F.filter(
        "names", lambda _, position: get("values", position).isNull()
    )
    reason = when(size("texts") != size("names"), "wrong_field_count").otherwise(
        concat(lit("invalid_"), get(invalid_fields, 0))
    )
    return rows.filter(isnotnull("names")).select(
        substring_index("file_name", ".", 1).alias("dimension"),
        *(
            get("values", i).alias(name)
            for i, name in enumerate(["code", *ENTRY_VALUES])
        ),
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("line"),
    )


def _clean_field(name: Column, text: Column) -> Column:
    """Return a field's cleaned value, or null if it violates the model's constraints."""
    text = blank_to_null(trim(text))
    seconds = parse_decimal(text, SECONDS_TYPE)
    code = upper(text)
    value = when(name.endswith("_code"), code).otherwise(text)
    return (
        when(name == "target_cycle_seconds", when(seconds > 0, seconds.cast("string")))
        .when(name == "test_type", when(code.isin(*TEST_TYPES), code))
        .when(length(value) <= lookup(name, MAX_LENGTHS, "int"), value)
    )


def _write_dimensions(
    warehouse: Warehouse, entries: DataFrame, incoming: DataFrame
) -> None:
    tables = {
        file.table: entries.filter(
            col("dimension") == file.dimension
        ).withColumnsRenamed(
            {
                "entry_id": file.table.key[0],
                **dict(zip(["code", *ENTRY_VALUES], file.fields)),
            }
        )
        for file in MASTER_FILES
    }
    plant_ids = tables[PLANTS].select("plant_code", "plant_id")
    tables[LINES] = tables[LINES].join(plant_ids, "plant_code", "left")
    warehouse.replace(
        {**tables, REJECTED_MASTER_ROWS: incoming.filter(isnotnull("reason"))}
    )
