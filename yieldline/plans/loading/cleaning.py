"""Validate and deduplicate raw rows, recording the reasons for each rejection.

Three steps apply in order. Rows are deduplicated by serial number, keeping the earliest as the
unit's first pass even if it is invalid. Rows with validation errors are then rejected. The rest are
deduplicated by tester row number, again keeping the earliest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    find_in_set,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    when,
)

from yieldline.functions.text import blank_to_null
from yieldline.model import Model
from yieldline.operators.checks import (
    CheckFailed,
    any_of,
    key_values,
    find_duplicate_keys,
    union_by_name,
)
from yieldline.operators.dedup import keep_first
from yieldline.plans.loading.parsing import parse_results
from yieldline.schema import (
    FAILURE_MODES,
    LINES,
    LOTS,
    MAX_LENGTHS,
    PRODUCTS,
    STATIONS,
    TESTS,
)
from yieldline.sources.scratch import materialize

LOOKUPS = (LOTS, LINES, PRODUCTS, STATIONS, FAILURE_MODES)

DUPLICATE_SERIAL = "duplicate_serial"
DUPLICATE_ROW_NUMBER = "duplicate_row_number"
STORED_SERIAL = "already_stored_serial"
STORED_ROW_NUMBER = "already_stored_row_number"
UNKNOWN_LOT = "unknown_lot"

# All possible ``rejection_reason`` values for a row with no validation errors.
_DUPLICATE_REASONS = (
    DUPLICATE_SERIAL,
    DUPLICATE_ROW_NUMBER,
    STORED_SERIAL,
    STORED_ROW_NUMBER,
    f"{STORED_ROW_NUMBER},{STORED_SERIAL}",
)


@dataclass(frozen=True)
class KeyHistory:
    """Keys seen in earlier batches: the serials of all rows and the row numbers of accepted rows."""

    serials: DataFrame | None = None
    row_numbers: DataFrame | None = None


def validation_rules() -> dict[str, Column]:
    """Return row-level error conditions for parsed, resolved rows. A null result is not an error."""
    required = ("source_row_number", "serial_number", "tested_at", "operator_code")
    too_long = (
        length(name) > MAX_LENGTHS[name] for name in ("serial_number", "operator_code")
    )
    return {
        "invalid_cycle_time": isnull("cycle_time_seconds")
        | (col("cycle_time_seconds") <= 0),
        "invalid_outcome": isnull("outcome"),
        "invalid_shift": isnull("shift_name"),
        "inverted_spec_limits": col("lower_spec_limit") > col("upper_spec_limit"),
        "malformed_value": col("malformed"),
        "missing_required": any_of(map(isnull, required)),
        "outcome_mode_mismatch": outcome_mode_mismatch(),
        "unknown_line": isnull("line_id"),
        UNKNOWN_LOT: isnull("lot_id"),
        "unknown_product": isnull("product_id"),
        "unknown_station": isnull("station_id"),
        "value_too_long": any_of(too_long),
    }


def outcome_mode_mismatch() -> Column:
    """Return whether a test passed with a failure mode or failed without one."""
    inconsistent_outcome = when(isnull("failure_mode_id"), "FAIL").otherwise("PASS")
    return col("outcome") == inconsistent_outcome


def concat_reasons(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def has_reason(reason: str) -> Column:
    """Return whether ``reason`` is among a row's rejection reasons."""
    return find_in_set(lit(reason), "rejection_reason") > 0


def resolve_keys(df: DataFrame, model: Model) -> DataFrame:
    """Look up the surrogate keys for the five dimension codes; unknown codes resolve to null."""
    for dimension in LOOKUPS:
        lookup = model[dimension].select(*dimension.unique, *dimension.key)
        df = df.join(lookup, list(dimension.unique), "left")
    return df


def validate_rows(raw: DataFrame, model: Model, *passthrough_cols: str) -> DataFrame:
    """Parse raw rows, resolve their keys and list validation errors in ``faults`` (empty if valid)."""
    resolved = resolve_keys(
        parse_results(raw, "malformed_record", *passthrough_cols), model
    )
    return resolved.select(
        "raw_id",
        *_non_key_columns(),
        _validation_errors().alias("faults"),
        *passthrough_cols,
    )


def accepted_tests(raw: DataFrame, model: Model) -> DataFrame:
    """Return an export's fact rows in a single pass, for jobs that do not need the rejects."""
    first_passes = keep_first(validate_rows(raw, model), "serial_number", "raw_id")
    valid = first_passes.filter(col("faults") == "")
    return as_tests(keep_first(valid, "source_row_number", "raw_id"))


def judge(validated: DataFrame, history: KeyHistory = KeyHistory()) -> DataFrame:
    """Add ``rejection_reason``, listing all validation and duplicate errors (empty if accepted).

    The input is read twice, so materialize it first. The earliest row per serial is computed once
    and stored as its raw id and row number, then deduplicated by row number. Both results are joined
    back on ``raw_id`` to avoid skew from hot keys. They have nearly as many rows as the input, so
    they are never broadcast, regardless of file size.
    """
    valid_row_number = when(col("faults") == "", col("source_row_number"))
    first_by_serial = (
        validated.filter(isnotnull("serial_number"))
        .groupBy("serial_number")
        .agg(
            F.min("raw_id").alias("raw_id"),
            min_by(valid_row_number, "raw_id").alias("claim"),
        )
    )
    if history.serials is not None:
        first_by_serial = first_by_serial.join(
            history.serials, "serial_number", "left_anti"
        )
    first_by_serial = materialize(first_by_serial.select("raw_id", "claim"))
    first_by_row_number = (
        first_by_serial.dropna().groupBy("claim").agg(F.min("raw_id").alias("raw_id"))
    )
    if history.row_numbers is not None:
        first_by_row_number = first_by_row_number.join(
            history.row_numbers.toDF("claim"), "claim", "left_anti"
        )

    flagged = validated
    for flag, ids in {"_first": first_by_serial, "_won": first_by_row_number}.items():
        flagged_ids = ids.select("raw_id", lit(True).alias(flag))
        flagged = flagged.join(flagged_ids.hint("merge"), "raw_id", "left")
    duplicate_flags = {
        DUPLICATE_SERIAL: isnotnull("serial_number") & isnull("_first"),
        DUPLICATE_ROW_NUMBER: (col("faults") == "")
        & isnotnull("_first")
        & isnull("_won"),
    }
    return flagged.withColumns(duplicate_flags).select(
        *validated.columns, rejection_reason().alias("rejection_reason")
    )


def rejection_reason() -> Column:
    """Combine the two duplicate flags and ``faults`` into a comma-separated list of reasons."""
    duplicate_reasons = (
        when(col(name), name) for name in (DUPLICATE_ROW_NUMBER, DUPLICATE_SERIAL)
    )
    return concat_ws(",", *duplicate_reasons, blank_to_null(col("faults")))


def get_rejection_reasons(
    raw: DataFrame, model: Model, *passthrough_cols: str
) -> DataFrame:
    """Return each raw row's ``rejection_reason``, for jobs that do not need the fact rows."""
    required_cols = (
        "raw_id",
        "serial_number",
        "source_row_number",
        "faults",
        *passthrough_cols,
    )
    return judge(
        materialize(validate_rows(raw, model, *passthrough_cols).select(*required_cols))
    )


def as_rejects(classified: DataFrame, export_id: str | None = None) -> DataFrame:
    """Select the rows with a rejection reason, in the rejects table's schema."""
    audit_cols = current_timestamp().alias("rejected_at"), lit(export_id).alias(
        "export_id"
    )
    rejected = classified.filter(col("rejection_reason") != "")
    return rejected.select("raw_id", "serial_number", "rejection_reason", *audit_cols)


def as_tests(validated: DataFrame) -> DataFrame:
    """Project validated rows to the fact table's schema, using ``raw_id`` as the test id."""
    return validated.select(col("raw_id").alias("test_result_id"), *_non_key_columns())


def select_valid_tests(classified: DataFrame) -> DataFrame:
    """Select the accepted rows as fact rows; the complement of ``as_rejects``."""
    return as_tests(classified.filter(col("rejection_reason") == ""))


def exclude_rejects(validated: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the fact rows left after excluding known ``rejects``, without deduplicating again.

    Invalid rows are filtered on ``faults``, so only otherwise valid duplicates need an anti-join.
    """
    valid = validated.filter((col("faults") == "") & isnotnull("raw_id"))
    duplicates = rejects.filter(col("rejection_reason").isin(*_DUPLICATE_REASONS))
    return as_tests(valid.join(duplicates.select("raw_id"), "raw_id", "left_anti"))


def dimension_codes(model: Model) -> DataFrame:
    """Return the codes of all lookup dimensions as ``key_name`` and ``key_value``."""
    return union_by_name(
        *(
            key_values(model[dim], {code: col(code) for code in dim.unique})
            for dim in LOOKUPS
        )
    )


def require_unique_codes(model: Model) -> None:
    """Raise ``CheckFailed`` on a duplicate dimension code, which would fan out the lookup join."""
    if duplicate := find_duplicate_keys(dimension_codes(model)).first():
        raise CheckFailed(
            f"{duplicate.key_name} {duplicate.key_value} occurs {duplicate.row_count} times"
        )


def require_well_formed(raw: DataFrame) -> None:
    """Raise ``CheckFailed`` if the export contains a malformed record, number or timestamp."""
    parsed = parse_results(raw, "malformed_record")
    malformed = parsed.filter(col("malformed") | col("malformed_record"))
    count, first_id = malformed.agg(F.count("*"), F.min("raw_id")).first()
    if count:
        raise CheckFailed(
            f"{count} malformed raw rows, the first with raw_id {first_id}"
        )


@cache
def _validation_errors() -> Column:
    return when(col("malformed_record"), "malformed_record").otherwise(
        concat_reasons(validation_rules())
    )


def _non_key_columns() -> list[str]:
    return [name for name in TESTS.columns if name not in TESTS.key]
