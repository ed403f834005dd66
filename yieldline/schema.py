"""Table schemas and constraints for the test-floor data model.

The library never infers a schema: every table is read and written using one of these definitions.
Parquet does not enforce constraints, so the load jobs validate them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Allowed values of the model's enumerations.
SHIFTS = ("Day", "Evening", "Night")
OUTCOMES = ("PASS", "FAIL")
TEST_TYPES = ("AOI", "ICT", "FCT")

# Raw values used for each outcome in tester exports.
OUTCOME_ALIASES = {"PASS": ("PASS", "OK"), "FAIL": ("FAIL", "NG")}

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "plant_code": 10,
    "plant_name": 100,
    "country": 60,
    "timezone_name": 60,
    "line_code": 20,
    "line_name": 100,
    "product_code": 30,
    "product_name": 120,
    "product_family": 60,
    "station_code": 20,
    "station_name": 120,
    "test_type": 20,
    "failure_code": 30,
    "failure_category": 60,
    "failure_description": 160,
    "lot_code": 40,
    "serial_number": 30,
    "shift_name": 12,
    "operator_code": 20,
}

SECONDS_TYPE = "decimal(8,2)"
MEASUREMENT_TYPE = "decimal(12,4)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and ordered columns with their Spark SQL types.

    ``key`` is the primary key, ``unique`` lists additional single-column unique constraints and
    ``optional`` lists the nullable columns. If set, ``month_of`` partitions the table by that
    column's calendar month, or ``bucket_of`` hash-buckets it by that column. With ``sorted_by``,
    data files are sorted and each release records their statistics.
    """

    name: str
    columns: Mapping[str, str] = field(repr=False)
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    month_of: str | None = None
    bucket_of: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def narrowed(self, *column_names: str) -> Table:
        """Return a copy of this definition with only the primary key and the given columns."""
        return replace(
            self,
            columns={name: self.columns[name] for name in (*self.key, *column_names)},
        )


PLANTS = Table(
    "plants",
    {
        "plant_id": "bigint",
        "plant_code": "string",
        "plant_name": "string",
        "country": "string",
        "timezone_name": "string",
    },
    key=("plant_id",),
    unique=("plant_code",),
)

LINES = Table(
    "production_lines",
    {
        "line_id": "bigint",
        "plant_id": "bigint",
        "line_code": "string",
        "line_name": "string",
    },
    key=("line_id",),
    unique=("line_code",),
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "product_code": "string",
        "product_name": "string",
        "product_family": "string",
        "target_cycle_seconds": SECONDS_TYPE,
    },
    key=("product_id",),
    unique=("product_code",),
)

STATIONS = Table(
    "test_stations",
    {
        "station_id": "bigint",
        "station_code": "string",
        "station_name": "string",
        "test_type": "string",
    },
    key=("station_id",),
    unique=("station_code",),
)

FAILURE_MODES = Table(
    "failure_modes",
    {
        "failure_mode_id": "bigint",
        "failure_code": "string",
        "failure_category": "string",
        "failure_description": "string",
    },
    key=("failure_mode_id",),
    unique=("failure_code",),
)

LOTS = Table(
    "production_lots",
    {
        "lot_id": "bigint",
        "lot_code": "string",
        "line_id": "bigint",
        "product_id": "bigint",
        "planned_start_date": "date",
    },
    key=("lot_id",),
    unique=("lot_code",),
)

TESTS = Table(
    "test_results",
    {
        "test_result_id": "bigint",
        "source_row_number": "bigint",
        "serial_number": "string",
        "lot_id": "bigint",
        "line_id": "bigint",
        "product_id": "bigint",
        "station_id": "bigint",
        "failure_mode_id": "bigint",
        "shift_name": "string",
        "tested_at": "timestamp_ntz",
        "outcome": "string",
        "cycle_time_seconds": SECONDS_TYPE,
        "measurement_value": MEASUREMENT_TYPE,
        "lower_spec_limit": MEASUREMENT_TYPE,
        "upper_spec_limit": MEASUREMENT_TYPE,
        "operator_code": "string",
    },
    key=("test_result_id",),
    unique=("source_row_number", "serial_number"),
    optional=(
        "failure_mode_id",
        "measurement_value",
        "lower_spec_limit",
        "upper_spec_limit",
    ),
    month_of="tested_at",
    # Sort by low-cardinality columns first to produce long runs of equal values, which enables
    # data skipping with Parquet min/max statistics.
    sorted_by=("outcome", "line_id", "station_id", "product_id", "tested_at"),
)

MASTER_TABLES = (PLANTS, LINES, PRODUCTS, STATIONS, FAILURE_MODES)
MODEL_TABLES = (*MASTER_TABLES, LOTS, TESTS)

# The fields of a tester export record, by position.
EXPORT_FIELDS = (
    "source_row_number",
    "serial_number",
    "lot_code",
    "line_code",
    "product_code",
    "station_code",
    "shift_name",
    "tested_at_text",
    "outcome_text",
    "failure_code",
    "cycle_time_seconds_text",
    "measurement_value_text",
    "lower_spec_limit_text",
    "upper_spec_limit_text",
    "operator_code",
)

# Raw layers that did not retain malformed records lack the last two columns, which read as null.
RAW_RESULTS = Table(
    "raw_test_results",
    {
        "raw_id": "bigint",
        "file_name": "string",
        **dict.fromkeys(EXPORT_FIELDS, "string"),
        "loaded_at": "timestamp",
        "malformed_record": "boolean",
        "raw_line": "string",
    },
    key=("raw_id",),
)

# Rejects from a merged export carry its ``export_id``, as raw ids are only unique within an export.
REJECTS = Table(
    "rejected_test_results",
    {
        "raw_id": "bigint",
        "serial_number": "string",
        "rejection_reason": "string",
        "rejected_at": "timestamp",
        "export_id": "string",
    },
    key=("export_id", "raw_id"),
)

WITHDRAWN_RESULTS = replace(RAW_RESULTS, name="withdrawn_raw_results")

STAGED_LOTS = Table(
    "staged_lots",
    {
        "lot_code": "string",
        "line_code": "string",
        "product_code": "string",
        "planned_start_date": "date",
    },
)

# Input files are archived as one row per line of CSV text.
_ARCHIVED_LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
EXPORT_LINES = Table(
    "export_csv_lines", _ARCHIVED_LINE_COLUMNS, key=("file_name", "line_no")
)
MASTER_LINES = Table(
    "master_csv_lines", _ARCHIVED_LINE_COLUMNS, key=("file_name", "line_no")
)
