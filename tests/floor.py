"""A small test floor whose tables a test fills row by row. All of it is made up for the tests."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from yieldline import schema

MONDAY = datetime(2026, 1, 5, 8)
INGESTED_AT = datetime(2026, 1, 6, tzinfo=timezone.utc)
EXPORT_HEADER = ",".join(schema.EXPORT_FIELDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    schema.SECONDS_TYPE: pa.decimal128(8, 2),
    schema.MEASUREMENT_TYPE: pa.decimal128(12, 4),
}

_DIMENSIONS = {
    schema.PLANTS: [
        (1, "NOR", "North Works", "Sweden", "Europe/Stockholm"),
        (2, "SOU", "South Works", "India", "Asia/Kolkata"),
    ],
    schema.LINES: [(1, 1, "L1", "East"), (2, 1, "L2", "West"), (3, 2, "L3", "East")],
    schema.PRODUCTS: [
        (1, "P1", "Relay", "Power", 40),
        (2, "P2", "Meter", "Metering", 60),
    ],
    schema.STATIONS: [
        (1, "S1", "Camera", "AOI"),
        (2, "S2", "Pins", "ICT"),
        (3, "S3", "Rig", "FCT"),
    ],
    schema.FAILURE_MODES: [
        (1, "A", "Joint", "Void"),
        (2, "B", "Joint", "Lifted lead"),
        (3, "C", "Electrical", "Leakage"),
        (4, "D", "Software", "No boot"),
        (5, "E", "Fixture", "Vacuum lost"),
        (6, "F", "Fixture", "Void"),
    ],
    schema.LOTS: [(n, f"LOT{n}", 1, 1, date(2026, 1, 1)) for n in (1, 2, 3)],
}

_TEST_POPULATED_TABLES = (
    schema.TESTS,
    schema.RAW_RESULTS,
    schema.STAGED_LOTS,
    schema.EXPORT_LINES,
    schema.MASTER_LINES,
)


def day(days, hours=0, minutes=0):
    """Return a naive timestamp at the given offset from ``MONDAY`` (08:00)."""
    return MONDAY + timedelta(days=days, hours=hours, minutes=minutes)


def make_export_record(row_number, **overrides):
    """Return the string fields of a valid, passing export record, with any overrides applied."""
    fields = [
        str(row_number),
        f"N{row_number}",
        "LOT1",
        "L1",
        "P1",
        "S1",
        "Day",
        str(MONDAY),
        "PASS",
        None,
    ]
    fields += ["40.00", "5.0", "4.5", "5.5", "OP1"]
    return {**dict(zip(schema.EXPORT_FIELDS, fields)), **overrides}


def make_export_line(row_number, **overrides):
    return ",".join(
        field or "" for field in make_export_record(row_number, **overrides).values()
    )


def write_sample_delivery(delivery_dir):
    """Write a flat directory of CSV files with passing, failing, duplicate and truncated records."""
    failure_line = make_export_line(2, outcome_text="ng", failure_code="a")
    files = {
        "plants": ["NOR,North Works,Sweden,Europe/Stockholm"],
        "lines": ["L1,NOR,East", "L2,GONE,West"],
        "products": ["P1,Relay,Power,40"],
        "stations": ["S1,Camera,AOI"],
        "failure_modes": ["A,Joint,Void"],
        "production_lots": [
            'LOT0,"L1',
            "lot1,L1,P1,2026-01-01",
            "LOT2,L2,P1,2026-01-01",
            "LOT3,L1,P1,2026-02-30",
            "LOT4,L1,P1,2026-01-01,extra",
        ],
        "first_export": [
            make_export_line(1),
            failure_line,
            make_export_line(1),
            "3,N3,LO",
        ],
    }
    delivery_dir.mkdir()
    for name, lines in files.items():
        (delivery_dir / f"{name}.csv").write_text("\r\n".join(["header", *lines, ""]))
    return str(delivery_dir)


class FactoryDataBuilder:
    def __init__(self, folder):
        self.folder = folder
        self.rows = {table: [] for table in (*_DIMENSIONS, *_TEST_POPULATED_TABLES)}
        for table, rows in _DIMENSIONS.items():
            self.add(table, *rows)

    def add(self, table, *rows):
        self.rows[table] += [dict(zip(table.columns, row)) for row in rows]

    def test(self, outcome="PASS", **overrides):
        """Add one test result and return its id."""
        test_id = len(self.rows[schema.TESTS]) + 1
        values = [
            test_id,
            test_id,
            f"U{test_id}",
            1,
            1,
            1,
            1,
            1 if outcome == "FAIL" else None,
        ]
        values += ["Day", MONDAY, outcome, 40, 5, 4.5, 5.5, "OP1"]
        self.rows[schema.TESTS].append(
            {**dict(zip(schema.TESTS.columns, values)), **overrides}
        )
        return test_id

    def tests(self, pass_count, of, **overrides):
        """Add ``of`` test results, the first ``pass_count`` of which pass."""
        for index in range(of):
            self.test("PASS" if index < pass_count else "FAIL", **overrides)

    def raw(self, **overrides):
        """Add one raw row and return its id."""
        raw_id = len(self.rows[schema.RAW_RESULTS]) + 1
        row = {
            "raw_id": raw_id,
            **make_export_record(1000 + raw_id),
            "loaded_at": INGESTED_AT,
            **overrides,
        }
        self.rows[schema.RAW_RESULTS].append(row)
        return row["raw_id"]

    def file(self, archive_table, file_name, *lines):
        self.add(
            archive_table,
            *(
                (file_name, line_number, line)
                for line_number, line in enumerate(lines, 1)
            ),
        )

    def save(self, row_group_size=None):
        """Write all tables as Parquet and return the output directory."""
        self.folder.mkdir(exist_ok=True)
        for table, rows in self.rows.items():
            if table is schema.RAW_RESULTS:
                table = table.narrowed(*schema.EXPORT_FIELDS, "loaded_at")
            dtypes = table.columns
            columns = {
                name: _to_arrow_array([row[name] for row in rows], dtypes[name])
                for name in dtypes
            }
            pq.write_table(
                pa.table(columns), self.folder / f"{table.name}.parquet", row_group_size
            )
        return str(self.folder)


def _to_arrow_array(values, dtype):
    if dtype.startswith("decimal"):
        values = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(values, _ARROW_TYPES[dtype])
