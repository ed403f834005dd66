"""Tests for retest analysis and linked lots, using hand-written cases."""

from datetime import date

from tests.compare import values
from tests.floor import day
from yieldline import schema
from yieldline.plans.traceability import jobs


def add_test_attempt(floor, serial, hours, outcome, **overrides):
    tested_at = str(day(0, hours))
    return floor.raw(
        serial_number=serial,
        tested_at_text=tested_at,
        outcome_text=outcome,
        **overrides,
    )


def test_deduplicates_attempts_keeping_first_arrival(spark, floor):
    for outcome in ("FAIL", "PASS", "FAIL"):
        add_test_attempt(floor, "TIED", 1, outcome)
    for _ in range(2):
        add_test_attempt(floor, "RESENT", 1, "PASS")
    add_test_attempt(floor, "SWAPPED", 2, "FAIL", product_code="P2")
    add_test_attempt(floor, "SWAPPED", 1, "PASS")
    folder = floor.save()
    assert values(jobs.retest_recovery(spark, folder)) == [
        ("P1", 3, 2, 2, 1, 2, "66.67")
    ]
    audit_df = jobs.first_pass_order_audit(spark, folder)
    columns = "serial_number", "arrived_raw_id", "earliest_raw_id", "outcome_differs"
    assert values(audit_df, *columns) == [("SWAPPED", 6, 7, True)]


def test_lot_linking_ignores_serials_in_more_than_ten_lots(spark, floor):
    codes = [f"W{i:02}" for i in range(23)]
    floor.rows[schema.LOTS].clear()
    for i, code in enumerate(codes):
        floor.add(schema.LOTS, (99 - i, code, 1, 1, date(2026, 1, 1)))
    lots_by_serial = {
        "TEN": codes[:10] * 2,
        "BRIDGE": codes[9:11],
        "NOREAD": codes[10:21],
        " ": codes[21:],
    }
    for serial, lots in lots_by_serial.items():
        for code in lots:
            floor.raw(serial_number=serial, lot_code=code.lower())
    floor.raw(serial_number="TEN", lot_code="UNKNOWN")
    assert sorted(values(jobs.linked_lot_groups(spark, floor.save()))) == [
        *((code, "W00", 11) for code in codes[:11]),
        *((code, code, 1) for code in codes[11:]),
    ]
