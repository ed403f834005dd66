"""Which raw rows are kept, and why the others are not. The faults are made up for the tests."""

import pytest

from tests.compare import values
from yieldline import CheckFailed, Warehouse, schema
from yieldline.plans.loading import jobs

# Overrides for a valid row and their expected rejection reasons, in ingestion order.
CASES = [
    ({"lot_code": " lot1 ", "shift_name": "nIGHT", "outcome_text": "ok"}, None),
    ({"outcome_text": "NG", "failure_code": " b"}, None),
    ({"failure_code": "NO-SUCH-MODE"}, None),
    ({"measurement_value_text": "99", "upper_spec_limit_text": " "}, None),
    ({"line_code": "L2"}, None),
    ({"cycle_time_seconds_text": "0.005"}, None),
    ({"serial_number": "  ", "operator_code": " "}, None),
    ({"serial_number": "X" * 30, "source_row_number": "7"}, None),
    (
        {"serial_number": "x" * 30, "tested_at_text": "2020-01-01 00:00:00"},
        "duplicate_serial",
    ),
    ({"source_row_number": "+007"}, "duplicate_row_number"),
    ({"source_row_number": "7", "shift_name": "Swing"}, "invalid_shift"),
    (
        {"serial_number": "BAD", "source_row_number": "8", "outcome_text": None},
        "invalid_outcome",
    ),
    ({"serial_number": "BAD", "source_row_number": "8"}, "duplicate_serial"),
    ({"source_row_number": "8"}, None),
    ({"lot_code": "LOT9", "line_code": "\tL1"}, "unknown_line,unknown_lot"),
    ({"product_code": None, "station_code": ""}, "unknown_product,unknown_station"),
    ({"cycle_time_seconds_text": "0.004"}, "invalid_cycle_time"),
    ({"cycle_time_seconds_text": "NaN"}, "invalid_cycle_time,malformed_value"),
    ({"failure_code": "A"}, "outcome_mode_mismatch"),
    ({"outcome_text": "FAIL", "failure_code": "NO-SUCH-MODE"}, "outcome_mode_mismatch"),
    ({"tested_at_text": "2026-02-30 08:00:00"}, "malformed_value,missing_required"),
    ({"serial_number": None}, "missing_required"),
    ({"serial_number": None}, "missing_required"),
    ({"serial_number": "X" * 31}, "value_too_long"),
    ({"lower_spec_limit_text": "5.6"}, "inverted_spec_limits"),
]


def test_every_row_is_loaded_or_quarantined_with_all_reasons(spark, floor):
    reasons = {floor.raw(**overrides): reason for overrides, reason in CASES}
    data_dir = floor.save()
    quarantined = dict(values(jobs.quarantine_results(spark, data_dir)))
    valid_ids = values(jobs.clean_results(spark, data_dir), "test_result_id")
    assert quarantined == {
        raw_id: reason for raw_id, reason in reasons.items() if reason
    }
    assert sorted(valid_ids) == [
        raw_id for raw_id, reason in reasons.items() if not reason
    ]


def test_strict_mode_fails_on_malformed_value_and_preserves_existing_table(
    spark, floor, target
):
    floor.raw()
    jobs.clean_results(spark, floor.save(), target, strict=True)
    floor.raw()
    floor.raw(measurement_value_text="OVLD")
    with pytest.raises(CheckFailed, match="raw_id 3"):
        jobs.clean_results(spark, floor.save(), target, strict=True)
    assert Warehouse(spark, target).read(schema.TESTS).count() == 1
    assert jobs.clean_results(spark, floor.save(), target).count() == 2


def test_duplicate_dimension_code_fails_the_load(spark, floor):
    floor.raw()
    floor.add(schema.STATIONS, (9, "S1", "Twin", "AOI"))
    with pytest.raises(CheckFailed, match="station_code S1"):
        jobs.clean_results(spark, floor.save())
