"""Checks, feed health and audits. The violations are made up for the tests."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from math import ceil

import pytest

from tests.awkward import build_edge_case_dataset
from tests.compare import collect_records, values
from tests.floor import INGESTED_AT
from yieldline import CheckFailed, schema
from yieldline.operators.ordering import CHUNK_ROWS
from yieldline.plans.quality import jobs


def get_failed_checks(report):
    return dict(values(report.filter("NOT passed"), "check_name", "observed"))


def test_strict_validation_reports_each_failed_check(spark, floor):
    floor.test(station_id=9)
    floor.test(station_id=9, failure_mode_id=1)
    folder = floor.save()
    report = jobs.validate_model(spark, folder, row_bounds=(2, 2))
    assert get_failed_checks(report) == {"test_station": 2, "outcome_consistency": 1}
    with pytest.raises(
        CheckFailed, match="outcome_consistency.*row_count.*test_station"
    ):
        jobs.validate_model(spark, folder, strict=True)


def test_detects_each_constraint_violation(spark, floor):
    floor.test(measurement_value=None, lower_spec_limit=None)
    assert (
        get_failed_checks(
            jobs.check_model_constraints(spark, floor.save(), strict=True)
        )
        == {}
    )
    floor.test(
        serial_number="U1",
        operator_code="O" * 21,
        shift_name="Swing",
        cycle_time_seconds=0,
    )
    floor.test("RETEST", tested_at=None, lower_spec_limit=6)
    floor.add(schema.PRODUCTS, (2, "P3", "Twin", "Power", 0))
    floor.add(schema.STATIONS, (4, "S1", "X-ray", "AXI"))
    violations = [
        "unique_serial_number",
        "length",
        "shift",
        "cycle_time",
        "outcome",
        "required",
    ]
    expected = [f"test_results_{rule}" for rule in (*violations, "spec_limits")]
    expected += ["products_unique_product_id", "products_target_cycle"]
    expected += ["test_stations_unique_station_code", "test_stations_test_type"]
    assert get_failed_checks(
        jobs.check_model_constraints(spark, floor.save())
    ) == dict.fromkeys(expected, 1)


def test_expected_counts(spark, floor):
    floor.raw()
    floor.raw(lot_code=None)
    folder = floor.save()
    jobs.check_expected_counts(
        spark, folder, {"raw_rows": 2, "rejected_rows": 1}, strict=True
    )
    with pytest.raises(CheckFailed, match="fail_rows"):
        jobs.check_expected_counts(
            spark, folder, {"pass_rows": 1, "fail_rows": 1}, strict=True
        )


def test_arrival_lag_across_dst_transitions(spark, floor):
    floor.add(schema.PLANTS, (3, "ODD", "Offset Works", "Nowhere", "+02:00"))
    floor.add(schema.LINES, (4, 3, "L4", "East"))
    loaded_at = datetime(2025, 10, 26, 1, tzinfo=timezone.utc)
    floor.raw(line_code="L1", tested_at_text="2025-10-26 02:30:00", loaded_at=loaded_at)
    loaded_at = datetime(2026, 3, 29, 1, tzinfo=timezone.utc)
    floor.raw(line_code="L2", tested_at_text="2026-03-29 02:30:00", loaded_at=loaded_at)
    floor.raw(line_code="L3", tested_at_text="2026-01-05 05:30:00")
    floor.raw(line_code="L3", tested_at_text="2026-01-05 05:29:59.999999")
    floor.raw(line_code="L4")
    assert sorted(values(jobs.export_arrival_lag(spark, floor.save()))) == [
        ("L1", 1, 0, 1800, 1800),
        ("L2", 1, 0, -1800, -1800),
        ("L3", 2, 1, 86400.0000005, 86400.000001),
    ]


def test_detects_gaps_within_and_between_chunks(spark, floor):
    boundary = CHUNK_ROWS
    for row_number in (
        1,
        2,
        2,
        4,
        boundary - 1,
        boundary,
        3 * boundary,
        2**63 - 1,
        "#",
    ):
        floor.raw(source_row_number=str(row_number))
    assert sorted(values(jobs.row_number_gaps(spark, floor.save()))) == [
        (3, 3),
        (5, boundary - 2),
        (boundary + 1, 3 * boundary - 1),
        (3 * boundary + 1, 2**63 - 2),
    ]


def test_distinct_units_are_estimated_within_five_percent(spark, floor):
    distinct_serials = defaultdict(set)
    row_counts = Counter()
    for i in range(30_000):
        loaded_at = INGESTED_AT + timedelta(days=13 * (i % 4))
        serial = f"U{i % 17_001}"
        floor.raw(
            loaded_at=loaded_at, serial_number=f" {serial.lower()}" if i % 3 else serial
        )
        for period in (f"{loaded_at:%Y-%m-%d}", f"{loaded_at:%Y-%m}", "(all)"):
            distinct_serials[period].add(serial)
            row_counts[period] += 1
    floor.raw(serial_number=" ", loaded_at=INGESTED_AT - timedelta(seconds=1))
    floor.raw(serial_number=None)
    result = values(jobs.approx_distinct_units(spark, floor.save()))
    assert {period: count for period, count, _ in result} == row_counts
    for period, _, estimate in result:
        assert estimate == pytest.approx(len(distinct_serials[period]), rel=0.05)


def test_frequent_serials_detects_sparse_placeholder(spark, floor):
    for i in range(20_000):
        repeated_serial = (
            " noread" if i % 490 == 0 else "RARE" if i % 1100 == 1 else None
        )
        floor.raw(serial_number=repeated_serial or f"U{i}")
    assert values(jobs.frequent_serials(spark, floor.save())) == [("NOREAD", 41)]


def test_audit_sample_weights_sum_to_stratum_size(spark, tmp_path):
    def get_stratum(row):
        return row["line_id"], row["station_id"], row["outcome"]

    floor = build_edge_case_dataset(tmp_path / "data")
    floor.tests(250, of=351)
    tests_by_id = {row["test_result_id"]: row for row in floor.rows[schema.TESTS]}
    sizes = Counter(map(get_stratum, tests_by_id.values()))
    sample = collect_records(jobs.audit_sample(spark, floor.save()))
    assert len({row["test_result_id"] for row in sample}) == len(sample)
    assert Counter(map(get_stratum, sample)) == {
        key: ceil(n / 100) for key, n in sizes.items()
    }
    for row in sample:
        size = sizes[get_stratum(tests_by_id[row["test_result_id"]])]
        assert (row["stratum_units"], row["weight"]) == (size, size / ceil(size / 100))


def test_detects_duplicate_keys_after_normalization(spark, floor):
    for serial, row_no in (
        (" a1", "+07"),
        ("A1", "7"),
        ("\tA1", "x"),
        (None, "x"),
        (None, None),
    ):
        floor.raw(serial_number=serial, source_row_number=row_no)
    floor.add(
        schema.STAGED_LOTS, *((code, None, None, None) for code in ("", " ", " ", "L"))
    )
    assert sorted(values(jobs.check_unique_keys(spark, floor.save()))) == [
        ("lot_code", "", 3),
        ("serial_number", "A1", 2),
        ("source_row_number", "7", 2),
    ]


def test_lengths_count_characters_and_only_required_nulls_fail(spark, floor):
    floor.raw(serial_number=f" {'é' * 30} ", operator_code="O" * 21, lot_code=None)
    floor.raw(serial_number="  ")
    report = jobs.check_required_and_length(spark, floor.save())
    profile = {row[0]: row[1:] for row in values(report)}
    assert profile["serial_number"] == (0, 1, 0, 30, True)
    assert profile["operator_code"] == (0, 0, 1, 21, False)
    assert profile["lot_code"] == (1, 0, 0, 4, False)
    assert profile["failure_code"] == (2, 0, 0, None, True)


def test_row_can_violate_multiple_domain_rules(spark, floor):
    floor.raw(shift_name="Swing", cycle_time_seconds_text="0.004", failure_code="a")
    floor.raw(
        outcome_text="NG", lower_spec_limit_text="5.5", cycle_time_seconds_text="0.005"
    )
    floor.raw(outcome_text=None, lower_spec_limit_text="9", upper_spec_limit_text=None)
    floor.add(schema.STATIONS, (4, "S4", "Odd", "aoi"))
    assert sorted(values(jobs.check_domain_rules(spark, floor.save()))) == [
        ("cycle_time", 3, 1, False),
        ("outcome", 3, 1, False),
        ("outcome_mode", 3, 2, False),
        ("shift", 3, 1, False),
        ("spec_limits", 3, 0, True),
        ("target_cycle", 2, 0, True),
        ("test_type", 4, 1, False),
    ]


def test_orphan_check_normalizes_codes_and_ignores_blanks(spark, floor):
    floor.raw(lot_code=" lot9", line_code="\tL1", station_code=" ")
    floor.raw(lot_code="LOT9", product_code=None, failure_code="a ")
    floor.add(schema.STAGED_LOTS, ("NEW", "l1", "p9", None))
    assert sorted(values(jobs.check_orphan_codes(spark, floor.save()))) == [
        ("raw_test_results", "line_code", "\tL1", 1),
        ("raw_test_results", "lot_code", "LOT9", 2),
        ("staged_lots", "product_code", "P9", 1),
    ]


def test_reject_trend_detects_duplicates_across_days_and_uses_utc_dates(spark, floor):
    floor.raw(serial_number="A", loaded_at=INGESTED_AT - timedelta(seconds=1))
    floor.raw(serial_number="A", shift_name=None)
    floor.raw(shift_name=None)
    floor.raw()
    assert sorted(values(jobs.reject_reason_trend(spark, floor.save()))) == [
        (INGESTED_AT.date(), "duplicate_serial", 1, 3, "33.33"),
        (INGESTED_AT.date(), "invalid_shift", 2, 3, "66.67"),
    ]


def test_lot_audit_does_not_flag_start_date_as_early(spark, floor):
    floor.test(tested_at=datetime(2026, 1, 1))
    floor.test(
        lot_id=2, line_id=2, product_id=2, tested_at=datetime(2025, 12, 31, 23, 59)
    )
    floor.test(lot_id=2, line_id=3)
    floor.test(lot_id=2)
    assert values(jobs.lot_consistency_audit(spark, floor.save())) == [
        ("LOT2", 3, 2, 1, 1)
    ]


def test_shift_boundaries_fall_on_the_hour(spark, floor):
    floor.test("FAIL", tested_at=datetime(2026, 1, 5, 7))
    for hour, minute in ((14, 59), (15, 0), (6, 59)):
        floor.test(tested_at=datetime(2026, 1, 5, hour, minute))
    floor.test(shift_name="Night", tested_at=datetime(2026, 1, 5, 23))
    assert sorted(values(jobs.shift_clock_audit(spark, floor.save()))) == [
        ("L1", "Day", "Day", 2, 1, 0.5, True),
        ("L1", "Day", "Evening", 1, 0, 0.25, False),
        ("L1", "Day", "Night", 1, 0, 0.25, False),
        ("L1", "Night", "Night", 1, 0, 1, True),
    ]


def test_spec_limits_are_inclusive(spark, floor):
    floor.test("FAIL", measurement_value=5.5)
    floor.test(measurement_value=99, upper_spec_limit=None)
    floor.test(measurement_value=5.5001)
    floor.test("FAIL", measurement_value=-1)
    floor.test(lower_spec_limit=None, upper_spec_limit=None)
    floor.test(measurement_value=None, lower_spec_limit=None, upper_spec_limit=None)
    assert sorted(values(jobs.spec_outcome_agreement(spark, floor.save()))) == [
        ("S1", "above", 1, 0),
        ("S1", "below", 0, 1),
        ("S1", "no_limits", 1, 0),
        ("S1", "unmeasured", 1, 0),
        ("S1", "within", 1, 1),
    ]
