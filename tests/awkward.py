"""A random floor full of ties, orphans and damaged text, all made up for the tests."""

from datetime import date, datetime, timedelta
from random import Random

from tests.floor import EXPORT_HEADER, INGESTED_AT, FactoryDataBuilder, make_export_line
from yieldline import schema

# Dates around a year boundary, the default cutoff, and US and European DST transitions.
_BOUNDARY_DATES = [
    "2025-10-26",
    "2025-11-02",
    "2025-12-28",
    "2025-12-29",
    "2026-01-01",
    "2026-02-24",
    "2026-02-25",
    "2026-02-28",
    "2026-03-01",
    "2026-03-08",
    "2026-03-29",
]

_SPEC_LIMITS = [(4.5, 5.5), (4.5, 5.5), (None, 5.5), (5, None), (5, 5), (None, None)]
_CYCLE_TIMES = [0.01, 24, 39.99, 40, 40, 40.01, 44.13, 60, 80, 999999.99]

_DIRTY_FIELD_VALUES = {
    "source_row_number": [None, "", " +7 ", "007", "8", "1.5", "9" * 20, "٣"],
    "serial_number": [
        None,
        "",
        "  ",
        "noread",
        " NOREAD",
        "X" * 30,
        "X" * 31,
        "é1",
        "\tN1",
    ],
    "lot_code": [None, "", " lot2 ", "lot3", "LOT9", "late1", "LATE2", "\xa0LOT1"],
    "line_code": [None, "l2 ", "L3", "L9", "L1\t"],
    "product_code": [None, " p2", "P9"],
    "station_code": [None, "s2", "S9"],
    "shift_name": [None, "", "nIGHT ", "evening", "Swing"],
    "tested_at_text": [
        None,
        "",
        "2026",
        "2026-02-30 10:00:00",
        "2026-01-05T08:00:00.25",
    ],
    "outcome_text": [None, " ok", "ng", "RETEST"],
    "failure_code": ["", " a", "Z"],
    "cycle_time_seconds_text": [
        None,
        " ",
        *"0 -1 0.004 0.005 44.125 NaN 1e6 4e1".split(),
    ],
    "measurement_value_text": [None, "", "-.5", "1,25", "9.9E37", "1.00005"],
    "lower_spec_limit_text": [None, "6", "5.5", "min"],
    "upper_spec_limit_text": [None, "", "4"],
    "operator_code": [None, " ", "O" * 20, "O" * 21, "équipe"],
}


def build_edge_case_dataset(data_dir, seed=0):
    rng = Random(seed)
    builder = FactoryDataBuilder(data_dir)
    builder.add(schema.PLANTS, (3, "ODD", "North Works", "Nowhere", "Mars/Olympus"))
    builder.add(
        schema.LINES, (4, 3, "L4", "East"), (5, 99, "L5", "Stray"), (6, 2, "L6", "West")
    )
    builder.add(schema.LOTS, (4, "LOT4", 99, 2, date(2026, 2, 25)))
    builder.add(schema.LOTS, (5, "LOT5", 2, 99, date(2026, 1, 1)))
    for _ in range(900):
        _add_random_test(builder, rng)
    for _ in range(600):
        loaded_at = INGESTED_AT + timedelta(
            hours=rng.randrange(-30, 2000, 23), microseconds=seed + 1
        )
        builder.raw(loaded_at=loaded_at, **_random_dirty_fields(rng))
    _add_random_delivery(builder, rng)
    for rows in builder.rows.values():
        rng.shuffle(rows)
    return builder


def _random_timestamp(rng):
    minutes = rng.choice([0, 60, 120, 150, 150, 390, 419, 420, 660, 900, 1380, 1439])
    return datetime.fromisoformat(rng.choice(_BOUNDARY_DATES)) + timedelta(
        minutes=minutes
    )


def _add_random_test(builder, rng):
    def random_foreign_key(max_id):
        return 99 if rng.random() < 0.02 else rng.randint(1, max_id)

    station_id = random_foreign_key(3)
    line_id = random_foreign_key(6)
    is_failure = rng.random() < (0.7 if station_id == 3 and line_id < 3 else 0.2)
    lower, upper = rng.choice(_SPEC_LIMITS)
    builder.test(
        "FAIL" if is_failure else "PASS",
        lot_id=random_foreign_key(5),
        line_id=line_id,
        product_id=random_foreign_key(2),
        station_id=station_id,
        failure_mode_id=(
            random_foreign_key(6) if is_failure != (rng.random() < 0.02) else None
        ),
        shift_name=rng.choice(schema.SHIFTS),
        tested_at=_random_timestamp(rng),
        cycle_time_seconds=rng.choice(_CYCLE_TIMES),
        measurement_value=rng.choice([None, -1, 4.5, 5, 5.0001, 5.5, 7]),
        lower_spec_limit=lower,
        upper_spec_limit=upper,
    )


def _random_dirty_fields(rng):
    fields = {
        "tested_at_text": str(_random_timestamp(rng)),
        "line_code": f"L{rng.randint(1, 6)}",
    }
    if rng.random() < 0.3:
        fields.update(outcome_text="FAIL", failure_code=rng.choice("ABC"))
    if rng.random() < 0.3:
        fields["serial_number"] = f"u{rng.randint(1, 30)}"
    if rng.random() < 0.2:
        fields["source_row_number"] = str(rng.randint(880, 930))
    for name in rng.choices(list(_DIRTY_FIELD_VALUES), k=rng.choice([0, 1, 1, 2])):
        fields[name] = rng.choice(_DIRTY_FIELD_VALUES[name])
    return fields


def _add_random_delivery(builder, rng):
    malformed_lines = [
        "",
        "   ",
        "\t",
        EXPORT_HEADER,
        "tester restarted",
        '1,"cut, off',
        "," * 14,
    ]
    for index, name in enumerate(["b.csv", "B 1+1=2%.csv", "_a.csv", "é/007"]):
        lines = [
            make_export_line(100 * index + n, **_random_dirty_fields(rng))
            for n in range(60)
        ]
        lines += malformed_lines + [
            make_export_line(5000 + index, operator_code='"Lead ""B"", nights')
        ]
        rng.shuffle(lines)
        builder.file(schema.EXPORT_LINES, name, EXPORT_HEADER if index else "", *lines)
    builder.file(schema.EXPORT_LINES, "header_only.csv", EXPORT_HEADER)

    master_data = {
        "plants": [
            " nor,North Works,Sweden,Europe/Stockholm",
            'NEW,"New, Works",Peru,UTC',
            "SOU,,,",
        ],
        "lines": [
            "L1,nor,East",
            "l1 ,NOR, East",
            "L2,NEW,West",
            "L3,SOU,East",
            "NEW,NOR,Spare",
        ],
        "products": [
            "P1,Relay,Power,40",
            "P2,Meter,Metering,60.125",
            "P3,Fan,Air,0.004",
            "P4,A,B",
        ],
        "stations": [
            "S1,Camera,aoi",
            "S2,Pins,ICT",
            "S2,Pins,FCT",
            "S4,X-ray,AXI",
            "S4,Bench,FCT",
        ],
        "failure_modes": [
            "A,Joint,Void",
            "",
            'B,Joint,"Lead ""up"""',
            "G,New," + "x" * 161,
        ],
        "notes": ["Z,Not,master data"],
    }
    for name, lines in master_data.items():
        builder.file(schema.MASTER_LINES, f"{name}.csv", "header", *lines)

    new_year = date(2026, 1, 1)
    builder.add(
        schema.STAGED_LOTS,
        (" lot1", "l1", "p1 ", new_year),
        ("LOT1", "L1", "P1", new_year),
        ("LOT2", "L2", "P1", new_year),
        ("LOT3", "L1", "P1", new_year),
        ("LOT3", "L1", "P2", new_year),
        ("late1", "L1", "P1", new_year),
        ("LATE1", "L9", "P1", new_year),
        ("LATE2", "L1", "P1", None),
        ('"A,\nB', "L1", "P2", date(1500, 3, 1)),
        (" ", "L1", "P1", new_year),
        ("L" * 41, "L1", "P1", new_year),
        (None, None, None, None),
    )
