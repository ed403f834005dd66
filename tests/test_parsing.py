"""Reading tester text. The damaged values are made up for the tests."""

import csv
from datetime import datetime
from random import Random

from pyspark.sql.functions import col

from tests.compare import collect_records, values
from yieldline.functions.csv import split_fields
from yieldline.functions.text import (
    clean_code,
    parse_clock_time,
    parse_decimal,
    parse_integer,
)
from yieldline.plans.loading import jobs


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(values(df.withColumn("result", column_fn(col("text")))))


def test_clean_code_uppercases_and_trims_only_spaces(spark):
    cases = {
        " ab-1 ": "AB-1",
        "\tab": "\tAB",
        "\xa0é": "\xa0É",
        "straße": "STRASSE",
        None: None,
    }
    assert apply_to_texts(spark, clean_code, cases) == cases


def test_parse_integer(spark):
    cases = {"+007": 7, "-0": 0, "0" * 30 + "5": 5, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.0", "1e3", "1\n", "\t1", "٣", "+", ""])
    assert apply_to_texts(spark, parse_integer, cases) == cases


def test_parse_decimal(spark):
    cases = {
        "44.125": "44.13",
        "-0.005": "-0.01",
        "0.0049": "0.00",
        "+.5e1": "5.00",
        "7.": "7.00",
    }
    cases |= {
        "999999.994": "999999.99",
        "1" + "0" * 50 + "e-50": "1.00",
        "0." + "3" * 2000: "0.33",
    }
    cases |= dict.fromkeys(["0e999", "1e-999999999", "1e-" + "9" * 30], "0.00")
    cases |= dict.fromkeys(
        ["999999.995", "1e999999999", "1e2147483647", "1e" + "9" * 30]
    )
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1,5", "1d", "0x1", ".", "e5", "1e", "1\t", "٣"]
    )
    assert (
        apply_to_texts(spark, lambda text: parse_decimal(text, "decimal(8,2)"), cases)
        == cases
    )


def test_parse_clock_time(spark):
    cases = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T23:59:59.25": datetime(2024, 2, 29, 23, 59, 59, 250_000),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    cases |= dict.fromkeys(
        ["2026", "2026-01-05", "2026-02-29 10:00:00", "0000-01-01 00:00:00"]
    )
    invalid_times = [
        "24:00:00",
        "23:59:60",
        "8:00:00",
        "08:00:00Z",
        "08:00:00.",
        "08:00:00.1234567",
    ]
    cases |= dict.fromkeys(f"2026-01-05 {time}" for time in invalid_times)
    assert apply_to_texts(spark, parse_clock_time, cases) == cases


def test_split_fields_matches_python_csv_reader(spark):
    rng = Random(0)
    lines = {
        "".join(rng.choices('a ,,""\\\té', k=rng.randint(1, 12))) for _ in range(3000)
    }
    lines.add('"' + 'long ""field"" ' * 5000 + '",end')
    assert apply_to_texts(spark, split_fields, lines) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_only_unparseable_values_flag_row_as_malformed(spark, floor):
    floor.raw(
        shift_name=" nIGHT", outcome_text="ng ", failure_code=" ", serial_number="  "
    )
    floor.raw(
        tested_at_text=None,
        cycle_time_seconds_text=" ",
        shift_name="3",
        outcome_text="?",
    )
    floor.raw(upper_spec_limit_text="max")
    normalized, incomplete, malformed = collect_records(
        jobs.parse_results(spark, floor.save()).orderBy("raw_id")
    )
    assert (normalized["shift_name"], normalized["outcome"]) == ("Night", "FAIL")
    assert (normalized["failure_code"], normalized["serial_number"]) == (None, "")
    assert [row["malformed"] for row in (normalized, incomplete, malformed)] == [
        False,
        False,
        True,
    ]
