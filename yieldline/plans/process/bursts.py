"""Detect failure bursts at a station, which suggest a faulty tester rather than faulty units."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from yieldline.functions.dates import time_bucket
from yieldline.functions.exact import to_exact_decimal, integer_divide
from yieldline.functions.measures import is_failed, is_passed, aggregate_counts
from yieldline.model import Model
from yieldline.operators.ordering import (
    CHUNK_ROWS,
    with_position,
    with_running_aggregate,
)
from yieldline.parameters import require_positive
from yieldline.schema import STATIONS
from yieldline.sources.scratch import materialize

_SLOT = timedelta(minutes=10)

# Order of sweep events at the same timestamp: tests enter the window, are counted, then leave it.
_ENTER, _COUNT, _LEAVE = range(3)


def consecutive_failure_runs(model: Model, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive failures in each station's sequence of tests.

    Uses gaps and islands: all failures in a run have the same number of preceding passes, which is
    their row number among the station's tests minus their row number among its failures.
    """
    order = ["tested_at", "test_result_id"]
    tests = model.tests.select(
        "station_id", *order, "lot_id", is_failed().alias("failed")
    )
    failures = with_running_aggregate(
        with_position(tests, ["station_id"], order, "place").filter("failed"),
        keys=["station_id"],
        order=["place"],
        chunk=integer_divide(col("place"), CHUNK_ROWS),
        values={"failures_so_far": lit(1)},
    )
    passes_before = (col("place") - col("failures_so_far")).alias("passes_before")
    runs = failures.groupBy("station_id", passes_before).agg(
        min_by("test_result_id", "place").alias("first_test_id"),
        max_by("test_result_id", "place").alias("last_test_id"),
        F.min("tested_at").alias("started_at"),
        F.max("tested_at").alias("ended_at"),
        count("*").alias("run_length"),
        count_distinct("lot_id").alias("lots_affected"),
    )
    return model.describe(
        runs.filter(col("run_length") >= min_length), STATIONS
    ).select(
        "first_test_id",
        "station_code",
        "last_test_id",
        "started_at",
        "ended_at",
        "run_length",
        "lots_affected",
    )


def suspect_passes(
    model: Model, minutes: float = 60, min_failures: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Find passed units with many failures at their station within ``minutes`` before or after.

    Counts per ten-minute slot prune most time ranges first. A sweep line over the rest avoids a
    self-join: the tests at each timestamp are added to a running count when they enter the window
    and subtracted when they leave it.
    """
    require_positive(minutes=minutes)
    radius = timedelta(minutes=minutes)
    threshold = greatest(
        lit(min_failures), to_exact_decimal(min_share) * col("nearby_tests")
    )
    in_burst = col("nearby_failures") >= threshold
    tests = _filter_burst_candidates(model.tests, radius, in_burst)
    events = (
        _sweep_event(-radius, _ENTER, 1),
        _sweep_event(timedelta(0), _COUNT, 0),
        _sweep_event(radius, _LEAVE, -1),
    )
    window_counts = with_running_aggregate(
        aggregate_counts(tests, "station_id", "tested_at").select(
            "station_id", inline(array(*events))
        ),
        keys=["station_id"],
        order=["tested_at", "step"],
        chunk=time_bucket(col("tested_at"), timedelta(hours=1)),
        values={name: col(name) for name in ("nearby_tests", "nearby_failures")},
    )
    return (
        tests.filter(is_passed() & col("possible"))
        .join(
            window_counts.filter((col("step") == _COUNT) & in_burst),
            ["station_id", "tested_at"],
        )
        .select(
            "test_result_id",
            "serial_number",
            "station_id",
            "tested_at",
            "nearby_tests",
            "nearby_failures",
        )
    )


def _filter_burst_candidates(
    tests: DataFrame, radius: timedelta, in_burst: Column
) -> DataFrame:
    """Keep tests in slots where a burst is ``possible``, and in slots within ``radius`` of those.

    For any timestamp in a slot, the slots its window can overlap give an upper bound on failures,
    and the slots its window always covers give a lower bound on tests.
    """
    overlapping_slots = ceil(radius / _SLOT)
    covered_slots = radius // _SLOT - 1
    slot_window = Window.partitionBy("station_id").orderBy("slot")
    overlap_window = slot_window.rangeBetween(-overlapping_slots, overlapping_slots)
    min_tests = lit(1)
    if covered_slots >= 0:
        min_tests = F.sum("tested_units").over(
            slot_window.rangeBetween(-covered_slots, covered_slots)
        )
    max_failures = F.sum("failed_units").over(overlap_window)
    tests = tests.withColumn("slot", time_bucket(col("tested_at"), _SLOT))
    slots = (
        aggregate_counts(tests, "station_id", "slot")
        .withColumns({"nearby_tests": min_tests, "nearby_failures": max_failures})
        .select("station_id", "slot", in_burst.alias("possible"))
        .withColumn("needed", bool_or("possible").over(overlap_window))
        .filter("needed")
    )
    return tests.join(materialize(slots), ["station_id", "slot"])


def _sweep_event(offset: timedelta, step: int, sign: int) -> Column:
    return struct(
        (col("tested_at") + lit(offset)).alias("tested_at"),
        lit(step).alias("step"),
        (sign * col("tested_units")).alias("nearby_tests"),
        (sign * col("failed_units")).alias("nearby_failures"),
    )
