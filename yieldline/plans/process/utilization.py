"""Daily station utilization and test concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from yieldline.functions.dates import to_epoch_seconds
from yieldline.functions.exact import to_exact_decimal, percent, integer_divide
from yieldline.functions.measures import sum_if
from yieldline.model import Model
from yieldline.schema import STATIONS
from yieldline.sources.scratch import materialize

_SECOND = 1_000_000
_HOUR = 3_600 * _SECOND
_DAY = 24 * _HOUR
_EVENT_SCHEMA = "struct<at:bigint,step:int,starts:boolean>"


def station_utilization(model: Model) -> DataFrame:
    """Compute busy, idle and overlap seconds per station and day, filling date gaps as idle days.

    A test spans the half-open interval from ``tested_at`` to the end of its cycle. Time past
    midnight counts toward the next day. ``peak_tests`` is the maximum number of concurrent tests.
    """
    daily_usage = materialize(_daily_busy_time(model.tests))
    date_spine = daily_usage.groupBy("station_id").agg(
        sequence(F.min("day"), F.max("day")).alias("day")
    )
    date_spine = date_spine.withColumn("day", explode("day"))
    all_days = date_spine.join(daily_usage, ["station_id", "day"], "left")
    busy = col("busy")
    return model.describe(all_days.fillna(0), STATIONS).select(
        "station_code",
        date_from_unix_date(col("day").cast("int")).alias("work_date"),
        "started_tests",
        _micros_to_seconds(busy).alias("busy_seconds"),
        _micros_to_seconds(_DAY - busy).alias("idle_seconds"),
        _micros_to_seconds(col("overlap")).alias("overlap_seconds"),
        "peak_tests",
        percent(busy, lit(_DAY)).alias("utilization_pct"),
    )


def _daily_busy_time(tests: DataFrame) -> DataFrame:
    """Compute daily busy time with a sweep line, splitting tests into independent hourly partitions."""
    start = (to_epoch_seconds(col("tested_at")) * _SECOND).cast("long")
    end = start + (col("cycle_time_seconds") * _SECOND).cast("long")
    hours = sequence(_floor_div(start, _HOUR), _floor_div(end - 1, _HOUR))
    hour_start = col("hour") * _HOUR
    events = array(
        struct(greatest(start, hour_start), lit(1), start >= hour_start).cast(
            _EVENT_SCHEMA
        ),
        struct(least(end, hour_start + _HOUR), lit(-1), lit(False)).cast(_EVENT_SCHEMA),
    )
    # The default range frame sums simultaneous events together, so back-to-back tests never overlap.
    window = Window.partitionBy("station_id", "hour").orderBy("at")
    concurrency = F.sum("step").over(window)
    duration = lead("at").over(window) - col("at")
    return (
        tests.filter(col("cycle_time_seconds") > 0)
        .withColumn("hour", explode(hours))
        .select("station_id", "hour", inline(events))
        .withColumns({"running": concurrency, "lasts": duration})
        .groupBy("station_id", _floor_div(col("hour"), 24).alias("day"))
        .agg(
            count_if("starts").alias("started_tests"),
            sum_if(col("running") > 0, "lasts").alias("busy"),
            sum_if(col("running") > 1, "lasts").alias("overlap"),
            F.max("running").alias("peak_tests"),
        )
    )


def _floor_div(dividend: Column, divisor: int) -> Column:
    return integer_divide(dividend - pmod(dividend, divisor), divisor)


def _micros_to_seconds(microseconds: Column) -> Column:
    return (microseconds * to_exact_decimal(1 / _SECOND)).cast("decimal(11,6)")
