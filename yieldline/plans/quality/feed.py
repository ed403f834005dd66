"""Tester feed monitoring: rejections, ingestion lag, completeness and volume."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    find_in_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    lit,
    split,
    try_add,
    try_make_timestamp,
    try_subtract,
    unix_micros,
    when,
)

from yieldline.functions.dates import to_epoch_seconds, month_label, utc_date
from yieldline.functions.exact import to_exact_decimal, percent, integer_divide
from yieldline.functions.measures import ALL
from yieldline.model import Model
from yieldline.operators.ordering import CHUNK_ROWS, with_position
from yieldline.operators.quantiles import quantile, ranks_near_quantile
from yieldline.plans.loading.cleaning import get_rejection_reasons
from yieldline.plans.loading.parsing import select_parsed
from yieldline.schema import Table
from yieldline.sources.scratch import materialize

DAILY_UNITS = Table(
    "daily_unit_sketches",
    {"load_date": "date", "raw_rows": "bigint", "units": "binary"},
    key=("load_date",),
)

# 2^15 registers take 16 KiB and give a standard error of 0.6 percent.
_SKETCH_BITS = 15
_LAG_BAND_SECONDS = 10


def reject_reason_trend(raw_df: DataFrame, model: Model) -> DataFrame:
    """Count rejected rows per UTC load date and reason; a row counts under each of its reasons."""
    date_window = Window.partitionBy("load_date")
    return (
        get_rejection_reasons(
            raw_df.withColumn("load_date", utc_date("loaded_at")), model, "load_date"
        )
        .groupBy("load_date", "rejection_reason")
        .count()
        .withColumn("raw_rows", F.sum("count").over(date_window))
        .filter(col("rejection_reason") != "")
        .withColumn("reason", explode(split("rejection_reason", ",")))
        .groupBy("load_date", "reason")
        .agg(F.sum("count").alias("rejected_rows"), F.max("raw_rows").alias("raw_rows"))
        .withColumn("reject_pct", percent("rejected_rows", "raw_rows"))
    )


def export_arrival_lag(
    raw_df: DataFrame, model: Model, late_seconds: int = 86_400
) -> DataFrame:
    """Summarize each line's ingestion lag, from test time to arrival in the raw layer.

    Test times use the plant's time zone. DST overlaps resolve to the earlier instant, and DST gaps
    use the offset before the transition. Plants without a valid time zone are excluded.
    """
    tested_utc = convert_timezone(col("timezone_name"), lit("UTC"), "tested_at")
    loaded_epoch_seconds = unix_micros("loaded_at") * to_exact_decimal(0.000001)
    lag = (loaded_epoch_seconds - to_epoch_seconds(tested_utc)).cast("decimal(18,6)")
    lags = materialize(
        select_parsed(raw_df, "line_code", "tested_at", "loaded_at")
        .dropna()
        .join(model.lines, "line_code")
        .join(_plants_with_valid_zone(model), "plant_id")
        .select("line_code", lag.alias("lag"))
    )
    medians = (
        ranks_near_quantile(lags, ["line_code"], "lag", 0.5, _LAG_BAND_SECONDS)
        .groupBy("line_code")
        .agg(quantile("lag", 0.5).cast("double").alias("median_lag_seconds"))
    )
    totals = lags.groupBy("line_code").agg(
        count("*").alias("row_count"),
        count_if(col("lag") > late_seconds).alias("late_rows"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )
    return totals.join(medians, "line_code").select(
        "line_code", "row_count", "late_rows", "median_lag_seconds", "max_lag_seconds"
    )


def row_number_gaps(raw_df: DataFrame) -> DataFrame:
    """Find ranges of missing tester row numbers between the minimum and maximum received.

    Uses gaps and islands: each chunk is reduced to its island boundaries, which are numbered across
    range partitions to pair each island's end with the next one's start, however sparse the data.
    """
    row_number = col("source_row_number")
    chunk_id = integer_divide(row_number, CHUNK_ROWS)
    chunk_window = Window.partitionBy(chunk_id).orderBy(row_number)
    is_island_start = ~(row_number - F.lag(row_number).over(chunk_window)).eqNullSafe(1)
    is_island_end = ~(lead(row_number).over(chunk_window) - row_number).eqNullSafe(1)
    boundaries = (
        select_parsed(raw_df, "source_row_number")
        .dropna()
        .distinct()
        .withColumn(
            "roles", array(when(is_island_start, False), when(is_island_end, True))
        )
        .select(row_number, explode(array_compact("roles")).alias("closes"))
    )
    return (
        with_position(materialize(boundaries), [], boundaries.columns, "place")
        .groupBy(integer_divide(col("place"), 2))
        .agg(
            try_add(F.min(row_number), lit(1)).alias("first_missing"),
            try_subtract(F.max(row_number), lit(1)).alias("last_missing"),
        )
        .filter(col("first_missing") <= col("last_missing"))
        .select("first_missing", "last_missing")
    )


def sketch_daily_units(raw_df: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of serial numbers per UTC load date."""
    return (
        _with_serial(raw_df, "loaded_at")
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("raw_rows"),
            hll_sketch_agg("serial_number", _SKETCH_BITS).alias("units"),
        )
    )


def estimate_units(sketches: DataFrame) -> DataFrame:
    """Estimate distinct units per day, per month and overall by merging the daily sketches."""
    periods = array(col("load_date").cast("string"), month_label("load_date"), lit(ALL))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            hll_sketch_estimate(hll_union_agg("units")).alias("distinct_units"),
        )
    )


def frequent_serials(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find serial numbers that occur in more than ``min_share`` of rows with a non-empty serial.

    The first pass uses 2 / ``min_share`` counters and has no false negatives. That bound also makes
    the candidates safe to broadcast. The second pass computes exact counts for the candidates only.
    """
    serials = _with_serial(raw_df)
    candidates = serials.freqItems(["serial_number"], min_share / 2).select(
        explode("serial_number_freqItems").alias("candidate")
    )
    counts = (
        serials.join(
            broadcast(candidates), col("serial_number") == col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
        .withColumn(
            "threshold",
            F.sum("count").over(Window.partitionBy()) * to_exact_decimal(min_share),
        )
    )
    return counts.filter(
        isnotnull("candidate") & (col("count") > col("threshold"))
    ).select(
        col("candidate").alias("serial_number"), col("count").alias("estimated_rows")
    )


def _with_serial(raw_df: DataFrame, *columns: str) -> DataFrame:
    return select_parsed(raw_df, "serial_number", *columns).filter(
        col("serial_number") != ""
    )


def _plants_with_valid_zone(model: Model) -> DataFrame:
    """Return plants whose time zone is an IANA name that Spark supports.

    Spark also accepts offsets and abbreviations, and may lack the newest IANA names.
    """
    zone = col("timezone_name")
    is_iana = find_in_set(zone, lit(_iana_zones())) > 0
    is_supported = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    return model.plants.filter(is_iana & is_supported)


@cache
def _iana_zones() -> str:
    return ",".join(sorted(available_timezones()))
