"""Entry points for process control jobs. Each reads the model stored in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldline.model import Model
from yieldline.plans.process import bursts, clipping, control, cycle_times, utilization


def cycle_target_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's target cycle time with its actual p50, p95 and p99 per station."""
    return cycle_times.cycle_target_calibration(Model.open(spark, data_dir))


def approx_cycle_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate each station's weekly and overall cycle time percentiles in bounded memory."""
    return cycle_times.approx_cycle_percentiles(Model.open(spark, data_dir), **options)


def slow_cycle_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether slow test cycles correlate with failures at each station."""
    return cycle_times.slow_cycle_defect_rate(Model.open(spark, data_dir))


def cycle_time_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find tests whose cycle time is an outlier for their product and station."""
    return cycle_times.cycle_time_outliers(Model.open(spark, data_dir), **options)


def clipped_cycle_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle time control limits per product and station, excluding stalled tests."""
    return clipping.clipped_cycle_limits(Model.open(spark, data_dir))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report busy, idle and overlapping time per station and day to show spare capacity."""
    return utilization.station_utilization(Model.open(spark, data_dir))


def yield_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a station's defect rate is outside its three-sigma control limits."""
    return control.yield_control_chart(Model.open(spark, data_dir))


def control_chart_runs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect sustained shifts: by default, eight consecutive test days above the center line."""
    return control.control_chart_runs(Model.open(spark, data_dir), **options)


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pp and Ppk against the spec limits, per product and station."""
    return control.process_capability(Model.open(spark, data_dir))


def measurement_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track each station's measurements relative to the spec limits to detect gauge drift."""
    return control.measurement_drift(Model.open(spark, data_dir), **options)


def station_gauge_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gauge bias relative to peer stations to identify those that need calibration."""
    return control.station_gauge_bias(Model.open(spark, data_dir))


def consecutive_failure_runs(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find runs of three or more consecutive failures at a station."""
    return bursts.consecutive_failure_runs(Model.open(spark, data_dir), **options)


def suspect_passes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find units that passed during a burst of failures and need containment."""
    return bursts.suspect_passes(Model.open(spark, data_dir), **options)
