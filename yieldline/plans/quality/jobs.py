"""Entry points for data quality checks. Each reads the tables stored in ``data_dir``.

Checks report failures as rows. In ``strict`` mode, where supported, they raise ``CheckFailed``.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from yieldline.model import Model
from yieldline.operators.checks import require_passed
from yieldline.plans.loading.cleaning import accepted_tests
from yieldline.plans.quality import audits, feed, model_checks, staged_checks
from yieldline.schema import RAW_RESULTS, STAGED_LOTS
from yieldline.sources.warehouse import Warehouse, open_target

# Default expectations for the 8,000-test acceptance load. Override them for other datasets.
ROW_BOUNDS = (1_000, 10_000)
EXPECTED_COUNTS = MappingProxyType(
    {
        "raw_rows": 8000,
        "clean_rows": 8000,
        "rejected_rows": 0,
        "pass_rows": 7558,
        "fail_rows": 442,
    }
)


def validate_model(
    spark: SparkSession,
    data_dir: str,
    row_bounds: tuple[int, int] | None = ROW_BOUNDS,
    strict: bool = False,
) -> DataFrame:
    """Check the stored model's row count, foreign keys and outcome consistency after a load."""
    return _report(
        model_checks.validate_model(Model.open(spark, data_dir), row_bounds), strict
    )


def check_model_constraints(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the stored model's uniqueness, not-null, length, allowed-value and range constraints."""
    return _report(model_checks.check_constraints(Model.open(spark, data_dir)), strict)


def check_expected_counts(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, int] = EXPECTED_COUNTS,
    strict: bool = False,
) -> DataFrame:
    """Clean the raw rows and compare the row counts with expected values to catch regressions."""
    raw_df = _read_raw(spark, data_dir)
    model = Model.open(spark, data_dir)
    check_results = model_checks.check_expected_counts(
        raw_df, accepted_tests(raw_df, model), expected
    )
    return _report(check_results, strict)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate serial numbers, row numbers and lot codes in the staged data."""
    source = Warehouse(spark, data_dir)
    return staged_checks.check_unique_keys(
        source.read(RAW_RESULTS), source.read(STAGED_LOTS)
    )


def check_required_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export field against the model's not-null and maximum-length constraints."""
    return staged_checks.check_required_and_length(_read_raw(spark, data_dir))


def check_domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed-value, range, spec limit order and outcome violations before a load."""
    return staged_checks.check_domain_rules(
        _read_raw(spark, data_dir), Model.open(spark, data_dir)
    )


def check_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged codes with no matching dimension row to identify missing master data."""
    source = Warehouse(spark, data_dir)
    return staged_checks.check_orphan_codes(
        source.read(RAW_RESULTS), source.read(STAGED_LOTS), Model(source.read)
    )


def reject_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per load date and reason to show when feed quality degraded."""
    return feed.reject_reason_trend(
        _read_raw(spark, data_dir), Model.open(spark, data_dir)
    )


def export_arrival_lag(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each line's ingestion lag, from test time to arrival in the raw layer."""
    return feed.export_arrival_lag(
        _read_raw(spark, data_dir), Model.open(spark, data_dir), **options
    )


def row_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the tester row numbers so that missing records can be requested again."""
    return feed.row_number_gaps(_read_raw(spark, data_dir))


def approx_distinct_units(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate distinct units per day, month and overall."""
    warehouse = open_target(spark, target)
    warehouse.replace(
        {feed.DAILY_UNITS: feed.sketch_daily_units(_read_raw(spark, data_dir))}
    )
    warehouse.publish()
    return feed.estimate_units(warehouse.read(feed.DAILY_UNITS))


def frequent_serials(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect high-frequency placeholder serials in the export without counting every serial."""
    return feed.frequent_serials(_read_raw(spark, data_dir), **options)


def lot_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose tests are inconsistent with the planned line, product or start date."""
    return audits.lot_consistency_audit(Model.open(spark, data_dir))


def shift_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded shifts with test timestamps to validate shift-level reporting."""
    return audits.shift_clock_audit(Model.open(spark, data_dir))


def spec_outcome_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's outcomes against its measurements to detect out-of-spec passes."""
    return audits.spec_outcome_agreement(Model.open(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Draw a deterministic, weighted one-percent sample of units for re-inspection."""
    return audits.audit_sample(Model.open(spark, data_dir), **options)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(RAW_RESULTS)


def _report(check_results: DataFrame, strict: bool) -> DataFrame:
    if strict:
        require_passed(check_results)
    return check_results
