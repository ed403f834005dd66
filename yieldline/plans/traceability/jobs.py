"""Entry points for unit and lot traceability. Each job reads the raw layer in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldline.model import Model
from yieldline.plans.traceability import lot_links, retests
from yieldline.schema import RAW_RESULTS
from yieldline.sources.warehouse import Warehouse


def rank_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each serial number's rows in arrival order to identify the first-pass record."""
    return retests.rank_duplicates(Warehouse(spark, data_dir).read(RAW_RESULTS))


def first_pass_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose retest arrived before their first test, which distorts first-pass yield."""
    return retests.first_pass_order_audit(Warehouse(spark, data_dir).read(RAW_RESULTS))


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's first-pass yield with its yield after retests."""
    source = Warehouse(spark, data_dir)
    return retests.retest_recovery(source.read(RAW_RESULTS), Model(source.read))


def linked_lot_groups(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group lots that share retested units, for use in placing quality holds."""
    source = Warehouse(spark, data_dir)
    return lot_links.linked_lot_groups(
        source.read(RAW_RESULTS), Model(source.read), **options
    )
