"""Expose the month-partitioned, sorted fact table to SQL users and Spark's query planner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from yieldline.functions.measures import is_failed
from yieldline.schema import TESTS
from yieldline.sources.warehouse import Warehouse


def register_fact(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Register newly replaced tests as an external table, partitioned by ``month``, with statistics.

    The table points to the same files that reports read; no data is copied. An existing external
    table of that name is replaced, but a managed table never is.
    """
    spark = warehouse.spark
    location = warehouse.location(TESTS.name)
    catalog = spark.catalog
    sql_args = {"name": table_name}
    if (
        catalog.tableExists(table_name)
        and catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{table_name} exists and is not an external table")
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({TESTS.ddl}, month string) USING parquet "
        f"PARTITIONED BY (month) LOCATION '{escaped_location}'",
        sql_args,
    )
    if warehouse.statistics(TESTS)["rows"]:
        catalog.recoverPartitions(table_name)
    columns = ", ".join(TESTS.sorted_by)
    spark.sql(
        f"ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS FOR COLUMNS {columns}",
        sql_args,
    )
    return spark.table(table_name)


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Compute control totals per month and line for a registered fact table."""
    return fact.groupBy(col("month").alias("test_month"), "line_id").agg(
        count("*").alias("tested_units"),
        count_if(is_failed()).alias("failed_units"),
        F.sum("cycle_time_seconds").cast("decimal(20,2)").alias("total_cycle_seconds"),
        F.min("tested_at").alias("first_tested_at"),
        F.max("tested_at").alias("last_tested_at"),
    )
