"""The four reporting views as catalog views, visible to all sessions and refreshed on each load.

The catalog stores views as SQL text, so the definitions are repeated here in Spark SQL. Each view
lists its files explicitly, so it always reads a consistent snapshot of a single release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from yieldline.operators.checks import union_by_name
from yieldline.plans.reports.detail import DETAIL_COLUMNS
from yieldline.sources.warehouse import Warehouse

_DETAIL_SQL = f"""
SELECT {", ".join(DETAIL_COLUMNS)} FROM (
    SELECT *, CAST(tested_at AS date) AS test_date,
        extract(YEAROFWEEK FROM CAST(tested_at AS date)) AS test_year,
        weekofyear(CAST(tested_at AS date)) AS test_week,
        IF(outcome = 'PASS', 1, 0) AS pass_count, IF(outcome = 'FAIL', 1, 0) AS fail_count,
        cycle_time_seconds - target_cycle_seconds AS cycle_variance_seconds
    FROM $test_results AS tests
    JOIN (SELECT lot_id, lot_code FROM $production_lots) AS lots USING (lot_id)
    JOIN $production_lines AS lines USING (line_id)
    JOIN $plants AS plants USING (plant_id)
    JOIN $products AS products USING (product_id)
    JOIN $test_stations AS stations USING (station_id)
    LEFT JOIN $failure_modes AS modes USING (failure_mode_id)
)"""


def _rounded_ratio_sql(scaled_numerator: str, denominator: str, precision: int) -> str:
    """Build SQL that rounds a ratio once to two decimals using integer arithmetic.

    ``scaled_numerator`` is the numerator multiplied by 100.
    """
    rounded = f"(2 * CAST({scaled_numerator} AS decimal(36,0)) + {denominator}) DIV (2 * {denominator})"
    return f"CAST({rounded} * 0.01 AS decimal({precision},2))"


_YIELD_SQL = _rounded_ratio_sql("10000 * sum(pass_count)", "count(*)", 5)
_MEAN_CYCLE_TIME_SQL = _rounded_ratio_sql(
    "100 * sum(cycle_time_seconds)", "count(*)", 8
)
_TOTAL_FAILURES_SQL = "sum(count(*)) OVER ()"
_CUMULATIVE_FAILURES_SQL = "sum(count(*)) OVER (ORDER BY count(*) DESC, failure_code)"

VIEWS = {
    "v_test_detail": _DETAIL_SQL,
    "v_yield_daily": f"""
        SELECT test_date, plant_code, line_code, product_code, count(*) AS tested_units,
            sum(pass_count) AS passed_units, sum(fail_count) AS failed_units,
            {_YIELD_SQL} AS first_pass_yield_pct, {_MEAN_CYCLE_TIME_SQL} AS avg_cycle_seconds
        FROM ({_DETAIL_SQL}) GROUP BY test_date, plant_code, line_code, product_code""",
    "v_station_performance": f"""
        SELECT station_code, station_name, test_type, count(*) AS tested_units,
            sum(fail_count) AS failed_units, {_YIELD_SQL} AS yield_pct,
            {_MEAN_CYCLE_TIME_SQL} AS avg_cycle_seconds,
            CAST(CAST(percentile(cycle_time_seconds, 0.95) AS decimal(10,4)) AS decimal(8,2))
                AS p95_cycle_seconds
        FROM ({_DETAIL_SQL}) GROUP BY station_code, station_name, test_type""",
    "v_failure_pareto": f"""
        SELECT failure_code, failure_category, failure_description, count(*) AS failure_count,
            {_rounded_ratio_sql("10000 * count(*)", _TOTAL_FAILURES_SQL, 5)} AS failure_pct,
            {_rounded_ratio_sql("10000 * " + _CUMULATIVE_FAILURES_SQL, _TOTAL_FAILURES_SQL, 5)} AS cumulative_failure_pct
        FROM ({_DETAIL_SQL}) WHERE outcome = 'FAIL' AND failure_code IS NOT NULL
        GROUP BY failure_code, failure_category, failure_description""",
}

# View name -> (grouping column, test count expression, failure count column).
_BREAKDOWNS = {
    "v_test_detail": ("product_code", "1", "fail_count"),
    "v_yield_daily": ("line_code", "tested_units", "failed_units"),
    "v_station_performance": ("station_code", "tested_units", "failed_units"),
    "v_failure_pareto": ("failure_code", "failure_count", "failure_count"),
}


def publish_views(warehouse: Warehouse, database: str = "default") -> None:
    """Publish the views to ``database``. The warehouse must contain all model tables.

    The views are also visible to other applications if the Spark catalog is shared. This session's
    temporary views with the same names are dropped, as they would shadow the catalog views.
    """
    if not database.isidentifier():
        raise ValueError(f"{database} is not a plain database name")
    warehouse.share(
        {f"{database}.{view_name}": query for view_name, query in VIEWS.items()}
    )
    warehouse.publish()
    for view_name in VIEWS:
        warehouse.spark.catalog.dropTempView(view_name)


def query_view_totals(spark: SparkSession, database: str = "default") -> DataFrame:
    """Query each view's current totals in the given session, grouped by its breakdown column."""
    totals = (
        spark.table(f"{database}.{view_name}")
        .groupBy(lit(view_name).alias("view_name"), col(group_col).alias("label"))
        .agg(
            count("*").alias("view_rows"),
            F.sum(expr(units_expr)).alias("units"),
            F.sum(failures_col).alias("failed_units"),
        )
        for view_name, (group_col, units_expr, failures_col) in _BREAKDOWNS.items()
    )
    return union_by_name(*totals)
