"""The dimensional model for reports: the first-pass tests fact table and its six dimensions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yieldline.functions.dates import with_date_columns
from yieldline.functions.periods import DAY_COLUMNS, DateFilter
from yieldline.schema import (
    FAILURE_MODES,
    LINES,
    LOTS,
    PLANTS,
    PRODUCTS,
    STATIONS,
    TESTS,
    Table,
)
from yieldline.sources.warehouse import Warehouse

_JOIN_PATHS = (
    (LINES,),
    (LINES, PLANTS),
    (PRODUCTS,),
    (STATIONS,),
    (FAILURE_MODES,),
    (LOTS,),
)


class Model:
    """The model's tables as DataFrames, each loaded lazily through ``read_table``.

    ``read_table`` also receives a date filter, which it may use to prune files by month.

    Dimension joins have no broadcast hints. Spark knows each table's size, broadcasts it if it is
    small, and otherwise shuffles and splits skewed partitions.
    """

    def __init__(self, read_table: Callable[[Table, DateFilter], DataFrame]) -> None:
        self._read = read_table
        self._frames: dict[Table, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Model:
        """Open the model stored in a warehouse or a plain directory of Parquet tables."""
        return cls(Warehouse(spark, data_dir).read)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self._read(table, DateFilter())
        return self._frames[table]

    @property
    def tests(self) -> DataFrame:
        """First-pass tests, one row per unit."""
        return self[TESTS]

    @property
    def lots(self) -> DataFrame:
        """Production lots with their planned line, product and start."""
        return self[LOTS]

    @property
    def lines(self) -> DataFrame:
        """Production lines, each in one plant."""
        return self[LINES]

    @property
    def plants(self) -> DataFrame:
        """Plants with their local time zone."""
        return self[PLANTS]

    @property
    def products(self) -> DataFrame:
        """Products with their target cycle time."""
        return self[PRODUCTS]

    @property
    def stations(self) -> DataFrame:
        """Test stations, which are not tied to a line."""
        return self[STATIONS]

    @property
    def failure_modes(self) -> DataFrame:
        """Failure modes that can be recorded for a unit."""
        return self[FAILURE_MODES]

    def describe(self, df: DataFrame, *dimensions: Table) -> DataFrame:
        """Join ``dimensions`` on their keys, dropping unmatched rows.

        The failure mode is optional, so it is left-joined.
        """
        for dimension in dimensions:
            join_type = "left" if dimension is FAILURE_MODES else "inner"
            df = df.join(self[dimension], list(dimension.key), join_type)
        return df

    def totals(
        self,
        tests_df: DataFrame,
        group_cols: Sequence[str],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Compute counts or sums of ``tests_df``, grouped by fact, calendar or dimension columns.

        Only the dimensions that ``group_cols`` needs are joined, after the tests are pre-aggregated.
        """
        join_paths = {column: _join_path(column) for column in group_cols}
        fact_cols = dict.fromkeys(
            path[0].key[0] if path else column for column, path in join_paths.items()
        )
        grouped = with_date_columns(tests_df, fact_cols).groupBy(*fact_cols)
        joined_df = self.without_lot_plans().describe(
            grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())),
            *dict.fromkeys(
                dimension for path in join_paths.values() for dimension in path
            ),
        )
        if all(column in path[0].unique for column, path in join_paths.items() if path):
            return joined_df.select(*group_cols, *aggregates)
        return joined_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in aggregates)
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Model:
        """Return a model with the tables in ``overrides`` replaced by the given DataFrames."""
        return Model(
            lambda table, date_filter: (
                overrides[table] if table in overrides else self._on(table, date_filter)
            )
        )

    def without_lot_plans(self) -> Model:
        """Return a model without the lots' planned line and product, which collide with test columns."""
        planned_cols = {LOTS: (*LINES.key, *PRODUCTS.key)}
        return Model(
            lambda table, date_filter: self._on(table, date_filter).drop(
                *planned_cols.get(table, ())
            )
        )

    def sliced(self, filters: Mapping[str, Collection]) -> Model:
        """Return a model with only the tests that match every filter, like dashboard slicers.

        ``filters`` maps a fact, calendar or dimension column to the values to keep. Empty filters
        are ignored. Every report accepts a sliced model in place of this one. Date filters prune
        files by month.
        """
        filters = {
            c: [v] if isinstance(v, str) else list(v) for c, v in filters.items() if v
        }

        def read_filtered(table: Table, date_filter: DateFilter) -> DataFrame:
            if table is not TESTS:
                return self[table]
            for column in filter(DAY_COLUMNS.get, filters):
                date_filter = date_filter.narrowed(column, filters[column])
            tests_df = with_date_columns(
                self._on(TESTS, date_filter).filter(date_filter.time_range()), filters
            )
            for column, values in filters.items():
                tests_df = self._leading_to(
                    tests_df, _join_path(column), col(column).isin(values)
                )
            return tests_df.select(*TESTS.columns)

        return Model(read_filtered)

    def _on(self, table: Table, date_filter: DateFilter) -> DataFrame:
        return self._read(table, date_filter) if date_filter.slicers else self[table]

    def _leading_to(
        self, df: DataFrame, path: tuple[Table, ...], condition: Column
    ) -> DataFrame:
        """Filter ``df`` by a ``condition`` applied at the end of the join ``path``.

        Semi joins keep Spark's size estimates small, whereas inner joins would multiply them.
        """
        if not path:
            return df.filter(condition)
        dimension_df = self._leading_to(self[path[0]], path[1:], condition)
        return df.join(dimension_df, list(path[0].key), "left_semi")


def _join_path(column: str) -> tuple[Table, ...]:
    """Return the dimensions to join, in order, to reach ``column``; empty for fact columns."""
    if column not in TESTS.columns:
        for path in _JOIN_PATHS:
            if column in path[-1].columns:
                return path
    return ()
