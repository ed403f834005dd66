"""Run a Python function on each group of a pre-aggregated table."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_per_group(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_schema: str,
    **options,
) -> DataFrame:
    """Apply ``func`` to each group, for recurrences that SQL cannot express.

    ``func`` receives the group's non-key columns as a sorted list of tuples, plus ``options``. It
    yields tuples matching the DDL ``result_schema``, whose columns follow the keys in the output.

    Each group is held in memory, so its size must not grow with the fact table (e.g. one row per
    day). The function's module is pickled by value, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    schema = StructType(
        [
            *(summary_df.schema[key] for key in group_cols),
            *StructType.fromDDL(result_schema),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        group_key = [group[name][0].as_py() for name in group_cols]
        rows = sorted(
            zip(
                *(
                    column.to_numpy().tolist()
                    for column in group.drop_columns(group_cols)
                )
            )
        )
        output_rows = [
            dict(zip(schema.names, (*group_key, *row))) for row in func(rows, **options)
        ]
        return pa.Table.from_pylist(output_rows, arrow_schema)

    return summary_df.groupBy(*group_cols).applyInArrow(process_group, schema)
