"""Exact-size stratified sampling that is deterministic for a given input and seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from yieldline.functions.exact import integer_divide
from yieldline.operators.quantiles import with_ranks
from yieldline.parameters import require_positive
from yieldline.sources.scratch import materialize

# Number of bands covering the hash range expected to be sampled. The same number follow as a
# margin. All higher hashes share one overflow band, which only small strata need to sample from.
_SELECTED_BANDS = 512


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows per stratum, adding ``stratum_rows`` and ``drawn_rows``.

    The rows with the lowest seeded hash of ``id_col`` are selected. Counts per hash band identify
    the bands containing those rows, so only slightly more than the sample needs to be sorted.
    """
    require_positive(one_in=one_in)
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    band = integer_divide(col("_ticket"), 2**63 // (one_in * _SELECTED_BANDS))
    df = df.withColumn("_ticket", row_hash)
    df = df.withColumn("_band", least(band, lit(2 * _SELECTED_BANDS)))
    band_counts = df.groupBy(*strata, "_band").agg(count("*").alias("frequency"))
    candidate_bands = (
        with_ranks(band_counts, strata, "_band")
        .withColumn(
            "drawn_rows", integer_divide(col("rows_total") + (one_in - 1), one_in)
        )
        .filter(col("rows_below") < col("drawn_rows"))
    )
    band_window = Window.partitionBy(*strata, "_band").orderBy("_ticket", id_col)
    return (
        df.join(materialize(candidate_bands), [*strata, "_band"])
        .withColumn("_place", col("rows_below") + row_number().over(band_window))
        .filter(col("_place") <= col("drawn_rows"))
        .withColumnRenamed("rows_total", "stratum_rows")
        .drop("_ticket", "_band", "_place", "frequency", "rows_below")
    )
