"""Estimate the separate effects of line, product, station and shift on failures.

This is a Poisson regression, fitted by Newton's method. Spark's implementation has no step-size
control and fails to match the marginal totals when a line and a station are nearly collinear.
"""

from __future__ import annotations

from itertools import combinations
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, least, lit, zeroifnull

from yieldline.functions.measures import aggregate_counts
from yieldline.functions.text import lookup
from yieldline.model import Model
from yieldline.sources.scratch import materialize

EFFECTS = {
    "line_id": "line_factor",
    "product_id": "product_factor",
    "station_id": "station_factor",
    "shift_name": "shift_factor",
}

# Convergence tolerance between each level's expected and observed failures.
_TOLERANCE = {"rtol": 0.0005, "atol": 0.02}
_MAX_STEPS = 200
_MAX_STEP_SIZE = 5


def defect_factor_fit(model: Model) -> DataFrame:
    """Fit four multiplicative factors and return observed and expected failures per cell.

    A cell is one combination of line, product, station and shift. For each level of each factor,
    expected failures sum to the observed total. The line factor absorbs the base rate; the others
    are centred around 1.
    """
    return fit_cells(aggregate_counts(model.tests, *EFFECTS))


def fit_cells(cells: DataFrame) -> DataFrame:
    """Fit the ``defect_factor_fit`` model to counts already aggregated by the four factors."""
    columns = [*EFFECTS, "tested_units", "failed_units"]
    cells = materialize(cells.select(*columns))
    return _apply_factors(cells, _fit_log_factors(cells)).select(
        *columns, "expected_failures", *EFFECTS.values()
    )


def _fit_log_factors(cells: DataFrame) -> pd.Series:
    """Estimate the log factor of each level (e.g. ``line_id=3``) with at least one failure."""
    observed, tested = (
        _margins(matrix)
        for matrix in _cross_sums(cells, "failed_units", "tested_units")
    )
    if not observed.any():
        return observed[:0]
    base_rate = observed.sum() / tested.sum()
    observed = observed[observed > 0]
    levels = observed.index
    reference_rate = np.where(levels.str.startswith("line_id="), 1, base_rate)
    log_factors = np.log(observed / tested[levels] / reference_rate)

    step, best_log_likelihood = 0, -np.inf
    for _ in range(_MAX_STEPS):
        candidate = log_factors + step
        (expected_sums,) = _cross_sums(
            _apply_factors(cells, candidate), "expected_failures"
        )
        hessian = expected_sums.loc[levels, levels]
        expected = _margins(hessian)
        if np.allclose(expected, observed, **_TOLERANCE):
            return candidate
        log_likelihood = observed @ candidate - expected.sum() / len(EFFECTS)
        if log_likelihood >= best_log_likelihood:
            log_factors = candidate
            best_log_likelihood = log_likelihood
            # Damping limits the step size for weakly identified levels and decays near convergence.
            damping = (observed - expected).abs() / _MAX_STEP_SIZE + 1e-12 * expected
            step = np.linalg.solve(hessian + np.diag(damping), observed - expected)
        else:
            step = step / 2
    raise ArithmeticError(f"the factors did not settle in {_MAX_STEPS} steps")


def _apply_factors(cells: DataFrame, log_factors: pd.Series) -> DataFrame:
    factor_by_level = np.exp(log_factors).to_dict()
    factors = {
        factor: zeroifnull(lookup(_level_label(column), factor_by_level, "double"))
        for column, factor in EFFECTS.items()
    }
    expected = prod(map(col, ["tested_units", *factors]))
    return cells.withColumns(factors).withColumn("expected_failures", expected)


def _level_label(column: str) -> Column:
    return concat(lit(f"{column}="), column)


def _cross_sums(cells: DataFrame, *value_cols: str) -> list[pd.DataFrame]:
    """Return a symmetric matrix per value column, holding its sum for each pair of levels.

    Only these sums are collected to the driver. Their number is bounded by the master data.
    """
    levels = cells.withColumns({name: _level_label(name) for name in EFFECTS})
    grouping_sets = [
        list(names) for size in (1, 2) for names in combinations(EFFECTS, size)
    ]
    sums = (
        levels.groupingSets(grouping_sets, *EFFECTS)
        .agg(*(F.sum(column).cast("double").alias(column) for column in value_cols))
        .select(least(*EFFECTS).alias("a"), greatest(*EFFECTS).alias("b"), *value_cols)
        .toArrow()
        .to_pandas()
    )
    symmetric_sums = pd.concat(
        [sums, sums[sums.a != sums.b].rename(columns={"a": "b", "b": "a"})]
    )
    return [
        symmetric_sums.pivot(index="a", columns="b", values=name).fillna(0)
        for name in value_cols
    ]


def _margins(sums: pd.DataFrame) -> pd.Series:
    return pd.Series(np.diag(sums), sums.index)
