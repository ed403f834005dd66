"""Tests for fitted models: holdout accuracy, data leakage and edge-case training data."""

from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from tests.compare import values
from tests.floor import day
from yieldline import schema
from yieldline.plans.learning import predictors
from yieldline.plans.learning.factors import fit_cells
from yieldline.plans.reports.jobs import result_detail

MARCH = datetime(2026, 3, 1)
LAST_WEEK = datetime(2026, 3, 25)


def table(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def detail(spark, sample):
    return table(result_detail(spark, sample))


def assert_margins_fit(fitted_pdf):
    factors = fitted_pdf[
        ["line_factor", "product_factor", "station_factor", "shift_factor"]
    ]
    assert np.isfinite(factors).all(axis=None) and (factors >= 0).all(axis=None)
    assert np.allclose(
        fitted_pdf.expected_failures, fitted_pdf.tested_units * factors.prod(axis=1)
    )
    for key, factor in zip(predictors.FACTORS, factors):
        assert (fitted_pdf.groupby(key)[factor].nunique() == 1).all()
        margins = fitted_pdf.groupby(key)[["failed_units", "expected_failures"]].sum()
        tolerance = np.maximum(0.001 * margins.failed_units, 0.05)
        assert (
            (margins.expected_failures - margins.failed_units).abs() <= tolerance
        ).all()


def test_factors_fit_sparse_cells_with_skewed_counts(spark):
    rng, cells = Random(7), {}
    for _ in range(25):
        tested_units = int(10 ** rng.uniform(0, 10))
        cell_key = (*rng.choices(range(8), k=3), rng.choice(schema.SHIFTS))
        cells[cell_key] = (
            *cell_key,
            tested_units,
            int(tested_units * rng.choice([0, 0, 0.001, 0.5, 1])),
        )
    columns = [*predictors.FACTORS, "tested_units", "failed_units"]
    assert_margins_fit(
        table(fit_cells(spark.createDataFrame(list(cells.values()), columns)))
    )


def write_random_history(floor, failure_probability):
    rng = Random(6)
    for _ in range(12_000):
        record = {
            name: rng.randint(1, 3) for name in ("line_id", "station_id", "lot_id")
        }
        record["shift_name"] = rng.choice(schema.SHIFTS)
        record["operator_code"] = f"OP{rng.randint(1, 20)}"
        record["tested_at"] = day(rng.randrange(70))
        floor.test(
            "FAIL" if rng.random() < failure_probability(record) else "PASS", **record
        )
    return floor.save()
