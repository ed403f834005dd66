"""Test-level prediction models. Each ``fit_`` function returns a persistable pipeline model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from yieldline.functions.measures import is_failed, measurement_and_limits
from yieldline.operators.quantiles import quantile, with_ranks
from yieldline.plans.learning.training import training_set
from yieldline.schema import TEST_TYPES
from yieldline.sources.scratch import materialize

FACTORS = ["line_id", "product_id", "station_id", "shift_name"]

# Feature hashing keeps the model size fixed, and categories unseen in training have no effect.
_NUM_HASH_FEATURES = 2**15

# Cycle times are clipped to within this factor of the product's median, in either direction.
_STALL_FACTOR = 2


def fit_failure_risk(tests: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit an L2-regularized logistic regression of failure on line, product, station and shift.

    One pass and one failure, each weighted 0.5, are added as a prior so any input can be fitted.
    """
    label = is_failed().cast("double").alias("label")
    samples = tests.groupBy(*FACTORS, label).agg(_weight())
    regression = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4)
    return Pipeline(stages=[_hasher(), regression]).fit(
        _with_prior(samples, labels=2, weight=0.5)
    )


def score_failure_risk(pipeline_model: PipelineModel, tests: DataFrame) -> DataFrame:
    """Return each test's actual outcome and predicted failure probability."""
    return pipeline_model.transform(tests).select(
        "test_result_id",
        is_failed().alias("failed"),
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def fit_cycle_time(passed_tests: DataFrame) -> PipelineModel:
    """Fit cycle time as the target multiplied by one factor per product, station, line and shift.

    ``passed_tests`` must include the product's target. Stalls are clipped rather than dropped.
    One on-target cycle is added as a prior, so the model predicts the target given no training data.
    """
    cycle_col = "cycle_time_seconds"
    histogram = passed_tests.groupBy("product_id", cycle_col).agg(
        count("*").alias("frequency")
    )
    medians = (
        with_ranks(histogram, ["product_id"], cycle_col)
        .groupBy("product_id")
        .agg(quantile(cycle_col, 0.5).cast("double").alias("median"))
    )
    median = col("median")
    clipped = _clamp(col(cycle_col), median / _STALL_FACTOR, median * _STALL_FACTOR)
    samples = (
        passed_tests.join(materialize(medians), "product_id")
        .groupBy(*FACTORS)
        .agg(
            F.round(avg(log(clipped / _target_seconds())), 6).alias("label"), _weight()
        )
        .dropna(subset="label")
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
    return Pipeline(stages=[_hasher(), regression]).fit(
        _with_prior(samples, labels=1, weight=1.0)
    )


def score_cycle_time(
    pipeline_model: PipelineModel, passed_tests: DataFrame
) -> DataFrame:
    """Return each test's actual, target and predicted cycle time."""
    return pipeline_model.transform(passed_tests).select(
        "test_result_id",
        "cycle_time_seconds",
        "target_cycle_seconds",
        (_target_seconds() * exp("prediction")).alias("predicted_seconds"),
    )


def fit_failure_mode(
    failed_tests: DataFrame, max_depth: int = 8, seed: int = 0
) -> PipelineModel:
    """Fit a decision tree that classifies failed tests by failure mode.

    ``failed_tests`` must include the product, station and failure mode columns. If it is empty,
    the pipeline predicts null.
    """
    features = _failure_features()
    samples = training_set(
        failed_tests.withColumns(features)
        .groupBy("failure_code", *features)
        .agg(_weight())
    )
    indexer = StringIndexer(inputCol="failure_code", outputCol="label").fit(samples)
    if not indexer.labels:
        null_prediction_sql = (
            "SELECT *, CAST(NULL AS STRING) AS predicted_code FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=null_prediction_sql)])
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=max_depth,
            maxBins=64,
            minInstancesPerNode=8,
            seed=seed,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(samples))


def score_failure_mode(
    pipeline_model: PipelineModel, failed_tests: DataFrame
) -> DataFrame:
    """Add ``predicted_code`` to failed tests, which must include the product and station columns."""
    scored = pipeline_model.transform(failed_tests.withColumns(_failure_features()))
    return scored.select(*failed_tests.columns, "predicted_code")


def _failure_features() -> dict[str, Column]:
    """Return numeric features, normalized across products and rounded to group similar failures.

    A measurement whose position between the spec limits is undefined defaults to the midpoint.
    """
    value, lower, upper = measurement_and_limits()
    position = coalesce(try_divide(value - lower, upper - lower), lit(0.5))
    features = {
        "cycle_to_target": F.round(
            _clamp(col("cycle_time_seconds") / _target_seconds(), 0, 5), 2
        ),
        "position_in_spec": F.round(_clamp(position, -2, 3), 1),
        "side_out_of_spec": when(value < lower, -1).when(value > upper, 1).otherwise(0),
        "unmeasured": value.isNull(),
        "station": col("station_id"),
        **{
            f"at_{test_type.lower()}": col("test_type") == test_type
            for test_type in TEST_TYPES
        },
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _weight() -> Column:
    return count("*").cast("double").alias("weight")


def _target_seconds() -> Column:
    return greatest(col("target_cycle_seconds").cast("double"), lit(0.01))


def _hasher() -> FeatureHasher:
    return FeatureHasher(
        inputCols=FACTORS,
        categoricalCols=FACTORS,
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )


def _with_prior(samples: DataFrame, labels: int, weight: float) -> DataFrame:
    """Add one pseudo-observation with null factors for each label in ``range(labels)``."""
    prior = samples.sparkSession.range(labels, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(weight).alias("weight")
    )
    return training_set(samples.unionByName(prior, allowMissingColumns=True))
