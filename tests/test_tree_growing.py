"""Tests that tree training matches Spark ML with fewer passes over the data, regardless of partitioning."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from airshed.columns import TARGETS
from airshed.learning import growing
from airshed.learning.trees import array_sql, fit_ensembles, with_predictions
from airshed.session import materialize
from tests.support import (
    assert_same_rows,
    ts_at,
    from_pandas,
    count_spark_jobs,
    to_pandas,
)

INPUTS = ["first", "second", "third"]


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a training matrix with low-cardinality features, so each distinct value gets its own bin."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 20, (2000, 3)).astype(float), columns=INPUTS)
    for weight, target in enumerate([*TARGETS, "real_aqi"], start=1):
        pdf[target] = (
            weight * pdf["first"]
            + pdf["second"] * pdf["third"] / 5
            + rng.normal(0, 1, len(pdf))
        )
    pdf["ts"] = pd.date_range(ts_at(0), periods=len(pdf), freq="h", unit="us")
    return materialize(from_pandas(spark, pdf.assign(city="A", split="train")))


def _with_feature_vector(df):
    return df.withColumn("features", array_to_vector(expr(array_sql(INPUTS))))


def _fit(candidate, matrix, **overrides):
    return candidate.learner(matrix, inputs=INPUTS, **(candidate.settings | overrides))


def _count_fit_jobs(candidate, matrix, **overrides) -> int:
    return count_spark_jobs(
        matrix.sparkSession, lambda: _fit(candidate, matrix, **overrides)
    )


@pytest.mark.parametrize("branch_rows", [500, 5000])
def test_grouped_subtree_training_matches_level_wise_training(
    matrix, monkeypatch, branch_rows
):
    features_sql = "array(first + second)"

    def fit_and_predict():
        (forest,) = fit_ensembles(
            matrix, features_sql, ["real_aqi"], [growing.Forest(numTrees=3, maxDepth=4)]
        )
        return with_predictions(matrix, features_sql, {"prediction": forest})

    level_wise_df = fit_and_predict()
    monkeypatch.setattr(growing, "_SHALLOW_DEPTH", 0)
    monkeypatch.setattr(growing, "_BRANCH_ROWS", branch_rows)
    assert_same_rows(fit_and_predict(), level_wise_df, tolerance=0)
