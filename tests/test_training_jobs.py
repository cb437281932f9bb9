"""Tests for training, the model registry, inference and the daily pipeline.

Run logging, resumption and model promotion do not depend on ensemble size, so those tests use only a few trees. The
last test trains the full-size candidate models.
"""

import os
from dataclasses import replace

import pytest

from airshed.columns import TARGETS
from airshed.errors import EmptyStoreError, ModelUnavailableError
from airshed.features.matrices import training_matrix
from airshed.learning import growing, trees
from airshed.plans import forecasting, serving
from airshed.plans.features_sql import TRAINING_MATRIX
from airshed.settings import MODEL_NAME
from airshed.sources.lake import Lake
from tests.builders import make_registry_rows
from tests.support import records, to_pandas


def _get_version_stages(lake: Lake) -> list[tuple]:
    return records(
        lake.model_versions.read()
        .where(f"model_name = '{MODEL_NAME}'")
        .select("version", "stage")
    )


def _compute_mean_baseline_rmse(matrix) -> list[float]:
    pdf = to_pandas(matrix)
    train, test = (
        pdf.loc[pdf["split"] == split, list(TARGETS)] for split in ("train", "test")
    )
    return (((test - train.mean()) ** 2).mean() ** 0.5).tolist()


@pytest.mark.parametrize(
    ("query", "tables", "error", "message"),
    [
        (
            forecasting.daily_inference,
            {"model_versions": []},
            ModelUnavailableError,
            "no Production version",
        ),
        (
            forecasting.daily_inference,
            {"model_runs": []},
            ModelUnavailableError,
            "input names",
        ),
        (forecasting.daily_inference, {"feature_store": []}, EmptyStoreError, "empty"),
        (
            forecasting.forecast_three_days,
            {"model_weights": []},
            ModelUnavailableError,
            "No weights",
        ),
        (
            forecasting.forecast_three_days,
            {"feature_store": []},
            EmptyStoreError,
            "empty",
        ),
        (serving.latest_city_rows, {"feature_store": []}, EmptyStoreError, "empty"),
        (
            forecasting.score_stored_rows,
            {
                "model_versions": [
                    {**row, "run_id": None}
                    for row in make_registry_rows()["model_versions"]
                ]
            },
            ModelUnavailableError,
            "has no run",
        ),
    ],
)
def test_missing_prerequisites_raise_descriptive_errors(
    spark, make_landing, query, tables, error, message
):
    with pytest.raises(error, match=message):
        query(spark, make_landing(**tables))


@pytest.fixture
def trees_grown_together(monkeypatch) -> list[int]:
    """Record the size of each batch of trees trained in shared passes over the data."""
    batch_sizes = []
    original_grow_levels = growing._grow_levels

    def grow_levels_spy(blocks, partial_trees, *args):
        batch_sizes.append(len(partial_trees))
        original_grow_levels(blocks, partial_trees, *args)

    monkeypatch.setattr(growing, "_grow_levels", grow_levels_spy)
    return batch_sizes
