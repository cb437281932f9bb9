"""Queries over the run log and the model registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from airshed.learning import registry
from airshed.settings import DEFAULT_CLOCK
from airshed.sources.lake import Lake
from airshed.sources.landing import read_landed


def _read_versions_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, data_dir, "model_versions"), read_landed(
        spark, data_dir, "model_runs"
    )


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Production version and the input names in its signature."""
    return registry.get_production_models(*_read_versions_and_runs(spark, data_dir))


def run_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each training run's parameters and metrics into rows for comparing runs."""
    return registry.flatten_run_logs(read_landed(spark, data_dir, "model_runs"))
