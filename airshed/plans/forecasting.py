"""Inference and evaluation queries for the Production model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.columns import FORECAST_INPUTS
from airshed.features import future
from airshed.jobs.inference import run_inference
from airshed.learning import explain, forecasting
from airshed.learning.linear import LinearForecaster
from airshed.learning.registry import linear_production_model
from airshed.settings import DEFAULT_CLOCK, FORECAST_DAYS
from airshed.sources.lake import Lake
from airshed.sources.landing import read_landed, read_store


def _load_production_model(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = FORECAST_INPUTS
) -> LinearForecaster:
    versions = read_landed(spark, data_dir, "model_versions")
    weights = read_landed(spark, data_dir, "model_weights")
    return linear_production_model(versions, weights, inputs)


def daily_inference(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Append each city's missing forecasts for the next three days and return all upcoming forecasts."""
    return run_inference(Lake(spark, data_dir), clock)


def missing_forecast_days(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Find which of the next three days have no forecast for each city in the feature store."""
    return forecasting.missing_days(
        read_store(spark, data_dir),
        read_landed(spark, data_dir, "daily_forecasts"),
        clock,
    )


def future_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's next 72 hourly feature rows from its last known pollution values and the weather forecast."""
    weather_df = read_landed(spark, data_dir, "weather_forecasts")
    return future.future_rows(
        future.anchors(read_store(spark, data_dir)), weather_df, 24 * FORECAST_DAYS
    )


def hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's next 72 hourly AQI values with the Production model. Daily forecasts aggregate these."""
    model = _load_production_model(spark, data_dir, future.FUTURE_COLUMNS)
    return forecasting.hourly_forecasts(future_feature_rows(spark, data_dir), model)


def forecast_three_days(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Predict each city's mean AQI for the next three days with the Production model, ignoring existing forecasts."""
    model = _load_production_model(spark, data_dir, future.FUTURE_COLUMNS)
    weather_df = read_landed(spark, data_dir, "weather_forecasts")
    return forecasting.coming_days(
        read_store(spark, data_dir), weather_df, model, clock
    )


def score_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored row at all three horizons with the Production model."""
    return forecasting.score_store(
        read_store(spark, data_dir), _load_production_model(spark, data_dir)
    )


def forecast_from_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every horizon from each city's latest row, using its actual lag and rolling features."""
    return forecasting.forecast_from_anchors(
        read_store(spark, data_dir), _load_production_model(spark, data_dir)
    )


def production_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Production model's error metrics per city and horizon on held-out rows."""
    return forecasting.held_out_errors(
        read_store(spark, data_dir), _load_production_model(spark, data_dir)
    )


def persistence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the persistence forecast (AQI stays unchanged), the baseline for every model."""
    return forecasting.persistence_errors(read_store(spark, data_dir))


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact feature attributions per city for the linear Production model."""
    return explain.linear_attributions(
        read_store(spark, data_dir), _load_production_model(spark, data_dir)
    )
