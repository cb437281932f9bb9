"""Serving queries for the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.dashboard import run_dashboard_refresh
from airshed.settings import DEFAULT_CLOCK
from airshed.sources.lake import Lake
from airshed.sources.landing import read_landed, read_store
from airshed.views import series, serving


def dashboard_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Publish all serving views and return summary metrics for each city."""
    return run_dashboard_refresh(Lake(spark, data_dir), clock)


def recent_history(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the last 72 hours of data for each city."""
    return series.recent_history(read_store(spark, data_dir), clock)


def latest_city_rows(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each city's latest stored row (the forecast origin) and its age in hours."""
    return series.get_latest_rows(read_store(spark, data_dir), clock)


def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored AQI value with its health level, range, colours and advice."""
    return series.with_health_levels(read_store(spark, data_dir))


def today_average(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each city's mean AQI and non-null AQI count for the day so far."""
    store_df = read_store(spark, data_dir)
    return serving.today_average(store_df, store_df, clock)


def daily_history(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each city's daily mean AQI over the last three days."""
    return serving.daily_history(read_store(spark, data_dir), clock)


def forecast_list(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return one forecast per city and future date, averaging log entries for the same date."""
    return serving.forecast_list(read_landed(spark, data_dir, "daily_forecasts"), clock)


def seven_day_trend(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Build each city's trend line from the past three days, today and three forecast days."""
    return serving.trend(
        daily_history(spark, data_dir, clock),
        forecast_list(spark, data_dir, clock),
        clock,
    )


def forecast_cards(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each city's dashboard card data for today and its next three forecasts."""
    return serving.cards(
        daily_history(spark, data_dir, clock),
        forecast_list(spark, data_dir, clock),
        clock,
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the bias, MAE and RMSE of served forecasts against observed AQI for each city."""
    forecasts_df = read_landed(spark, data_dir, "daily_forecasts")
    return serving.forecast_accuracy(forecasts_df, read_store(spark, data_dir), clock)
