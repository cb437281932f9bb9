"""Queries that run a streaming job over all landed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.lake import Lake
from airshed.streaming.matching import WeatherMatch
from airshed.streaming.payloads import ContinuousIngest, PollutionEntries
from airshed.streaming.readings import (
    DailyIndex,
    FirstReadings,
    HourlyMeans,
    ReadingsUpsert,
)
from airshed.streaming.windows import WindowFeatures


def stream_pollution_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pollution API responses into typed records as they arrive."""
    return PollutionEntries(Lake(spark, data_dir)).drain()


def stream_first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings stream by city and timestamp, keeping the first reading."""
    return FirstReadings(Lake(spark, data_dir)).drain()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean pollutant levels per city, updating them when late readings arrive."""
    return HourlyMeans(Lake(spark, data_dir)).drain()


def stream_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean AQI, with revised readings replacing earlier values."""
    return DailyIndex(Lake(spark, data_dir)).drain()


def stream_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed reading to the nearest streamed weather observation within 30 minutes."""
    return WeatherMatch(Lake(spark, data_dir)).drain()


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings stream into the feature store and return the merged table."""
    return ReadingsUpsert(Lake(spark, data_dir)).drain()


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features over the readings stream, recomputing them when late readings arrive."""
    return WindowFeatures(Lake(spark, data_dir)).drain()


def stream_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion of both providers' API responses and return the feature rows written to the store."""
    return ContinuousIngest(Lake(spark, data_dir)).drain()
