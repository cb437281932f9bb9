"""Queries over the raw pollution and weather feeds."""

from pyspark.sql import DataFrame, SparkSession

from airshed.columns import KEY_COLUMNS
from airshed.features import cleaning, feeds
from airshed.functions.air_index import SUB_INDICES, IndexScale
from airshed.sources.landing import read_landed
from airshed.views import series


def _load_index_scale(spark: SparkSession, data_dir: str) -> IndexScale:
    return IndexScale.load(read_landed(spark, data_dir, "breakpoints"))


def _read_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.get_latest_readings(read_landed(spark, data_dir, "readings"))


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading received for each city and timestamp, with its version count."""
    return feeds.get_first_deliveries(read_landed(spark, data_dir, "readings"))


def weather_exact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pollution readings to weather observations on city and exact timestamp."""
    weather_df = feeds.get_latest_observations(
        read_landed(spark, data_dir, "weather_obs")
    )
    return feeds.join_weather_exact(_read_latest_readings(spark, data_dir), weather_df)


def weather_nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its city's nearest weather observation within 30 minutes."""
    return feeds.align_feeds(
        read_landed(spark, data_dir, "readings"),
        read_landed(spark, data_dir, "weather_obs"),
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each reading, with invalid values removed and short gaps filled."""
    return cleaning.clean_feed(read_landed(spark, data_dir, "readings"))


def pollutant_sub_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-pollutant AQI sub-indices for each reading."""
    return (
        _load_index_scale(spark, data_dir)
        .with_sub_indices(_read_latest_readings(spark, data_dir))
        .select(*KEY_COLUMNS, *SUB_INDICES)
    )


def overall_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's AQI as the maximum of its sub-indices."""
    aqi_df = _load_index_scale(spark, data_dir).with_index(
        _read_latest_readings(spark, data_dir)
    )
    return aqi_df.select(*KEY_COLUMNS, "us_aqi", "real_aqi", "n_sub_indices")


def daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean AQI and health level from raw readings."""
    return series.daily_index(
        read_landed(spark, data_dir, "readings"), _load_index_scale(spark, data_dir)
    )
