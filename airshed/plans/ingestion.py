"""Queries that ingest provider payloads and raw feeds into the feature store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airshed.columns import KEY_COLUMNS, READING_VALUES, STORED_COLUMNS
from airshed.functions.air_index import IndexScale
from airshed.jobs import ingest, intake, store
from airshed.settings import DEFAULT_CLOCK
from airshed.sources import payloads
from airshed.sources.lake import Lake
from airshed.sources.landing import read_landed


def parse_pollution_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pollution provider's JSON payloads into typed rows, one per list entry that has a timestamp."""
    return payloads.parse(
        read_landed(spark, data_dir, "pollution_payloads"), payloads.POLLUTION_PROVIDER
    )


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather provider's payloads, which hold one array per measure, into one typed row per timestamp."""
    return payloads.parse(
        read_landed(spark, data_dir, "weather_payloads"), payloads.WEATHER_PROVIDER
    )


def pollution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollution provider's latest record per city and timestamp, with AQI computed from the raw values."""
    aqi_scale = IndexScale.load(read_landed(spark, data_dir, "breakpoints"))
    latest_df = payloads.newest_entries(parse_pollution_payloads(spark, data_dir))
    return aqi_scale.with_index(latest_df).select(
        *KEY_COLUMNS, *READING_VALUES, "real_aqi"
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every provider payload and quarantine failures for refetching."""
    return intake.run_validation(Lake(spark, data_dir))


def backfill_features(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Rebuild 90 days of features and targets from provider payloads and upsert them into the feature store."""
    return ingest.run_backfill(Lake(spark, data_dir), clock).rows


def hourly_ingest(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert and return each city's latest hour, with features computed from 200 hours of history."""
    return ingest.run_hourly_ingest(Lake(spark, data_dir), clock).rows


def hourly_ingest_replay(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Replay the last six hourly runs in order and return the rows written."""
    return ingest.run_replay(Lake(spark, data_dir), clock - timedelta(hours=5), clock)


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each city's series up to the end of the landed feeds and return the new feature rows."""
    return ingest.run_catch_up(Lake(spark, data_dir)).rows


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest readings by key and return the updated feature store."""
    lake = Lake(spark, data_dir)
    store.run_readings_upsert(lake)
    return lake.store.read().selectExpr(*STORED_COLUMNS)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per city that upserting the readings would insert, update and leave unchanged."""
    store_df = read_landed(spark, data_dir, "feature_store")
    readings_df = read_landed(spark, data_dir, "readings")
    return store.preview_readings_upsert(store_df, readings_df)


def export_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature store as one numbered, separately loadable series per city, and read the export back."""
    return store.run_export(Lake(spark, data_dir))
