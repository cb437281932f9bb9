"""Queries that turn stored time series into model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from airshed.columns import (
    CONTINUOUS_MEASURES,
    INTERACTIONS,
    KEY_COLUMNS,
    LAGS,
    POLLUTANTS,
    ROLLING,
    TARGETS,
)
from airshed.features import cleaning, matrices
from airshed.features.derived import add_derived_features
from airshed.operators import gaps, sampling
from airshed.operators.hot_cities import HotCities
from airshed.operators.slices import Slices
from airshed.settings import EXPLANATION_SAMPLE_SIZE
from airshed.sources.landing import read_store

_CALENDAR = (
    "hour",
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "quarter",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)


def _derive_store_features(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    return add_derived_features(read_store(spark, data_dir), names).selectExpr(
        *KEY_COLUMNS, *names
    )


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_store(spark, data_dir)
        .select(*KEY_COLUMNS, "real_aqi")
        .filter("real_aqi IS NOT NULL")
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap pollutants and AQI at each city's 99th percentile, leaving so2 and co unchanged."""
    return cleaning.cap_outliers(
        read_store(spark, data_dir).select(*KEY_COLUMNS, *POLLUTANTS, "real_aqi")
    )


def fill_all_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in every stored series: forward-fill, then backward-fill, then default to zero."""
    df = read_store(spark, data_dir)
    return gaps.fill_all_gaps(df, Slices.plan(df), CONTINUOUS_MEASURES).selectExpr(
        *KEY_COLUMNS, *CONTINUOUS_MEASURES
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UTC calendar features and their cyclic encodings for every stored timestamp."""
    return _derive_store_features(spark, data_dir, _CALENDAR)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 and AQI lags at offsets from 1 to 72 rows."""
    return _derive_store_features(spark, data_dir, LAGS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of PM2.5, and rolling means of the preceding AQI values."""
    return _derive_store_features(spark, data_dir, ROLLING)


def weather_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features: PM2.5 multiplied by temperature, wind speed and humidity."""
    return _derive_store_features(spark, data_dir, INTERACTIONS)


def future_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with the AQI 24, 48 and 72 rows ahead."""
    return _derive_store_features(spark, data_dir, ("real_aqi", *TARGETS))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 45 forecasting features and three targets, with a chronological train/test split per city."""
    return matrices.training_matrix(read_store(spark, data_dir))


def global_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number rows chronologically across all cities and apply an 80/20 train/test split."""
    return matrices.split_all_cities(read_store(spark, data_dir).select(*KEY_COLUMNS))


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null measures with means computed from the training rows only."""
    return matrices.impute_measures(read_store(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random 80/20 train/test split to rows with a non-null AQI."""
    return _read_labelled_rows(spark, data_dir).withColumn(
        "split", sampling.random_split()
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample up to 500 rows with a non-null AQI per city, including the city's count of eligible rows."""
    labelled_df = _read_labelled_rows(spark, data_dir)
    counts_df = labelled_df.groupBy("city").agg(count("*").alias("n_population"))
    sample_df = sampling.sample_per_city(
        labelled_df, EXPLANATION_SAMPLE_SIZE, HotCities.find(labelled_df)
    )
    return sample_df.join(counts_df, "city").select(
        "city", "draw", "ts", "real_aqi", "n_population"
    )
