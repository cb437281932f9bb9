"""Exploratory analysis and data profiling queries over the stored time series."""

from pyspark.sql import DataFrame, SparkSession

from airshed.columns import DERIVED_FEATURES, FEATURE_ROW_COLUMNS, TARGETS
from airshed.features.derived import add_derived_features
from airshed.jobs.exploration import run_exploration
from airshed.operators.hot_cities import HotCities
from airshed.operators.slices import Slices
from airshed.sources.lake import Lake
from airshed.sources.landing import read_landed, read_store
from airshed.views import distributions, profiling, series


def _load_store_and_hot_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotCities]:
    store_df = read_store(spark, data_dir)
    return store_df, HotCities.find(store_df)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration report tables and return a summary per city."""
    return run_exploration(Lake(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, quartiles, min and max per city and measure."""
    return profiling.describe(*_load_store_and_hot_cities(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per city and measure, ranked by descending null count."""
    return profiling.null_profile(read_store(spark, data_dir))


def index_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI histogram with 50 equal-width bins."""
    return distributions.histogram(read_store(spark, data_dir))


def index_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate of each city's AQI to overlay on its histogram."""
    return distributions.density(read_store(spark, data_dir))


def index_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's AQI over 20 bins of each pollutant and weather measure, as a scalable scatter plot."""
    return distributions.index_by_measure_bin(read_store(spark, data_dir))


def index_box_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI quartiles, whiskers and outlier counts, per calendar month and overall."""
    return profiling.box_by_month(*_load_store_and_hot_cities(spark, data_dir))


def index_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose AQI falls outside their city's 1.5 * IQR fences."""
    return profiling.find_outliers(*_load_store_and_hot_cities(spark, data_dir))


def monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly mean AQI, including months with no data."""
    return series.monthly_index(read_store(spark, data_dir))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a continuous hourly grid so gaps are explicit and lags are measured in hours."""
    return series.hourly_grid(read_store(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean AQI by hour of day, with a 95% confidence interval."""
    return profiling.hourly_profile(read_store(spark, data_dir))


def smoothed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AQI value with its 24-row moving average."""
    return series.smoothed_index(read_store(spark, data_dir))


def index_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per city and health level."""
    return profiling.level_counts(read_store(spark, data_dir))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five stored rows for each city."""
    return series.preview(read_store(spark, data_dir))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's correlation matrix of the six pollutants and AQI."""
    return profiling.pollutant_correlations(read_store(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the weather measures by their correlation with each city's AQI."""
    return profiling.weather_correlations(read_store(spark, data_dir))


def index_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI autocorrelation at lags of 1 and 24 rows."""
    store_df = read_store(spark, data_dir)
    return profiling.autocorrelation(store_df, Slices.plan(store_df))


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's full correlation matrix of AQI and its 1-row and 24-row lags."""
    store_df = read_store(spark, data_dir)
    return profiling.lag_correlations(store_df, Slices.plan(store_df))


def feature_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each feature row column, including derived features and targets."""
    features_df = add_derived_features(
        read_store(spark, data_dir), (*DERIVED_FEATURES, *TARGETS)
    )
    return profiling.column_inventory(
        features_df.selectExpr(*FEATURE_ROW_COLUMNS, *TARGETS)
    )


def approx_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 99th-percentile caps with quantile sketches (rank error 0.001) and report the values above them."""
    return profiling.approximate_caps(read_store(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the entire raw pollution feed in one pass, with approximate quartiles (rank error 0.001)."""
    return profiling.approximate_quartiles(read_landed(spark, data_dir, "readings"))
