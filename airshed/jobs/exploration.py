"""The exploration report: a statistical profile of the feature store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.operators.merge import combine_per_city
from airshed.operators.slices import Slices
from airshed.session import run_concurrently
from airshed.sources.lake import Lake
from airshed.sources.reports import Report
from airshed.views import distributions, profiling, series


def run_exploration(lake: Lake, output: str | None = None) -> DataFrame:
    """Publish the exploration report and return an overview with one row per city."""
    store_df = lake.store.read()
    slices = Slices.plan(store_df)
    views = {
        "describe_columns": partial(profiling.describe, hot=slices.hot),
        "null_profile": profiling.null_profile,
        "index_histogram": distributions.histogram,
        "index_box_by_month": partial(profiling.box_by_month, hot=slices.hot),
        "index_level_counts": profiling.level_counts,
        "monthly_index": series.monthly_index,
        "hourly_profile": profiling.hourly_profile,
        "smoothed_index": partial(series.smoothed_index, slices=slices),
        "pollutant_correlations": profiling.pollutant_correlations,
        "weather_correlations": profiling.weather_correlations,
        "index_autocorrelation": partial(profiling.autocorrelation, slices=slices),
    }
    tables = run_concurrently(
        lake.spark, *(partial(view, store_df) for view in views.values())
    )
    report = Report(lake.spark, output or lake.path("exploration"))
    report.publish(dict(zip(views, tables)))
    return build_overview(report)


def build_overview(report: Report) -> DataFrame:
    """Build per-city summary statistics from the published tables, without rescanning the feature store."""
    return combine_per_city(
        report.read("smoothed_index")
        .groupBy("city")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        ),
        report.read("null_profile")
        .groupBy("city")
        .agg(expr("sum(n_null) AS null_cells")),
        report.read("describe_columns")
        .filter("column_name = 'real_aqi'")
        .selectExpr("city", "mean AS aqi_mean", "std AS aqi_std", "p50 AS aqi_median"),
        report.read("index_box_by_month")
        .filter("month = 0")
        .select("city", "n_outliers"),
        report.read("pollutant_correlations")
        .filter("column_a = 'pm2_5' AND column_b = 'real_aqi'")
        .selectExpr("city", "correlation AS pm2_5_corr"),
        report.read("index_autocorrelation")
        .filter("lag_rows = 24")
        .selectExpr("city", "correlation AS lag_24_corr"),
    ).fillna(0, "n_outliers")
