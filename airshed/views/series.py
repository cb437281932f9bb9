"""Time series views for reporting: recent history, resampling, health levels and previews."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, avg, col, count, desc, expr, row_number, trunc

from airshed.columns import KEY_COLUMNS, MEASURES, STORED_COLUMNS
from airshed.features.cleaning import clean_feed
from airshed.features.derived import add_derived_features
from airshed.features.future import anchors, require_rows
from airshed.functions.air_index import IndexScale
from airshed.functions.levels import level_text
from airshed.functions.utc import (
    MICROS_PER_HOUR,
    epoch_micros,
    hour_start,
    timestamp_literal,
    utc_date,
)
from airshed.operators.slices import Slices


def mean_index_aggregates() -> list[Column]:
    """Build the ``avg_aqi`` and ``n_values`` aggregates over a group's non-null AQI values."""
    return [expr("avg(real_aqi) AS avg_aqi"), expr("count(real_aqi) AS n_values")]


def daily_means(df: DataFrame) -> DataFrame:
    """Compute the mean AQI per city and UTC ``day``, omitting days with no rows."""
    return df.groupBy("city", utc_date().alias("day")).agg(*mean_index_aggregates())


def daily_index(readings_df: DataFrame, scale: IndexScale) -> DataFrame:
    """Compute each city's daily mean AQI and its health level ``label`` from the raw feed."""
    return daily_means(scale.with_index(clean_feed(readings_df))).withColumn(
        "label", level_text("avg_aqi", "label")
    )


def recent_history(
    store: DataFrame, as_of: datetime, hours: int = 72, city: str | None = None
) -> DataFrame:
    """Return stored rows from ``hours`` before ``as_of`` onward, optionally filtered to one city."""
    recent_df = store.filter(
        col("ts") >= timestamp_literal(as_of - timedelta(hours=hours))
    ).selectExpr(*STORED_COLUMNS)
    return recent_df if city is None else recent_df.filter(col("city") == city)


def get_latest_rows(store: DataFrame, as_of: datetime) -> DataFrame:
    """Return each city's latest row with its ``age_hours`` relative to ``as_of``. Raises if the store is empty."""
    age_hours = expr(f"({epoch_micros(as_of)} - unix_micros(ts)) / {MICROS_PER_HOUR}")
    return anchors(require_rows(store)).withColumn("age_hours", age_hours)


def with_health_levels(store: DataFrame) -> DataFrame:
    """Return each AQI value with the range, label, colours and advice for its health level."""
    attributes = ("level_range", "label", "color", "gradient", "description")
    return store.select(*KEY_COLUMNS, "real_aqi").withColumns(
        {name: level_text("real_aqi", name) for name in attributes}
    )


def smoothed_index(store: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Return each AQI value with its 24-row rolling mean, ``aqi_24h_avg``."""
    return add_derived_features(store, ["aqi_24h_avg"], slices).select(
        *KEY_COLUMNS, "real_aqi", "aqi_24h_avg"
    )


def preview(store: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each city's first (``side`` 'head') and last ('tail') rows, numbered chronologically in ``place``.

    Spark applies the rank limit before the shuffle, so each scan task emits only a few rows per city.
    """
    city_window = Window.partitionBy("city")

    def select_top_rows(side: str, order_by: Column) -> DataFrame:
        top_df = store.withColumn(
            "place", row_number().over(city_window.orderBy(order_by))
        ).filter(f"place <= {num_rows}")
        numbered_df = top_df.withColumn(
            "place", row_number().over(city_window.orderBy("ts"))
        )
        return numbered_df.selectExpr(
            "city", f"'{side}' AS side", "place", "ts", *MEASURES
        )

    return select_top_rows("head", asc("ts")).union(select_top_rows("tail", desc("ts")))


def hourly_grid(store: DataFrame) -> DataFrame:
    """Resample each city to hourly means, including empty hours, and add the AQI from exactly 24 hours earlier.

    Rows are aggregated by hour first, so the windows process at most one row per hour regardless of feed frequency.
    """
    hourly_df = store.groupBy("city", hour_start().alias("measured")).agg(
        count("*").alias("n_rows"),
        avg("pm2_5").alias("pm2_5"),
        avg("real_aqi").alias("real_aqi"),
    )
    gap_end_sql = "coalesce(unix_seconds(lead(measured) OVER (PARTITION BY city ORDER BY measured)) - 3600, start)"
    return (
        hourly_df.selectExpr("*", "unix_seconds(measured) AS start")
        .selectExpr("*", f"{gap_end_sql} AS gap_end")
        .selectExpr(
            "*", "posexplode(sequence(start, gap_end, 3600L)) AS (step, seconds)"
        )
        .selectExpr(
            "city",
            "timestamp_seconds(seconds) AS hour_start",
            "if(step = 0, n_rows, 0) AS n_rows",
            "if(step = 0, pm2_5, NULL) AS pm2_5",
            "if(step = 0, real_aqi, NULL) AS real_aqi",
        )
        .selectExpr(
            "*",
            "lag(real_aqi, 24) OVER (PARTITION BY city ORDER BY hour_start) AS aqi_24h_before",
        )
    )


def monthly_index(store: DataFrame) -> DataFrame:
    """Compute the mean AQI for every calendar month in each city's date range, including empty months."""
    monthly_df = store.groupBy("city", trunc(utc_date(), "month").alias("month")).agg(
        *mean_index_aggregates()
    )
    next_month_sql = "lead(month) OVER (PARTITION BY city ORDER BY month)"
    return (
        monthly_df.selectExpr(
            "*", f"coalesce(int(months_between({next_month_sql}, month)), 1) AS length"
        )
        .selectExpr("*", "explode(sequence(0, length - 1)) AS step")
        .selectExpr(
            "city",
            "last_day(add_months(month, step)) AS month_end",
            "if(step = 0, avg_aqi, NULL) AS avg_aqi",
            "if(step = 0, n_values, 0) AS n_values",
        )
    )
