"""Deduplication and time alignment of the landed pollution and weather feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.columns import KEY_COLUMNS, READING_VALUES, WEATHER
from airshed.operators.dedupe import dedupe_by_max
from airshed.operators.nearest import nearest_join
from airshed.operators.slices import Slices

WEATHER_TOLERANCE = timedelta(minutes=30)


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest revision per (city, ts), with its key, ``reading_id`` and reading values."""
    return dedupe_by_max(
        readings_df.select(*KEY_COLUMNS, "reading_id", *READING_VALUES),
        KEY_COLUMNS,
        "reading_id",
    )


def get_latest_observations(observations_df: DataFrame) -> DataFrame:
    """Return the latest revision per (city, ts), with its key, ``obs_id`` and weather measures."""
    return dedupe_by_max(
        observations_df.select(*KEY_COLUMNS, "obs_id", *WEATHER), KEY_COLUMNS, "obs_id"
    )


def get_first_deliveries(readings_df: DataFrame) -> DataFrame:
    """Return the first delivery per (city, ts), with the number of distinct deliveries in ``n_versions``."""
    value_cols = ["fetched_at", *READING_VALUES]
    deliveries_df = readings_df.groupBy(*KEY_COLUMNS, "reading_id").agg(
        *(expr(f"first({name}) AS {name}") for name in value_cols)
    )
    return deliveries_df.groupBy(*KEY_COLUMNS).agg(
        *(
            expr(f"min_by({name}, reading_id) AS {name}")
            for name in ["reading_id", *value_cols]
        ),
        expr("count(*) AS n_versions"),
    )


def plan_shared_slices(pollution_df: DataFrame, weather_df: DataFrame) -> Slices:
    """Plan slices over the union of both feeds' keys. The plan is also valid for any subset of their rows."""
    return Slices.plan(
        pollution_df.select(*KEY_COLUMNS).union(weather_df.select(*KEY_COLUMNS))
    )


def with_nearest_weather(
    pollution_df: DataFrame, weather_df: DataFrame, slices: Slices
) -> DataFrame:
    """Join each pollution row to the nearest weather row within 30 minutes, adding its measures and ``weather_ts``.

    Both inputs must be unique on (city, ts).
    """
    left_df = pollution_df.select(*KEY_COLUMNS, *READING_VALUES)
    right_df = weather_df.select(*KEY_COLUMNS, *WEATHER)
    return nearest_join(left_df, right_df, slices, WEATHER_TOLERANCE, "weather_ts")


def join_weather_exact(pollution_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Inner join pollution and weather on (city, ts). Both inputs must be unique on the join key."""
    return pollution_df.select(*KEY_COLUMNS, *READING_VALUES).join(
        weather_df.select(*KEY_COLUMNS, *WEATHER), list(KEY_COLUMNS)
    )


def align_feeds(
    pollution_df: DataFrame,
    weather_df: DataFrame,
    slices: Slices | None = None,
    version_exprs: tuple[str, str] = ("reading_id", "obs_id"),
) -> DataFrame:
    """Deduplicate the raw feeds and join each pollution row to its nearest weather row, in one shuffle.

    ``version_exprs`` holds one SQL expression per feed. The row with the highest value per (city, ts) is kept
    as the latest.
    """
    left_df = pollution_df.selectExpr(
        *KEY_COLUMNS, f"{version_exprs[0]} AS version", *READING_VALUES
    )
    right_df = weather_df.selectExpr(
        *KEY_COLUMNS, f"{version_exprs[1]} AS version", *WEATHER
    )
    slices = slices or plan_shared_slices(pollution_df, weather_df)
    return nearest_join(
        left_df, right_df, slices, WEATHER_TOLERANCE, "weather_ts", "version"
    ).drop("version")
