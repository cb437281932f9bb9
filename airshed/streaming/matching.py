"""Streaming nearest-timestamp join of pollution and weather. Either side may arrive first or be revised later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airshed.features.feeds import (
    WEATHER_TOLERANCE,
    get_latest_observations,
    get_latest_readings,
    plan_shared_slices,
    with_nearest_weather,
)
from airshed.functions.utc import MICROS_PER_DAY, to_micros
from airshed.operators.lookup import Lookup
from airshed.session import run_concurrently
from airshed.sources.tables import KeyedTable, BatchWrite
from airshed.streaming.readings import STORED_READING_IS_NEWER
from airshed.streaming.runner import StreamJob


def rematch_affected_rows(
    pollution: KeyedTable,
    weather: KeyedTable,
    pollution_write: BatchWrite,
    weather_write: BatchWrite,
) -> DataFrame:
    """Join the stored pollution rows that the two writes may affect to their nearest stored weather observation.

    For each city and day, these run from the first to the last row that is new or within tolerance of new weather.
    """
    extents = [*pollution_write.extents, *weather_write.extents]
    pollution_df = pollution.near(extents, WEATHER_TOLERANCE)
    weather_df = weather.near(extents, 2 * WEATHER_TOLERANCE)
    slices = plan_shared_slices(pollution_df, weather_df)
    if pollution_write.is_whole_table:
        return with_nearest_weather(pollution_df, weather_df, slices)
    pollution_ranges_df, weather_ranges_df = (
        write.rows.selectExpr(
            "city", "unix_micros(ts) AS _from", "unix_micros(ts) AS _to"
        )
        for write in (pollution_write, weather_write)
    )
    affected_ranges = _build_daily_range_lookup(
        pollution_ranges_df.union(_widen_ranges(weather_ranges_df))
    )
    # Weather outside the tolerance cannot affect a match, so filter it out only if that needs no extra shuffle.
    search_ranges = _build_daily_range_lookup(_widen_ranges(affected_ranges.values))
    candidate_weather_df = (
        _filter_to_ranges(weather_df, search_ranges)
        if search_ranges.is_small
        else weather_df
    )
    return with_nearest_weather(
        _filter_to_ranges(pollution_df, affected_ranges), candidate_weather_df, slices
    )


def _widen_ranges(ranges_df: DataFrame) -> DataFrame:
    margin = to_micros(WEATHER_TOLERANCE)
    return ranges_df.selectExpr(
        "city", f"_from - {margin} AS _from", f"_to + {margin} AS _to"
    )


def _build_daily_range_lookup(ranges_df: DataFrame) -> Lookup:
    """Build a lookup with one range per city and day, covering all ranges that overlap that day."""
    day_col = expr(
        f"explode(sequence(_from div {MICROS_PER_DAY}, _to div {MICROS_PER_DAY}))"
    )
    by_day = ranges_df.withColumn("_day", day_col).groupBy("city", "_day")
    return Lookup.of(
        by_day.agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")),
        ["city", "_day"],
    )


def _filter_to_ranges(df: DataFrame, day_ranges: Lookup) -> DataFrame:
    with_day_df = df.withColumn("_day", expr(f"unix_micros(ts) div {MICROS_PER_DAY}"))
    return day_ranges.attach(with_day_df).filter(
        "unix_micros(ts) BETWEEN _from AND _to"
    )


class WeatherMatch(StreamJob):
    """Joins each reading to the nearest weather observation. A closer or revised one replaces an earlier match."""

    name = "weather_match"
    feeds = ("readings", "weather_obs")

    def apply(self, readings_df: DataFrame, observations_df: DataFrame) -> None:
        pollution = self.state("readings")
        weather = self.state("observations")
        stored_is_newer = "stored.obs_id > batch.obs_id"
        pollution_write, weather_write = run_concurrently(
            self.lake.spark,
            lambda: pollution.upsert(
                get_latest_readings(readings_df),
                STORED_READING_IS_NEWER,
                source=readings_df,
            ),
            lambda: weather.upsert(
                get_latest_observations(observations_df),
                stored_is_newer,
                source=observations_df,
            ),
        )
        self.table.upsert(
            rematch_affected_rows(pollution, weather, pollution_write, weather_write),
            source=pollution_write.rows,
        )
