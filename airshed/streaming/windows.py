"""Lag and rolling features over the readings stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from airshed.columns import KEY_COLUMNS, LAG_OFFSETS, LAGS, ROLLING, ROLLING_LENGTHS
from airshed.features.cleaning import without_invalid
from airshed.features.derived import add_derived_features
from airshed.features.feeds import get_latest_readings
from airshed.functions.utc import day_start
from airshed.operators.hot_cities import HotCities
from airshed.operators.lookup import Lookup
from airshed.operators.slices import Slices
from airshed.streaming.readings import STORED_READING_IS_NEWER, recompute_buckets
from airshed.streaming.runner import StreamJob

MAX_LOOKBACK_ROWS = max(*LAG_OFFSETS, *ROLLING_LENGTHS)


class WindowFeatures(StreamJob):
    """Maintains lags and rolling statistics. A late or revised reading also recomputes the 72 rows after it.

    Those rows, and the 72 preceding rows they depend on, may span any number of days. A small table of row counts
    per city and day identifies those days, so the rest of the series is not read.
    """

    name = "window_features"
    feeds = ("readings",)

    def apply(self, readings_df: DataFrame) -> None:
        series = self.state("series")
        daily_counts = self.state("day_sizes")
        aqi_df = without_invalid(
            self.lake.scale.with_index(get_latest_readings(readings_df))
        )
        values_df = aqi_df.select(*KEY_COLUMNS, "reading_id", "pm2_5", "real_aqi")
        write = series.upsert(
            values_df, keep_stored_if=STORED_READING_IS_NEWER, source=readings_df
        )
        changed_days_df = daily_counts.upsert(
            recompute_buckets(series, write, day_start(), expr("count(*) AS count"))
        ).rows

        if write.is_whole_table:
            stored_df = write.rows
            input_df = write.rows.withColumn("repair", lit(True))
        else:
            daily_counts_df = Lookup.of(
                changed_days_df.select("city").distinct()
            ).attach(daily_counts.read())
            window_days = Lookup.of(
                _find_days_in_window(daily_counts_df, changed_days_df), ["city", "day"]
            )
            extents = series.extents(window_days.values.selectExpr("day AS ts"))
            stored_df = series.near([extent.whole_days() for extent in extents])
            input_df = window_days.attach(stored_df.withColumn("day", day_start()))
        features_df = add_derived_features(
            input_df,
            (*LAGS, *ROLLING),
            Slices.plan(input_df, HotCities.find(stored_df)),
        )
        updates_df = features_df.filter("repair").selectExpr(
            *KEY_COLUMNS, "pm2_5", "real_aqi", *LAGS, *ROLLING
        )
        self.table.upsert(updates_df, source=write.rows)


def _find_days_in_window(
    daily_counts_df: DataFrame, changed_days_df: DataFrame
) -> DataFrame:
    """Find the days within ``MAX_LOOKBACK_ROWS`` rows of a changed day; ``repair`` flags those on or after it."""
    asc_window = "OVER (PARTITION BY city ORDER BY ts)"
    desc_window = "OVER (PARTITION BY city ORDER BY ts DESC)"
    return (
        daily_counts_df.join(
            changed_days_df.selectExpr(*KEY_COLUMNS, "true AS touched"),
            list(KEY_COLUMNS),
            "left",
        )
        .selectExpr("*", f"sum(count) {asc_window} AS stop")
        .selectExpr("*", "stop - count AS start")
        .selectExpr(
            *KEY_COLUMNS,
            f"start < max(CASE WHEN touched THEN stop END) {asc_window} + {MAX_LOOKBACK_ROWS} AS repair",
            f"stop > min(CASE WHEN touched THEN start END) {desc_window} - {MAX_LOOKBACK_ROWS} AS feeds_repair",
        )
        .filter("repair OR feeds_repair")
        .selectExpr("city", "ts AS day", "repair")
    )
