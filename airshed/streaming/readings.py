"""Streaming jobs that consume only the pollution readings feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airshed.columns import KEY_COLUMNS, POLLUTANTS, READING_VALUES, STORED_COLUMNS
from airshed.features.cleaning import without_invalid
from airshed.features.feeds import get_latest_readings
from airshed.functions.utc import day_start, hour_start, utc_date
from airshed.operators.dedupe import dedupe_by_min
from airshed.operators.lookup import Lookup
from airshed.sources.tables import KeyedTable, BatchWrite
from airshed.streaming.runner import StreamJob
from airshed.views.series import mean_index_aggregates

STORED_READING_IS_NEWER = "stored.reading_id > batch.reading_id"


def recompute_buckets(
    table: KeyedTable, write: BatchWrite, bucket: Column, *aggregates: Column
) -> DataFrame:
    """Re-aggregate each city and time bucket (hour or day) affected by ``write``, returning ``bucket`` as ``ts``.

    Rows from other cities and buckets are filtered out as they are read.
    """
    if write.is_whole_table:
        df = write.rows
    else:
        affected_buckets = Lookup.of(
            write.rows.select("city", bucket.alias("_bucket")).distinct(),
            ["city", "_bucket"],
        )
        stored_df = table.near([extent.whole_days() for extent in write.extents])
        df = affected_buckets.attach(stored_df.withColumn("_bucket", bucket))
    return df.groupBy("city", bucket.alias("ts")).agg(*aggregates)


class FirstReadings(StreamJob):
    """Deduplicates readings across batches, keeping the lowest ``reading_id`` per city and timestamp."""

    name = "first_readings"
    feeds = ("readings",)

    def apply(self, readings_df: DataFrame) -> None:
        deduped_df = dedupe_by_min(
            readings_df.select(*KEY_COLUMNS, "reading_id", *READING_VALUES),
            KEY_COLUMNS,
            "reading_id",
        )
        self.table.upsert(
            deduped_df, keep_stored_if="stored.reading_id < batch.reading_id"
        )


class ReadingsUpsert(StreamJob):
    """Upserts readings into the feature store, storing each row's ``reading_id`` so that stale updates are ignored."""

    name = "readings_upsert"
    feeds = ("readings",)

    @property
    def table(self) -> KeyedTable:
        return self.lake.store

    def apply(self, readings_df: DataFrame) -> None:
        self.table.upsert(
            get_latest_readings(readings_df), keep_stored_if=STORED_READING_IS_NEWER
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(*STORED_COLUMNS)


class HourlyMeans(StreamJob):
    """Maintains the mean of each pollutant's valid values per city and hour, deduplicated by ``reading_id``.

    The hours affected by a batch are recomputed from the distinct readings seen so far.
    """

    name = "hourly_means"
    feeds = ("readings",)

    def apply(self, readings_df: DataFrame) -> None:
        readings_table = self.state("readings", "reading_id")
        write = readings_table.insert_new(
            without_invalid(
                readings_df.select("reading_id", *KEY_COLUMNS, *POLLUTANTS)
            ).distinct()
        )
        means = (expr(f"avg({name}) AS {name}") for name in POLLUTANTS)
        self.table.upsert(
            recompute_buckets(
                readings_table,
                write,
                hour_start(),
                expr("count(*) AS n_readings"),
                *means,
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumnRenamed("ts", "hour_start")


class DailyIndex(StreamJob):
    """Maintains the daily mean AQI per city. A revised reading replaces its previous version in the mean."""

    name = "daily_index"
    feeds = ("readings",)

    def apply(self, readings_df: DataFrame) -> None:
        aqi_table = self.state("indices")
        aqi_df = self.lake.scale.with_index(get_latest_readings(readings_df)).select(
            *KEY_COLUMNS, "reading_id", "real_aqi"
        )
        write = aqi_table.upsert(aqi_df, keep_stored_if=STORED_READING_IS_NEWER)
        self.table.upsert(
            recompute_buckets(aqi_table, write, day_start(), *mean_index_aggregates())
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "city", utc_date().alias("day"), "avg_aqi", "n_values"
        )
