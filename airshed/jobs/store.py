"""Feature store jobs: upserting raw readings, and importing and exporting time series."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from airshed.columns import KEY_COLUMNS, MEASURES, STORED_COLUMNS
from airshed.errors import AirshedError
from airshed.features.feeds import get_latest_readings
from airshed.operators.dedupe import dedupe_by_order
from airshed.operators.merge import change_counts, merge
from airshed.operators.numbering import add_series_row_numbers
from airshed.operators.slices import Slices
from airshed.session import materialize, create_small_df
from airshed.sources.exports import read_export
from airshed.sources.lake import Lake
from airshed.sources.tables import Table, BatchWrite

log = logging.getLogger(__name__)

EXPORT_BUCKETS = 16


def run_readings_upsert(lake: Lake) -> BatchWrite:
    """Upsert the latest landed readings into the feature store, leaving ``real_aqi`` and weather columns unchanged."""
    readings_df = lake.landed("readings")
    return lake.store.upsert_unsaved(
        get_latest_readings(readings_df).drop("reading_id"), keys=readings_df
    )


def load_city(lake: Lake, city: str, since: datetime | None = None) -> DataFrame:
    """Load one city's stored rows in timestamp order, optionally from a given start time.

    Both filters are pushed down to the scan, and the store's files are sorted by city, so Parquet skips other cities.
    """
    if city is None:
        raise AirshedError("Name the city to load.")
    store_df = lake.store.between(since) if since else lake.store.read()
    return store_df.filter(col("city") == city).orderBy("ts")


def preview_readings_upsert(store_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Count the rows per city that ``run_readings_upsert`` would insert, update, leave unchanged or not touch."""
    return (
        merge(
            store_df, get_latest_readings(readings_df).drop("reading_id"), KEY_COLUMNS
        )
        .groupBy("city")
        .agg(*change_counts())
    )


def run_import(
    lake: Lake, source: str, file_format: str = "json", city: str | None = None
) -> BatchWrite:
    """Upsert time series from an external JSON Lines or CSV export into the feature store.

    Rows with no city or no valid timestamp are dropped, and their count is logged as a warning. Duplicates on
    (city, ts) resolve to the row with the most non-null measures. Derived columns are not imported, since every
    job recomputes them.
    """
    source_df = materialize(read_export(lake.spark, source, file_format, city))
    null_key_count = source_df.filter("city IS NULL OR ts IS NULL").count()
    if null_key_count:
        log.warning(
            "%d rows of %s have no city or no readable time", null_key_count, source
        )
    measures_sql = ", ".join(MEASURES)
    completeness_order = (
        f"size(array_compact(array({measures_sql}))) DESC, {measures_sql}"
    )
    return lake.store.upsert(
        dedupe_by_order(
            source_df.na.drop(subset=list(KEY_COLUMNS)), KEY_COLUMNS, completeness_order
        )
    )


def run_export(
    lake: Lake, output: str | None = None, buckets: int = EXPORT_BUCKETS
) -> DataFrame:
    """Export the store as one row-numbered series per city, overwriting any previous export, and read it back."""
    export = SeriesExport(lake.spark, output or lake.path("city_series"))
    export.write(lake.store.read(), buckets)
    return export.read()


class SeriesExport:
    """Feature store export of row-numbered time series, optimized for single-city reads.

    Partitioning by city would create millions of folders with names that may not be filesystem-safe. Instead,
    cities are hashed into buckets and sorted within each file, so file statistics let readers skip other cities.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def write(self, store_df: DataFrame, buckets: int = EXPORT_BUCKETS) -> None:
        """Overwrite the export and record its bucket count. ``row_no`` numbers each city's rows in timestamp order."""
        numbered_df = add_series_row_numbers(
            store_df, Slices.plan(store_df)
        ).selectExpr(*STORED_COLUMNS, "row_no")
        Table(self._spark, self._folder, _bucket(buckets)).replace(
            numbered_df, order=KEY_COLUMNS, notes={"buckets": buckets}
        )

    def read(self, city: str | None = None) -> DataFrame:
        """Read the full export, or only the series for ``city`` if given."""
        table = Table(self._spark, self._folder)
        if city is None:
            return table.read()
        bucket_expr = _bucket(table.notes().get("buckets", EXPORT_BUCKETS))
        bucket_id = (
            create_small_df(self._spark, [(city,)], "city string")
            .select(bucket_expr)
            .first()[0]
        )
        return table.read([bucket_id]).filter(col("city") == city)


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64("city"), lit(buckets))
