"""Streaming jobs over raw provider payloads."""

from datetime import timedelta

from pyspark.sql import DataFrame

from airshed.columns import KEY_COLUMNS
from airshed.functions.utc import epoch_day_sql
from airshed.jobs.ingest import HISTORY, IS_COMPLETE, MEASURED, rebuild_days
from airshed.jobs.intake import Intake, quarantine
from airshed.operators.city_days import CityDays
from airshed.operators.lookup import Lookup
from airshed.session import materialize, run_concurrently
from airshed.sources.payloads import (
    POLLUTION_PROVIDER,
    entry_rows,
    failed_rows,
    newest_entries,
    unpack,
)
from airshed.sources.schemas import FEATURE_ROW_TYPES, conform_to_schema
from airshed.sources.tables import KeyedTable, BatchWrite
from airshed.streaming.matching import rematch_affected_rows
from airshed.streaming.runner import StreamJob

_STORED_IS_NEWER = "stored.payload_id > batch.payload_id"


class PollutionEntries(StreamJob):
    """Appends parsed pollution entries and quarantines failed payloads. Duplicates are ignored, even late ones."""

    name = "pollution_entries"
    feeds = ("pollution_payloads",)

    @property
    def table(self) -> KeyedTable:
        return self.lake.keyed_table(self.name, ("payload_id", "position"))

    def apply(self, payloads_df: DataFrame) -> None:
        parsed_df = unpack(payloads_df, POLLUTION_PROVIDER)
        run_concurrently(
            self.lake.spark,
            lambda: self.table.insert_new(
                entry_rows(parsed_df, POLLUTION_PROVIDER).distinct()
            ),
            lambda: quarantine(self.lake, failed_rows(parsed_df)),
        )


class ContinuousIngest(StreamJob):
    """Streaming version of the hourly ingest: joins new data, derives features and upserts into the feature store.

    Cleaning, capping and feature derivation use a row's UTC day plus a 200-hour lookback. The job retains all raw
    entries, and each batch uses them to recompute every city-day whose window contains a changed row. The result is
    therefore independent of file batching and order, and a late row also updates the rows after it.
    """

    name = "continuous_ingest"
    feeds = ("pollution_payloads", "weather_payloads")

    @property
    def table(self) -> KeyedTable:
        return self.lake.store

    def apply(
        self, pollution_payloads_df: DataFrame, weather_payloads_df: DataFrame
    ) -> None:
        intake = Intake.of(pollution_payloads_df, weather_payloads_df)
        pollution = self.state("pollution")
        weather = self.state("weather")
        *writes, _ = run_concurrently(
            self.lake.spark,
            lambda: pollution.upsert(
                newest_entries(intake.pollution),
                _STORED_IS_NEWER,
                source=intake.pollution,
            ),
            lambda: weather.upsert(
                newest_entries(intake.weather), _STORED_IS_NEWER, source=intake.weather
            ),
            lambda: quarantine(self.lake, intake.failed),
        )
        matched_df = rematch_affected_rows(pollution, weather, *writes).select(
            *MEASURED
        )
        arrivals_write = self.state("arrivals").upsert(
            matched_df, source=writes[0].rows
        )
        if arrivals_write.extents:
            self._store(materialize(self._rebuilt_around(arrivals_write)))

    def result(self) -> DataFrame:
        """Return the stored rows that have derived features."""
        return conform_to_schema(self.table.read(), FEATURE_ROW_TYPES).filter(
            "hour IS NOT NULL"
        )

    def _rebuilt_around(self, write: BatchWrite) -> DataFrame:
        """Recompute features for all ``arrivals`` rows on the city-days affected by ``write``."""
        margin = HISTORY + timedelta(days=1)
        stored_df, arrivals_df = (
            table.near(write.extents, margin) for table in (self.table, write.table)
        )
        affected_days_sql = (
            f"explode(sequence({epoch_day_sql()}, {epoch_day_sql(HISTORY)})) AS day"
        )
        affected_days = Lookup.of(
            write.rows.selectExpr("city", affected_days_sql).distinct(), ["city", "day"]
        )
        days_df = (
            affected_days.attach(
                arrivals_df.selectExpr(*KEY_COLUMNS, f"{epoch_day_sql()} AS day")
            )
            .select("city", "day")
            .distinct()
        )
        return rebuild_days(self.lake, stored_df, arrivals_df, days_df)

    def _store(self, df: DataFrame) -> None:
        """Upsert complete rows. If a revision makes a row incomplete, restore the original row, or delete it if none."""
        key = list(KEY_COLUMNS)
        complete_df = df.filter(IS_COMPLETE)
        backup_table = self.state("displaced")
        extents = self.table.extents(df)
        stored_df = self.table.near(extents)
        city_days = CityDays.of(
            complete_df.selectExpr("city", f"{epoch_day_sql()} AS day")
        )
        if city_days.blocks.is_small:
            stored_df = city_days.bearing(stored_df).select(*stored_df.columns)
        preimage_df = conform_to_schema(stored_df, FEATURE_ROW_TYPES).selectExpr(
            "*", "true AS was_stored"
        )
        backup_table.insert_new(complete_df.select(*key).join(preimage_df, key, "left"))
        self.table.upsert(complete_df)

        rollback_df = materialize(
            backup_table.near(extents).join(
                df.filter(f"NOT ({IS_COMPLETE})"), key, "left_semi"
            )
        )
        if not rollback_df.isEmpty():
            self.table.upsert(rollback_df.filter("was_stored").drop("was_stored"))
            self.table.remove(rollback_df.filter("was_stored IS NULL"))
