"""Catalog of the landing and warehouse tables used by the jobs."""

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from airshed.columns import KEY_COLUMNS
from airshed.functions.air_index import IndexScale
from airshed.session import new_scratch_path, create_small_df
from airshed.sources.files import HadoopDirectory
from airshed.sources.landing import landed_path, read_landed
from airshed.sources.schemas import SCHEMAS
from airshed.sources.tables import KeyedTable, Table

# Spark config for the hours covered by each partition of a new table. Aim for a few gigabytes per partition.
PERIOD_HOURS_SETTING = "spark.airshed.periodHours"
DEFAULT_PERIOD_HOURS = 168


class Lake:
    """A read-only landing directory and a warehouse directory for all job output.

    The feature store, forecast log and registry tables are seeded from the landing tables of the same name, or
    start empty if those do not exist. ``warehouse`` defaults to a new directory under ``spark.checkpoint.dir``.
    ``store`` and ``registry`` override the default warehouse paths of the feature store and the model registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        warehouse: str | None = None,
        store: str | None = None,
        registry: str | None = None,
    ):
        self.spark, self.landing = spark, landing
        self.warehouse = warehouse or new_scratch_path(spark)
        self.store_path = store or self.path("feature_store")
        self.registry_path = registry or self.path("registry")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse directory."""
        return os.path.join(self.warehouse, *parts)

    def landed(self, name: str) -> DataFrame:
        """Read a table from the landing directory."""
        return read_landed(self.spark, self.landing, name)

    def keyed_table(
        self, name: str, key: Sequence[str] = KEY_COLUMNS, time: str = "ts"
    ) -> KeyedTable:
        """Open a keyed warehouse table with no seed data."""
        return self._keyed(self.path(name), key, time)

    @cached_property
    def scale(self) -> IndexScale:
        """The AQI scale, loaded from the breakpoints table."""
        return IndexScale.load(self.landed("breakpoints"))

    @cached_property
    def store(self) -> KeyedTable:
        """The feature store: one row per city and timestamp."""
        return self._keyed(
            self.store_path, KEY_COLUMNS, "ts", self._seed("feature_store")
        )

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Failed provider payloads that should be fetched again."""
        return self.keyed_table("quarantine", ("source", "payload_id"), "fetched_at")

    @cached_property
    def forecasts(self) -> Table:
        """The append-only log of daily forecasts, partitioned by the month of ``forecast_date``."""
        month = expr("year(forecast_date) * 100 + month(forecast_date)")
        return Table(
            self.spark,
            self.path("daily_forecasts"),
            month,
            self._seed("daily_forecasts"),
        )

    @cached_property
    def model_runs(self) -> Table:
        """The log of training runs."""
        return self._registry_table("model_runs")

    @cached_property
    def model_versions(self) -> Table:
        """The registered model versions and their stages."""
        return self._registry_table("model_versions")

    @cached_property
    def model_weights(self) -> Table:
        """The weights of linear model runs."""
        return self._registry_table("model_weights")

    @cached_property
    def city_weights(self) -> Table:
        """The weights, intercepts and imputation means of the per-city forecast models."""
        return Table(self.spark, os.path.join(self.registry_path, "city_weights"))

    def _registry_table(self, name: str) -> Table:
        return Table(
            self.spark, os.path.join(self.registry_path, name), seed=self._seed(name)
        )

    def _seed(self, name: str) -> DataFrame:
        if HadoopDirectory(self.spark, landed_path(self.landing, name)).exists():
            return self.landed(name)
        return create_small_df(self.spark, [], SCHEMAS[name])

    def _keyed(
        self, path: str, key: Sequence[str], time: str, seed: DataFrame | None = None
    ) -> KeyedTable:
        period_hours = int(
            self.spark.conf.get(PERIOD_HOURS_SETTING, str(DEFAULT_PERIOD_HOURS))
        )
        return KeyedTable(self.spark, path, key, time, period_hours, seed)
