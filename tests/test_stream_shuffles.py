"""Tests that large micro-batches avoid unnecessary shuffles and produce the same output as small ones."""

import pytest
from pyspark.sql import DataFrameWriter
from airshed.operators.lookup import BROADCAST_BYTES_SETTING
from airshed.plans import streams_sql
from airshed.sources import tables
from airshed.sources.lake import PERIOD_HOURS_SETTING
from airshed.streaming.matching import WeatherMatch
from airshed.streaming.payloads import ContinuousIngest
from airshed.streaming.windows import WindowFeatures
from tests.support import assert_same_rows, run_sql, setting


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Treat every batch as large and capture the physical plan of each write, keyed by table name."""
    plans_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans_by_table.setdefault(path.split("/")[-2], []).append(
            _get_executed_plan(writer._df)
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(tables, "_MIN_FILE_ROWS", 0)
    with setting(spark, PERIOD_HOURS_SETTING, "72"):
        yield plans_by_table


def test_continuous_ingest_writes_merged_rows_without_rebalance(lake, written_plans):
    assert_same_rows(
        ContinuousIngest(lake).drain(),
        run_sql(lake.landing, streams_sql.STREAM_HOURLY_INGEST),
    )
    (merge_plan,) = (
        plan for plan in written_plans["feature_store"] if "FullOuter" in plan
    )
    assert not any(
        "REBALANCE" in plan for plan in (merge_plan, *written_plans["arrivals"])
    )


def test_window_features_are_written_without_extra_shuffle(spark, lake, written_plans):
    with setting(spark, BROADCAST_BYTES_SETTING, "0"):
        assert_same_rows(
            WindowFeatures(lake).drain(),
            run_sql(lake.landing, streams_sql.STREAM_WINDOW_FEATURES),
        )
    for table in ("series", "window_features"):
        assert [plan.count("Exchange hash") for plan in written_plans[table]] == [1]


def test_weather_match_shuffles_each_feed_once_to_deduplicate_and_once_to_join(
    spark, lake, written_plans
):
    with setting(spark, BROADCAST_BYTES_SETTING, "0"):
        assert_same_rows(
            WeatherMatch(lake).drain(),
            run_sql(lake.landing, streams_sql.STREAM_WEATHER_MATCH),
        )
    for table in ("readings", "observations", "weather_match"):
        assert [plan.count("Exchange hash") for plan in written_plans[table]] == [1]
