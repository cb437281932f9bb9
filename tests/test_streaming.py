"""Tests that streaming output is independent of batching, input order, restarts and replays."""

from pathlib import Path

import pytest

from airshed.columns import KEY_COLUMNS
from airshed.plans import streams_sql
from airshed.sources.lake import PERIOD_HOURS_SETTING, Lake
from airshed.sources.tables import KeyedTable
from airshed.streaming.matching import WeatherMatch
from airshed.streaming.payloads import ContinuousIngest, PollutionEntries
from airshed.streaming.readings import (
    DailyIndex,
    FirstReadings,
    HourlyMeans,
    ReadingsUpsert,
)
from airshed.streaming.windows import WindowFeatures
from tests.builders import (
    make_edge_case_tables,
    make_pollution_payload,
    make_weather_payload,
)
from tests.support import (
    CLOCK,
    make_arrow_table,
    assert_same_rows,
    ts_at,
    write_landing_file,
    records,
    run_sql,
    setting,
    stop_at_commit,
)

EXPECTED_SQL = {
    PollutionEntries: streams_sql.STREAM_POLLUTION_PAYLOADS,
    FirstReadings: streams_sql.STREAM_FIRST_READINGS,
    ReadingsUpsert: streams_sql.STREAM_UPSERT_READINGS,
    HourlyMeans: streams_sql.STREAM_HOURLY_MEANS,
    DailyIndex: streams_sql.STREAM_DAILY_INDEX,
    WeatherMatch: streams_sql.STREAM_WEATHER_MATCH,
    WindowFeatures: streams_sql.STREAM_WINDOW_FEATURES,
}


@pytest.fixture(params=["24", "6"], ids=["days", "parts of days"])
def short_periods(spark, request):
    with setting(spark, PERIOD_HOURS_SETTING, request.param):
        yield


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_stream_tolerates_out_of_order_batches_crash_and_late_duplicates(
    spark, make_landing, monkeypatch, job
):
    rows_by_feed = {
        feed: make_arrow_table(feed, make_edge_case_tables()[feed]).to_pylist()
        for feed in job.feeds
    }
    lake = Lake(
        spark, make_landing(**{feed: rows[::2] for feed, rows in rows_by_feed.items()})
    )
    for feed, rows in rows_by_feed.items():
        write_landing_file(Path(lake.landing), feed, rows[3::2])
    with stop_at_commit(monkeypatch, Path(job(lake).table.path).name, after=1):
        job(lake).drain(batch_bytes=1)

    for feed, rows in rows_by_feed.items():
        write_landing_file(Path(lake.landing), feed, rows[:4])
    restarted_job = job(Lake(spark, lake.landing, lake.warehouse))
    assert_same_rows(
        restarted_job.drain(batch_bytes=1), run_sql(lake.landing, EXPECTED_SQL[job])
    )


def test_late_weather_updates_nearest_match_across_midnight(
    spark, make_landing, short_periods
):
    def make_row(minutes: float, **overrides) -> dict:
        return {
            "city": "A",
            "ts": ts_at(-14 + minutes / 60),
            "fetched_at": CLOCK,
            **overrides,
        }

    lake = Lake(
        spark,
        make_landing(
            readings=[make_row(-10), make_row(-600)],
            weather_obs=[make_row(-35, pressure_msl=1.0)],
        ),
    )
    steps = [
        ([make_row(20, obs_id=2, pressure_msl=2.0)], 1.0),
        ([make_row(5, obs_id=4, pressure_msl=3.0)], 3.0),
        ([make_row(5, obs_id=3, pressure_msl=4.0)], 3.0),
        ([make_row(5, obs_id=5)], None),
    ]
    for observations, expected in steps:
        write_landing_file(Path(lake.landing), "weather_obs", observations)
        assert [
            row[1]
            for row in records(WeatherMatch(lake).drain().select("ts", "pressure_msl"))
        ] == [None, expected]


def test_late_reading_recomputes_following_rows_without_rewriting_unaffected_files(
    spark, make_landing, short_periods
):
    def make_reading(hour: float, **overrides) -> dict:
        return {
            "city": "A",
            "ts": ts_at(hour),
            "fetched_at": CLOCK,
            "pm2_5": hour % 11,
            **overrides,
        }

    lake = Lake(
        spark,
        make_landing(
            readings=map(make_reading, [*range(-2000, -1880), *range(-200, 0)])
        ),
    )
    job = WindowFeatures(lake)
    job.drain()
    latest_files = job.table.between(ts_at(-48)).inputFiles()
    write_landing_file(
        Path(lake.landing), "readings", [make_reading(-1890.5, reading_id=999)]
    )
    assert_same_rows(job.drain(), run_sql(lake.landing, EXPECTED_SQL[WindowFeatures]))
    assert sorted(job.table.between(ts_at(-48)).inputFiles()) == sorted(latest_files)


def test_daily_mean_includes_all_partitions_of_the_day(
    spark, make_landing, short_periods
):
    def make_reading(hour: int) -> dict:
        return {
            "reading_id": hour,
            "city": "A",
            "ts": ts_at(hour),
            "fetched_at": CLOCK,
            "pm2_5": hour % 11,
        }

    lake = Lake(spark, make_landing(readings=map(make_reading, [-15, -14, 9, 10])))
    DailyIndex(lake).drain()
    write_landing_file(Path(lake.landing), "readings", [make_reading(-3)])
    assert_same_rows(
        DailyIndex(lake).drain(), run_sql(lake.landing, EXPECTED_SQL[DailyIndex])
    )


def test_continuous_ingest_emits_hourly_rows_once_weather_arrives(
    spark, make_landing, monkeypatch
):
    payloads = [
        make_pollution_payload("Alpha", [-1, 0]),
        make_pollution_payload("Alpha", [0], http_status=500),
    ]
    lake = Lake(spark, make_landing(pollution_payloads=payloads, weather_payloads=[]))
    assert ContinuousIngest(lake).drain().isEmpty()

    write_landing_file(
        Path(lake.landing),
        "weather_payloads",
        [make_weather_payload("Alpha", [-1.25, 0.25])],
    )
    with stop_at_commit(monkeypatch, "feature_store"):
        ContinuousIngest(lake).drain()
    result_df = ContinuousIngest(lake).drain()
    assert records(result_df.select(*KEY_COLUMNS)) == [
        ("Alpha", ts_at(-1)),
        ("Alpha", CLOCK),
    ]
    assert_same_rows(result_df, run_sql(lake.landing, streams_sql.STREAM_HOURLY_INGEST))
    assert lake.quarantine.read().count() == 1


def test_late_reading_recomputes_only_affected_city_and_day(
    spark, make_landing, monkeypatch
):
    lake = Lake(spark, make_landing())
    DailyIndex(lake).drain()
    state_files = set(DailyIndex(lake).state("indices").read().inputFiles())
    original_upsert = KeyedTable.upsert
    upsert_results = []

    def upsert_spy(*args, **kwargs):
        upsert_results.append(original_upsert(*args, **kwargs))
        return upsert_results[-1]

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    write_landing_file(
        Path(lake.landing),
        "readings",
        [{"reading_id": 9_999, "city": "Alpha", "ts": ts_at(-15.5), "pm2_5": 9.0}],
    )
    assert_same_rows(
        DailyIndex(lake).drain(), run_sql(lake.landing, EXPECTED_SQL[DailyIndex])
    )
    assert records(upsert_results[-1].rows.select(*KEY_COLUMNS)) == [
        ("Alpha", ts_at(-38))
    ]
    assert state_files < set(DailyIndex(lake).state("indices").read().inputFiles())


def test_payload_stream_quarantines_invalid_payloads(lake):
    PollutionEntries(lake).drain()
    assert records(lake.quarantine.read().select("verdict")) == [
        ("http_error",),
        ("not_json",),
    ]


def test_running_stream_processes_new_files(spark, make_landing):
    lake = Lake(spark, make_landing(readings=[]))
    job = FirstReadings(lake)
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().isEmpty()
        write_landing_file(Path(lake.landing), "readings", [{"city": "A", "ts": CLOCK}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert records(job.result().select(*KEY_COLUMNS)) == [("A", CLOCK)]
