"""DuckDB SQL reference implementations of the final output tables of the ``streams`` queries."""

from airshed.columns import LAGS, POLLUTANTS, ROLLING
from airshed.plans.common_sql import (
    DAY,
    AQI_SQL,
    NEWEST_READINGS,
    READINGS,
    format_each,
    comma_separated,
    with_window_features,
)
from airshed.plans.ingestion_sql import (
    CONTINUOUS_INGEST,
    PARSE_POLLUTION_PAYLOADS,
    UPSERT_READINGS,
)
from airshed.plans.readings_sql import FIRST_READINGS, WEATHER_NEAREST_JOIN

_READINGS_WITH_AQI = f"(SELECT city, ts, if(pm2_5 < 0, NULL, pm2_5) AS pm2_5, {AQI_SQL} AS real_aqi FROM {NEWEST_READINGS})"

STREAM_POLLUTION_PAYLOADS = PARSE_POLLUTION_PAYLOADS

STREAM_FIRST_READINGS = (
    f"SELECT * EXCLUDE (fetched_at, n_versions) FROM ({FIRST_READINGS})"
)

STREAM_HOURLY_MEANS = f"""
    SELECT city, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS n_readings,
        {format_each("avg({0}) FILTER ({0} >= 0) AS {0}", POLLUTANTS)}
    FROM (SELECT DISTINCT * FROM {READINGS}) GROUP BY ALL"""

STREAM_DAILY_INDEX = f"""
    SELECT city, {DAY} AS day, avg(real_aqi) AS avg_aqi, count(real_aqi) AS n_values FROM {_READINGS_WITH_AQI} GROUP BY ALL"""

STREAM_WEATHER_MATCH = WEATHER_NEAREST_JOIN

STREAM_UPSERT_READINGS = UPSERT_READINGS

STREAM_HOURLY_INGEST = CONTINUOUS_INGEST

STREAM_WINDOW_FEATURES = f"""
    SELECT city, ts, pm2_5, real_aqi, {comma_separated((*LAGS, *ROLLING))} FROM {with_window_features(_READINGS_WITH_AQI)}"""
