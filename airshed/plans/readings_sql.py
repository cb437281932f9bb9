"""DuckDB SQL reference implementations of the ``readings`` queries."""

from airshed.columns import POLLUTANTS, READING_VALUES, WEATHER
from airshed.plans.common_sql import (
    DAY,
    AQI_SQL,
    NEWEST_READINGS,
    NEWEST_WEATHER,
    READINGS,
    clean_series_sql,
    format_each,
    first_per_key,
    label,
    comma_separated,
    nearest_weather_sql,
    sub_index,
)

FIRST_READINGS = f"""
    SELECT city, ts, reading_id, fetched_at, {comma_separated(READING_VALUES)}, n_versions
    FROM {first_per_key(READINGS, "reading_id")}
    JOIN (SELECT city, ts, count(DISTINCT reading_id) AS n_versions FROM readings GROUP BY ALL) USING (city, ts)"""

WEATHER_EXACT_JOIN = f"""
    SELECT city, ts, {comma_separated((*READING_VALUES, *WEATHER))}
    FROM {NEWEST_READINGS} JOIN {NEWEST_WEATHER} USING (city, ts)"""

WEATHER_NEAREST_JOIN = (
    f"SELECT * FROM {nearest_weather_sql(NEWEST_READINGS, NEWEST_WEATHER)}"
)

CLEAN_READINGS = f"SELECT city, ts, {comma_separated(READING_VALUES)} FROM {clean_series_sql(NEWEST_READINGS)}"

POLLUTANT_SUB_INDICES = f"""
    SELECT city, ts, {comma_separated(f"{sub_index(name)} AS aqi_{name}" for name in POLLUTANTS)} FROM {NEWEST_READINGS}"""

OVERALL_INDEX = f"""
    SELECT city, ts, us_aqi, {AQI_SQL} AS real_aqi,
        {format_each("({0} IS NOT NULL)::INT", map(sub_index, POLLUTANTS), " + ")} AS n_sub_indices
    FROM {NEWEST_READINGS}"""

DAILY_INDEX = f"""
    SELECT city, {DAY} AS day, avg(real_aqi) AS avg_aqi, count(real_aqi) AS n_values, {label("avg_aqi")} AS label
    FROM (SELECT city, ts, {AQI_SQL} AS real_aqi FROM ({CLEAN_READINGS})) GROUP BY 1, 2"""
