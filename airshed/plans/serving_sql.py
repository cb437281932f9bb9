"""DuckDB SQL reference implementations of the ``serving`` queries."""

from airshed.columns import STORED_COLUMNS
from airshed.plans.common_sql import (
    CLOCK,
    DAY,
    FORECASTS,
    STORE,
    TODAY,
    case_by_health_level,
    label,
    comma_separated,
    round_half_even,
)
from airshed.plans.registry_sql import MODEL_LEADERBOARD

# Colours for the six health levels, and the fallback for a null AQI.
_COLORS = ("#10b981", "#fbbf24", "#f97316", "#ef4444", "#a855f7", "#7f1d1d")
_DEFAULT_COLOR = "#94a3b8"

RECENT_HISTORY = f"SELECT {comma_separated(STORED_COLUMNS)} FROM {STORE} WHERE ts >= {CLOCK} - INTERVAL 72 HOUR"

LATEST_CITY_ROWS = f"""
    SELECT {comma_separated(STORED_COLUMNS)}, (epoch_us({CLOCK}) - epoch_us(ts)) / 3600e6 AS age_hours
    FROM {STORE} QUALIFY ts = max(ts) OVER (PARTITION BY city)"""

DAILY_HISTORY = f"""
    SELECT city, {DAY} AS day, {round_half_even("avg(real_aqi)")} AS avg_aqi, count(real_aqi) AS n_values
    FROM ({RECENT_HISTORY}) GROUP BY 1, 2"""

TODAY_AVERAGE = f"""
    SELECT city, {TODAY} AS day, avg_aqi, coalesce(n_values, 0) AS hours_recorded
    FROM (SELECT DISTINCT city FROM feature_store)
    LEFT JOIN (FROM ({DAILY_HISTORY}) WHERE day = {TODAY}) USING (city)"""

FORECAST_LIST = f"""
    SELECT city, forecast_date, avg(avg_aqi) AS avg_aqi, count(*) AS n_entries
    FROM {FORECASTS} WHERE forecast_date > {TODAY} GROUP BY ALL"""

_NEXT_THREE_FORECASTS = f"""(
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY forecast_date)::INT AS slot,
        forecast_date AS day, avg_aqi
    FROM ({FORECAST_LIST}) QUALIFY slot <= 3)"""

SEVEN_DAY_TREND = f"""
    SELECT city, day, kind, avg_aqi AS aqi
    FROM (SELECT city, day, avg_aqi, 'Historical' AS kind, 1 AS strength FROM ({DAILY_HISTORY})
          UNION ALL SELECT city, day, avg_aqi, 'Today', 2 FROM ({TODAY_AVERAGE}) WHERE avg_aqi IS NOT NULL
          UNION ALL SELECT city, day, avg_aqi, 'Forecast', 3 FROM {_NEXT_THREE_FORECASTS})
    QUALIFY strength = max(strength) OVER (PARTITION BY city, day)"""

FORECAST_CARDS = f"""
    SELECT city, slot, day, dayname(day) AS weekday, strftime(day, '%B %d, %Y') AS date_text,
        trunc(avg_aqi)::BIGINT AS shown_aqi, {label("avg_aqi")} AS label,
        {case_by_health_level("avg_aqi", _COLORS, _DEFAULT_COLOR)} AS color
    FROM (FROM {_NEXT_THREE_FORECASTS} UNION ALL SELECT city, 0, day, avg_aqi FROM ({TODAY_AVERAGE}) WHERE avg_aqi IS NOT NULL)"""

FORECAST_ACCURACY = f"""
    SELECT city, count(*) AS n_days, avg(foreseen - actual) AS bias, avg(abs(foreseen - actual)) AS mae,
        sqrt(avg(pow(foreseen - actual, 2))) AS rmse
    FROM (SELECT city, forecast_date AS day, avg(avg_aqi) AS foreseen FROM {FORECASTS} GROUP BY ALL)
    JOIN (SELECT city, {DAY} AS day, avg(real_aqi) AS actual FROM {STORE} GROUP BY ALL) USING (city, day)
    WHERE day < {TODAY} AND foreseen IS NOT NULL AND actual IS NOT NULL GROUP BY city"""

DASHBOARD_REFRESH = f"""
    WITH coming AS {_NEXT_THREE_FORECASTS}
    SELECT city, avg_aqi AS today_aqi, coalesce(hours_recorded, 0) AS hours_recorded, {label("avg_aqi")} AS today_label,
        (SELECT avg_aqi FROM coming WHERE city = c.city AND slot = 1) AS first_aqi,
        (SELECT avg_aqi FROM coming WHERE city = c.city AND slot = 2) AS second_aqi,
        (SELECT avg_aqi FROM coming WHERE city = c.city AND slot = 3) AS third_aqi,
        (SELECT count(*) FROM ({SEVEN_DAY_TREND}) t WHERE t.city = c.city) AS trend_points,
        (SELECT run_name FROM ({MODEL_LEADERBOARD}) WHERE model_name = 'aqi_forecast' AND stage = 'Production'
         ORDER BY version DESC LIMIT 1) AS production_run
    FROM (SELECT city FROM feature_store UNION SELECT city FROM daily_forecasts) c
    LEFT JOIN ({TODAY_AVERAGE}) USING (city)"""
