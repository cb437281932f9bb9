"""DuckDB reference SQL for the ``features`` queries. The two random sampling queries have no fixed expected result."""

from airshed.columns import (
    CONTINUOUS_MEASURES,
    FORECAST_INPUTS,
    INTERACTIONS,
    LAGS,
    POLLUTANTS,
    ROLLING,
    TARGETS,
)
from airshed.plans.common_sql import (
    FEATURES,
    SPLIT,
    STORE,
    cap_outliers_sql,
    format_each,
    fill_nulls,
    comma_separated,
    with_calendar_features,
)

CAP_OUTLIERS = f"SELECT city, ts, {comma_separated(POLLUTANTS)}, real_aqi FROM {cap_outliers_sql(STORE)}"

FILL_ALL_GAPS = f"SELECT city, ts, {comma_separated(CONTINUOUS_MEASURES)} FROM {fill_nulls(STORE, CONTINUOUS_MEASURES)}"

CALENDAR_FEATURES = (
    f"SELECT * FROM {with_calendar_features('(SELECT city, ts FROM feature_store)')}"
)

LAG_FEATURES = f"SELECT city, ts, {comma_separated(LAGS)} FROM {FEATURES}"

ROLLING_FEATURES = f"SELECT city, ts, {comma_separated(ROLLING)} FROM {FEATURES}"

WEATHER_INTERACTIONS = (
    f"SELECT city, ts, {comma_separated(INTERACTIONS)} FROM {FEATURES}"
)

FUTURE_TARGETS = (
    f"SELECT city, ts, real_aqi, {comma_separated(TARGETS)} FROM {FEATURES}"
)

TRAINING_MATRIX = f"""
    SELECT city, ts, {comma_separated((*FORECAST_INPUTS, *TARGETS))}, {SPLIT} AS split
    FROM {FEATURES} WHERE {format_each("{0} IS NOT NULL", TARGETS, " AND ")}"""

GLOBAL_TIME_SPLIT = """
    SELECT city, ts, row_number() OVER (ORDER BY ts, city) - 1 AS row_no,
        if(row_no < 4 * count(*) OVER () // 5, 'train', 'test') AS split
    FROM feature_store"""

MEAN_IMPUTATION = f"""
    SELECT city, ts, split, {format_each("coalesce(m.{0}, mean_{0}) AS {0}", CONTINUOUS_MEASURES)},
        {format_each("(m.{0} IS NULL AND mean_{0} IS NOT NULL)::INT", CONTINUOUS_MEASURES, " + ")} AS n_filled
    FROM (SELECT *, {format_each("avg({0}) FILTER (split = 'train') OVER () AS mean_{0}", CONTINUOUS_MEASURES)}
          FROM (SELECT *, {SPLIT} AS split FROM {STORE})) m"""
