"""DuckDB reference SQL for the ``forecasting`` queries."""

from collections.abc import Iterable

from airshed.columns import FORECAST_INPUTS, HORIZONS, POLLUTANTS, WEATHER
from airshed.features.future import FUTURE_COLUMNS
from airshed.plans.common_sql import (
    DAY,
    FEATURES,
    FORECASTS,
    SERIES,
    TODAY,
    format_each,
    fill_nulls,
    first_per_key,
    comma_separated,
    with_calendar_features,
    nan_to_null,
)
from airshed.plans.features_sql import TRAINING_MATRIX
from airshed.plans.serving_sql import LATEST_CITY_ROWS

_WEIGHTS = """(
    FROM model_weights WHERE run_id = (
        SELECT run_id FROM model_versions WHERE model_name = 'aqi_forecast' AND stage = 'Production'
        ORDER BY version DESC LIMIT 1))"""


def _unpivot_inputs(relation: str, feature_cols: Iterable[str]) -> str:
    """Fill nulls and unpivot to one row per feature, plus an intercept row with value 1."""
    return f"""(
        SELECT city, ts, unnest(['intercept', {format_each("'{0}'", feature_cols)}]) AS feature,
            unnest([1::DOUBLE, {comma_separated(feature_cols)}]) AS value
        FROM {fill_nulls(relation, feature_cols)})"""


def _score_rows(relation: str, feature_cols: Iterable[str]) -> str:
    return f"""(
        SELECT city, ts, {format_each("sum(w_{0} * value) AS pred_{0}", HORIZONS)},
            greatest((pred_24 + pred_48 + pred_72) / 3, 0) AS predicted_aqi
        FROM {_unpivot_inputs(relation, feature_cols)} JOIN {_WEIGHTS} USING (feature) GROUP BY city, ts)"""


def _aggregate_daily_forecasts(future_features: str) -> str:
    return f"""(
        SELECT city, {DAY} AS forecast_date, avg(predicted_aqi) AS avg_aqi, count(*) AS hours_covered
        FROM {_score_rows(future_features, FUTURE_COLUMNS)} GROUP BY ALL)"""


def _compute_error_metrics(relation: str) -> str:
    return f"""
        SELECT city, count(*) AS n_test, {format_each("avg(abs(pred_{0} - aqi_t_plus_{0})) AS mae_{0}h", HORIZONS)},
            {format_each("sqrt(avg(pow(pred_{0} - aqi_t_plus_{0}, 2))) AS rmse_{0}h", HORIZONS)},
            (rmse_24h + rmse_48h + rmse_72h) / 3 AS rmse_avg
        FROM {relation} WHERE split = 'test' GROUP BY city"""


MISSING_FORECAST_DAYS = f"""
    SELECT city, forecast_date, days_ahead, 24 * max(days_ahead) OVER (PARTITION BY city) AS hours_needed
    FROM (SELECT *, {TODAY} + days_ahead AS forecast_date
          FROM (SELECT DISTINCT city, unnest([1, 2, 3]) AS days_ahead FROM feature_store))
    ANTI JOIN daily_forecasts USING (city, forecast_date)"""

_FUTURE_HOURS = f"""(
    SELECT city, ts + to_hours(unnest(range(1, 73))) AS ts, {comma_separated(POLLUTANTS)}, real_aqi FROM ({LATEST_CITY_ROWS}))"""

FUTURE_FEATURE_ROWS = f"""
    SELECT city, ts, {comma_separated(FUTURE_COLUMNS)}
    FROM (SELECT *, dow_sin AS day_of_week_sin, dow_cos AS day_of_week_cos FROM {with_calendar_features(_FUTURE_HOURS)})
    LEFT JOIN {first_per_key(nan_to_null("weather_forecasts", WEATHER), "outlook_id DESC")} USING (city, ts)"""

HOURLY_FORECASTS = f"SELECT city, ts, predicted_aqi FROM {_score_rows(f'({FUTURE_FEATURE_ROWS})', FUTURE_COLUMNS)}"

FORECAST_THREE_DAYS = f"""
    SELECT * FROM {_aggregate_daily_forecasts(f"({FUTURE_FEATURE_ROWS})")} WHERE forecast_date > {TODAY}
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY forecast_date) <= 3"""

DAILY_INFERENCE = f"""
    WITH missing AS ({MISSING_FORECAST_DAYS}),
    needed AS (
        SELECT * FROM ({FUTURE_FEATURE_ROWS}) JOIN (SELECT DISTINCT city, hours_needed FROM missing) USING (city)
        QUALIFY row_number() OVER ({SERIES}) <= hours_needed)
    SELECT city, forecast_date, row_number() OVER (PARTITION BY city, forecast_date ORDER BY forecast_id)::INT AS entry,
        avg_aqi, false AS is_new
    FROM {FORECASTS} WHERE forecast_date > {TODAY}
    UNION ALL
    SELECT city, forecast_date, 1, avg_aqi, true
    FROM {_aggregate_daily_forecasts("needed")} SEMI JOIN missing USING (city, forecast_date)"""

SCORE_STORED_ROWS = f"SELECT * FROM {_score_rows(FEATURES, FORECAST_INPUTS)}"

FORECAST_FROM_LATEST_ROW = f"""
    SELECT city, horizon, ts AS anchor_ts, ts + to_hours(horizon) AS target_ts, greatest(prediction, 0) AS predicted_aqi
    FROM (SELECT city, ts, unnest([24, 48, 72]) AS horizon, unnest([pred_24, pred_48, pred_72]) AS prediction
          FROM ({SCORE_STORED_ROWS}) QUALIFY ts = max(ts) OVER (PARTITION BY city))"""

PRODUCTION_MODEL_ERRORS = _compute_error_metrics(
    f"({TRAINING_MATRIX}) JOIN ({SCORE_STORED_ROWS}) USING (city, ts)"
)

PERSISTENCE_ERRORS = _compute_error_metrics(
    f"(SELECT *, {format_each('real_aqi AS pred_{0}', HORIZONS)} FROM ({TRAINING_MATRIX}) WHERE real_aqi IS NOT NULL)"
)

LINEAR_ATTRIBUTIONS = f"""
    SELECT city, feature, weight, avg(contribution) AS mean_contribution, avg(abs(contribution)) AS importance
    FROM (SELECT city, feature, coalesce((w_24 + w_48 + w_72) / 3, 0) AS weight,
              weight * (value - avg(value) OVER (PARTITION BY feature)) AS contribution
          FROM {_unpivot_inputs(FEATURES, FORECAST_INPUTS)} LEFT JOIN {_WEIGHTS} USING (feature)
          WHERE feature <> 'intercept')
    GROUP BY ALL"""
