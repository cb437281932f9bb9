"""Shared SQL builders for the DuckDB reference queries. They favour simplicity over performance."""

from collections.abc import Iterable

from airshed.columns import (
    CONTINUOUS_MEASURES,
    HORIZONS,
    LAG_OFFSETS,
    POLLUTANTS,
    ROLLING_LENGTHS,
    WEATHER,
)
from airshed.settings import DEFAULT_CLOCK

CLOCK = f"TIMESTAMPTZ '{DEFAULT_CLOCK.isoformat()}'"
TODAY = f"DATE '{DEFAULT_CLOCK.date()}'"
UTC = "(ts AT TIME ZONE 'UTC')"
DAY = f"{UTC}::DATE"
SERIES = "PARTITION BY city ORDER BY ts"


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results."""
    return separator.join(template.format(item) for item in items)


def comma_separated(names: Iterable[str]) -> str:
    """Build a comma-separated column list."""
    return ", ".join(names)


def nan_to_null(table: str, columns: Iterable[str]) -> str:
    """Replace NaN with null. Avoids ``isnan``, which DuckDB may evaluate from Parquet statistics that exclude NaN."""
    replace_exprs = format_each(
        "if({0}::VARCHAR LIKE '%nan', NULL, {0}) AS {0}", columns
    )
    return f"(SELECT * REPLACE ({replace_exprs}) FROM {table})"


def first_per_key(relation: str, order_by: str) -> str:
    """Deduplicate by city and timestamp, keeping the first row according to ``order_by``."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY {order_by}) = 1)"


STORE = nan_to_null("feature_store", CONTINUOUS_MEASURES)
READINGS = nan_to_null("readings", POLLUTANTS)
FORECASTS = nan_to_null("daily_forecasts", ["avg_aqi"])
NEWEST_READINGS = first_per_key(READINGS, "reading_id DESC")
NEWEST_WEATHER = first_per_key(nan_to_null("weather_obs", WEATHER), "obs_id DESC")


def nearest_weather_sql(pollution: str, weather: str) -> str:
    """Left-join each pollution row to its city's nearest weather row within 30 minutes."""
    return f"""(
        SELECT p.city, p.ts, {comma_separated(POLLUTANTS)}, us_aqi, w.ts AS weather_ts, {comma_separated(WEATHER)}
        FROM {pollution} p LEFT JOIN {weather} w
          ON p.city = w.city AND epoch_us(w.ts) BETWEEN epoch_us(p.ts) - 1800000000 AND epoch_us(p.ts) + 1800000000
        QUALIFY row_number() OVER (
            PARTITION BY p.city, p.ts ORDER BY abs(epoch_us(w.ts) - epoch_us(p.ts)), w.ts) = 1)"""


def clean_series_sql(relation: str) -> str:
    """Null out negative pollutant values, then forward-fill and backward-fill by up to three rows."""
    neighbours = ", ".join(
        f"{func}({{0}}, {offset}) OVER w"
        for func in ("lag", "lead")
        for offset in (1, 2, 3)
    )
    return f"""(
        SELECT * REPLACE ({format_each(f"coalesce({{0}}, {neighbours}) AS {{0}}", POLLUTANTS)})
        FROM (SELECT * REPLACE ({format_each("if({0} < 0, NULL, {0}) AS {0}", POLLUTANTS)}) FROM {relation})
        WINDOW w AS ({SERIES}))"""


def sub_index(pollutant: str) -> str:
    """Interpolate a pollutant's AQI sub-index from the breakpoint table."""
    concentration = "o3 / 1960" if pollutant == "o3" else pollutant
    return f"""(
        SELECT arg_min((i_high - i_low) / (bp_high - bp_low) * ({concentration} - bp_low) + i_low, segment_id)
        FROM breakpoints WHERE pollutant = '{pollutant}' AND {concentration} BETWEEN bp_low AND bp_high)"""


AQI_SQL = f"greatest({comma_separated(map(sub_index, POLLUTANTS))})"


def cap_outliers_sql(relation: str) -> str:
    """Cap PM2.5, PM10, NO2, O3 and AQI at each city's 99th percentile."""
    cap = "if({0} IS NULL, NULL, least({0}, quantile_cont({0}, 0.99::DOUBLE) OVER (PARTITION BY city))) AS {0}"
    return f"""(SELECT * REPLACE ({format_each(cap, ["pm2_5", "pm10", "no2", "o3", "real_aqi"])}) FROM {relation})"""


def with_calendar_features(relation: str) -> str:
    """Add all calendar features."""
    return f"""(
        SELECT *,
            hour({UTC})::INT AS hour, (isodow({UTC}) - 1)::INT AS day_of_week, (isodow({UTC}) > 5)::INT AS is_weekend,
            day({UTC})::INT AS day_of_month, month({UTC})::INT AS month, quarter({UTC})::INT AS quarter,
            sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
            sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
            sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
        FROM {relation})"""


def rolling_aggregate(agg_func: str, column: str, start: int, end: int) -> str:
    """Aggregate from ``start`` to ``end`` rows before the current row; null if any value is null or missing."""
    frame = f"OVER ({SERIES} ROWS BETWEEN {start} PRECEDING AND {end} PRECEDING)"
    return f"if(count({column}) {frame} = {start - end + 1}, {agg_func}({column}) {frame}, NULL)"


def with_window_features(relation: str) -> str:
    """Add all lags, rolling statistics and targets."""
    lags = format_each(
        "lag(pm2_5, {0}) OVER w AS pm2_5_lag_{0}, lag(real_aqi, {0}) OVER w AS aqi_lag_{0}",
        LAG_OFFSETS,
    )
    rolling_stats = comma_separated(
        f"""{rolling_aggregate("avg", "pm2_5", n - 1, 0)} AS pm2_5_roll_mean_{n},
            {rolling_aggregate("stddev_samp", "pm2_5", n - 1, 0)} AS pm2_5_roll_std_{n},
            {rolling_aggregate("avg", "real_aqi", n, 1)} AS aqi_roll_mean_{n}"""
        for n in ROLLING_LENGTHS
    )
    targets = format_each("lead(real_aqi, {0}) OVER w AS aqi_t_plus_{0}", HORIZONS)
    return f"(SELECT *, {lags}, {rolling_stats}, {targets} FROM {relation} WINDOW w AS ({SERIES}))"


def with_features(relation: str) -> str:
    """Add all derived columns."""
    return f"""(
        SELECT *, temperature_2m * pm2_5 AS temp_x_pm25, windspeed_10m * pm2_5 AS wind_x_pm25,
            relativehumidity_2m * pm2_5 AS humidity_x_pm25
        FROM {with_calendar_features(with_window_features(relation))})"""


FEATURES = with_features(STORE)


def fill_nulls(relation: str, columns: Iterable[str]) -> str:
    """Forward-fill nulls, then backward-fill, then default to 0."""
    fill = "coalesce(last_value({0} IGNORE NULLS) OVER past, first_value({0} IGNORE NULLS) OVER rest, 0) AS {0}"
    return f"""(
        SELECT * REPLACE ({format_each(fill, columns)}) FROM {relation}
        WINDOW past AS ({SERIES} ROWS UNBOUNDED PRECEDING),
               rest AS ({SERIES} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


SPLIT = f"if(row_number() OVER ({SERIES}) <= 4 * count(*) OVER (PARTITION BY city) // 5, 'train', 'test')"


def case_by_health_level(aqi_expr: str, labels: Iterable[str], null_label: str) -> str:
    """Build a ``CASE`` expression that maps the health level of ``aqi_expr`` to one of six ``labels``."""
    *bounded_labels, else_label = labels
    bands = zip((50, 100, 150, 200, 300), bounded_labels)
    branches = " ".join(
        f"WHEN {aqi_expr} <= {upper} THEN '{text}'" for upper, text in bands
    )
    return f"CASE WHEN {aqi_expr} IS NULL THEN '{null_label}' {branches} ELSE '{else_label}' END"


def label(
    aqi_expr: str, sensitive_label: str = "Unhealthy for Sensitive Groups"
) -> str:
    """Map ``aqi_expr`` to the name of its health level."""
    return case_by_health_level(
        aqi_expr,
        [
            "Good",
            "Moderate",
            sensitive_label,
            "Unhealthy",
            "Very Unhealthy",
            "Hazardous",
        ],
        "No Data",
    )


def round_half_even(expr: str) -> str:
    """Round the decimal representation of ``expr`` to two places using half-even (banker's) rounding."""
    return f"round_even((({expr})::VARCHAR::DECIMAL(38, 18) * 100)::DOUBLE, 0) / 100"
