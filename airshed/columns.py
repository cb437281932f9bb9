"""Column names shared by the feeds, the feature store and the models."""

KEY_COLUMNS = ("city", "ts")

# Measure columns, named as in the provider feeds.
POLLUTANTS = ("pm2_5", "pm10", "no2", "so2", "o3", "co")
WEATHER = ("temperature_2m", "relativehumidity_2m", "pressure_msl", "windspeed_10m")

# us_aqi is the provider's own category from 1 to 5; real_aqi is the AQI from 0 to 500.
READING_VALUES = (*POLLUTANTS, "us_aqi")
MEASURES = (*READING_VALUES, "real_aqi", *WEATHER)
CONTINUOUS_MEASURES = (*POLLUTANTS, "real_aqi", *WEATHER)
STORED_COLUMNS = (*KEY_COLUMNS, *MEASURES)

# Offsets and window lengths are in rows per city. They equal hours only where the hourly series has no gaps.
LAG_OFFSETS = (1, 2, 3, 6, 12, 24, 48, 72)
ROLLING_LENGTHS = (3, 6, 12, 24, 48)
HORIZONS = (24, 48, 72)

CALENDAR = (
    "hour",
    "day_of_week",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
)
LAGS = tuple(
    f"{series}_lag_{offset}" for offset in LAG_OFFSETS for series in ("pm2_5", "aqi")
)
ROLLING = tuple(
    f"{statistic}_{length}"
    for length in ROLLING_LENGTHS
    for statistic in ("pm2_5_roll_mean", "pm2_5_roll_std", "aqi_roll_mean")
)
INTERACTIONS = ("temp_x_pm25", "wind_x_pm25", "humidity_x_pm25")
DERIVED_FEATURES = (*CALENDAR, *LAGS, *ROLLING, *INTERACTIONS)
FEATURE_ROW_COLUMNS = (*STORED_COLUMNS, *DERIVED_FEATURES)

TARGETS = tuple(f"aqi_t_plus_{horizon}" for horizon in HORIZONS)
PREDICTIONS = tuple(f"pred_{horizon}" for horizon in HORIZONS)

# Low-importance features that are stored but excluded from the forecast models.
WEAK_FEATURES = (
    "day_of_week",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "pm2_5_lag_12",
    "pm2_5_lag_72",
    "pm2_5_roll_mean_24",
)
FORECAST_INPUTS = tuple(
    name
    for name in (*CONTINUOUS_MEASURES, *DERIVED_FEATURES)
    if name not in WEAK_FEATURES
)

# Inputs to the explanatory models, which predict the current AQI from the other features.
ANALYSIS_INPUTS = (
    *POLLUTANTS,
    *WEATHER,
    *DERIVED_FEATURES,
    "month",
    "aqi_24h_avg",
    "aqi_lag_1h",
    "aqi_lag_24h",
)
