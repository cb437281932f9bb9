"""Explicit schemas for the landing tables. Without schema inference, opening a table reads no data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from airshed.columns import FEATURE_ROW_COLUMNS, POLLUTANTS, WEATHER

_POLLUTANTS = ", ".join(f"{name} double" for name in POLLUTANTS)
_WEATHER = ", ".join(f"{name} double" for name in WEATHER)
_PAYLOAD = (
    "payload_id long, city string, fetched_at timestamp, http_status int, body string"
)

SCHEMAS = {
    "pollution_payloads": _PAYLOAD,
    "weather_payloads": _PAYLOAD,
    "readings": f"reading_id long, city string, ts timestamp, fetched_at timestamp, {_POLLUTANTS}, us_aqi int",
    "weather_obs": f"obs_id long, city string, ts timestamp, fetched_at timestamp, {_WEATHER}",
    "weather_forecasts": f"outlook_id long, city string, issued_at timestamp, ts timestamp, {_WEATHER}",
    "feature_store": (
        f"doc_id long, city string, ts timestamp, {_POLLUTANTS}, us_aqi int, real_aqi double, {_WEATHER}"
    ),
    "daily_forecasts": "forecast_id long, city string, forecast_date date, avg_aqi double, created_at timestamp",
    "model_runs": (
        "run_id long, model_name string, run_name string, start_ms long, "
        "params map<string, string>, metrics map<string, double>, inputs array<string>"
    ),
    "model_versions": "version_id long, model_name string, version long, run_id long, stage string",
    "model_weights": "run_id long, feature string, w_24 double, w_48 double, w_72 double",
    "attributions": (
        "attribution_id long, model string, city string, ts timestamp, "
        "feature string, feature_value double, contribution double"
    ),
    "breakpoints": "segment_id long, pollutant string, bp_low double, bp_high double, i_low double, i_high double",
}

_NON_DOUBLE_TYPES = {
    "city": "string",
    "ts": "timestamp",
    "us_aqi": "int",
    "hour": "int",
    "day_of_week": "int",
    "is_weekend": "int",
}
FEATURE_ROW_TYPES = {
    name: _NON_DOUBLE_TYPES.get(name, "double") for name in FEATURE_ROW_COLUMNS
}


def conform_to_schema(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``dtypes``, in order, filling any missing from ``df`` with typed nulls."""
    existing_cols = df.columns
    return df.selectExpr(
        *(
            name if name in existing_cols else f"{dtype}(NULL) AS {name}"
            for name, dtype in dtypes.items()
        )
    )
