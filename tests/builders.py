"""Builders for small test datasets. All cities, values and provider responses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd

from airshed.columns import CONTINUOUS_MEASURES, FORECAST_INPUTS, POLLUTANTS, WEATHER
from airshed.settings import MODEL_NAME
from tests.support import CLOCK, NAN, ts_at


def make_store_rows(
    city: str,
    hours: Iterable[float],
    seed: int = 0,
    missing: float = 0.03,
    level: float = 40,
) -> list[dict]:
    """Build a series with daily seasonality and AQI correlated with PM2.5. ``missing`` is the null rate."""
    rng = np.random.default_rng(seed)
    rows = []
    for hour in hours:
        row = {name: float(rng.uniform(1, 30)) for name in CONTINUOUS_MEASURES}
        row["pressure_msl"] += 1000
        row["pm2_5"] = float(
            level + 15 * np.sin(2 * np.pi * hour / 24) + rng.normal(0, 1)
        )
        row["real_aqi"] = float(2 * row["pm2_5"] + rng.normal(0, 1))
        values = {
            name: None if rng.random() < missing else value
            for name, value in row.items()
        }
        rows.append({"city": city, "ts": ts_at(hour), "us_aqi": 2, **values})
    return rows


def make_edge_case_store(nan_value: float | None = NAN) -> list[dict]:
    """Build three typical cities plus edge cases: constant, empty, short, spiky or sub-hourly series and unusual names."""
    return [
        *make_store_rows("Alpha", range(-330, 0), seed=1),
        *make_store_rows(
            "alpha ", [*range(-2000, -1900), *range(-150, 0)], seed=2, level=70
        ),
        *make_store_rows(
            "Val d'Été, East/West", np.arange(-60, -1, 0.25), seed=3, level=25
        ),
        *(
            {**row, "so2": None, "real_aqi": 0.1}
            for row in make_store_rows("Constant", range(-120, 0), seed=4)
        ),
        *(
            {**row, "real_aqi": nan_value}
            for row in make_store_rows("Unlabelled", range(-90, -5), seed=5)
        ),
        *make_store_rows("Just long enough", range(-74, 0), seed=6, missing=0),
        *make_store_rows(
            "Two odd hours", [*range(-360, -71, 24), -66, -54], seed=9, missing=0
        ),
        *make_store_rows("", [-3], seed=7, missing=1),
        *(
            {**row, "real_aqi": 0.0}
            for row in make_store_rows("Ahead", [-1, 12, 40], seed=8)
        ),
    ]


def make_pollution_payload(
    city: str, hours: Iterable[float], value: float = 10, **overrides
) -> dict:
    """Build a well-formed pollution payload."""
    entries = [
        {
            "dt": int(ts_at(hour).timestamp()),
            "main": {"aqi": 2},
            "components": dict.fromkeys(POLLUTANTS, value + hour % 7),
        }
        for hour in hours
    ]
    return {
        "city": city,
        "fetched_at": CLOCK,
        "http_status": 200,
        "body": json.dumps({"list": entries}),
        **overrides,
    }


def make_weather_payload(
    city: str, hours: Iterable[float], value: float = 5, **overrides
) -> dict:
    """Build a well-formed weather payload."""
    times = [f"{ts_at(hour):%Y-%m-%dT%H:%M}" for hour in hours]
    hourly = {"time": times, **dict.fromkeys(WEATHER, [value] * len(times))}
    return {
        "city": city,
        "fetched_at": CLOCK,
        "http_status": 200,
        "body": json.dumps({"hourly": hourly}),
        **overrides,
    }


def make_skewed_series(seed: int = 0) -> pd.DataFrame:
    """Build series that are hard to partition evenly: a microsecond burst, one pre-1970 row and long runs of nulls."""
    rng = np.random.default_rng(seed)
    hour_us = 3_600_000_000
    start_us = 1_735_689_600_000_000
    timestamps_by_city = {
        "Bursty": [
            -5 * hour_us,
            *(start_us + hour_us * np.arange(300)),
            *(start_us + 100 * hour_us + 1 + np.arange(700)),
        ],
        "Steady": start_us
        + hour_us // 2 * np.sort(rng.choice(2000, 450, replace=False)),
        "Short": start_us + hour_us * np.arange(40),
        "Single": [start_us],
    }
    pdf = pd.concat(
        pd.DataFrame({"city": city, "ts": times})
        for city, times in timestamps_by_city.items()
    )
    pdf["ts"] = pd.to_datetime(pdf["ts"], unit="us", utc=True).dt.as_unit("us")
    pdf = pdf.sort_values(["city", "ts"], ignore_index=True)
    for name in ("pm2_5", "real_aqi"):
        pdf[name] = np.where(
            rng.random(len(pdf)) < 0.01, NAN, rng.gamma(2, 20, len(pdf))
        )
    pdf.loc[:250, "pm2_5"] = NAN
    pdf.loc[500:850, "real_aqi"] = NAN
    pdf.loc[pdf["city"] == "Short", "pm2_5"] = NAN
    return pdf


def make_edge_case_feed(
    columns: Sequence[str], seed: int, minutes: float = 0
) -> list[dict]:
    """Build a shuffled raw feed with duplicates, revisions, invalid values and a city missing from the store."""
    rng = np.random.default_rng(seed)
    city_hours = [
        *(("Alpha", hour) for hour in range(-200, 3)),
        *(("alpha ", hour) for hour in range(-3000, 3, 25)),
        *(("Newcomer", hour) for hour in np.arange(-16, -12, 1 / 32)),
    ]
    rows = []
    for city, hour in [*city_hours, *city_hours[::9]]:
        values = rng.choice(
            [0, -9999, NAN, None, *rng.uniform(1, 45, 20).round(1)], len(columns)
        )
        rows.append(
            {
                "city": city,
                "ts": ts_at(hour + minutes / 60),
                "fetched_at": CLOCK,
                **dict(zip(columns, values)),
            }
        )
    rows_with_ids = [
        {"reading_id": row_id, "obs_id": row_id, **row}
        for row_id, row in enumerate(rows)
    ]
    return list(rng.permutation([*rows_with_ids, *rows_with_ids[::20]]))


def make_registry_rows() -> dict[str, list[dict]]:
    """Build a model registry with a linear Production model, plus failed, tied, unregistered and missing runs."""
    start_ms = int(ts_at(-2).timestamp() * 1000)
    base_run = {
        "model_name": MODEL_NAME,
        "run_name": "ridge",
        "start_ms": start_ms,
        "inputs": FORECAST_INPUTS,
    }
    weights = {
        "intercept": -20,
        "real_aqi": 0.9,
        "temperature_2m": 0.5,
        "hour_sin": 3,
        "aqi_lag_1": 0.1,
        "PM10": 9,
    }
    versions = [
        (MODEL_NAME, 1, 2, "Production"),
        (MODEL_NAME, 2, 1, "Production"),
        (MODEL_NAME, 3, 3, "Staging"),
    ]
    versions += [
        ("trial", 4, 5, "None"),
        ("lost", 1, 99, "Production"),
        ("lost", 2, None, "None"),
    ]
    return {
        "model_runs": [
            {
                **base_run,
                "metrics": {"RMSE_avg": 0.125, "MAE_24h": NAN},
                "params": {"alpha": "1.0", "note": None},
            },
            {
                **base_run,
                "metrics": {"RMSE_avg": 0.01},
                "start_ms": start_ms - 86_400_000,
            },
            {
                **base_run,
                "metrics": {"RMSE_avg": 0.125},
                "run_name": None,
                "inputs": None,
            },
            {**base_run, "metrics": {"RMSE_avg": 7.0}, "model_name": "unregistered"},
            {
                **base_run,
                "metrics": {"RMSE_avg": NAN, "rmse_avg": 1.0},
                "model_name": "trial",
            },
            {**base_run, "metrics": {"RMSE_avg": 3.0}},
            {**base_run, "metrics": {}},
        ],
        "model_versions": [
            dict(zip(("model_name", "version", "run_id", "stage"), row))
            for row in versions
        ],
        "model_weights": [
            {
                "run_id": 1,
                "feature": name,
                "w_24": weight,
                "w_48": weight / 2,
                "w_72": weight * 2,
            }
            for name, weight in weights.items()
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case rows for every landing table except ``breakpoints``."""
    today = CLOCK.date()
    forecasts = [
        ("Alpha", -1, 80.0),
        ("Alpha", -1, NAN),
        ("Alpha", 1, 0.0),
        ("Alpha", 1, 50.9),
        ("Alpha", 3, None),
    ]
    forecasts += [
        ("Ahead", 1, -0.5),
        ("Gone", -5, 1.0),
        *(("Elsewhere", days, 400.0) for days in (2, 4, 5, 9)),
    ]
    contributions = [
        ("forest", "pm2_5", -4.0),
        ("boosted", "pm2_5", 2.0),
        ("boosted", "PM2_5", 3.0),
    ]
    contributions += [("Forest", "x", 9.0)]
    contributions += [
        ("boosted", "hour", NAN),
        ("forest", "month", 0.0),
        *[("boosted", "aqi_lag_1", 1.0)] * 2,
    ]
    return {
        "feature_store": make_edge_case_store(),
        "readings": make_edge_case_feed(POLLUTANTS, seed=1),
        "weather_obs": [
            *make_edge_case_feed(WEATHER, seed=2)[::3],
            *_offset_obs_ids(make_edge_case_feed(WEATHER, seed=3, minutes=30)[::2]),
        ],
        "pollution_payloads": [
            make_pollution_payload("Alpha", range(-150, 1)),
            make_pollution_payload("Alpha", [-1, 0, 0, 1], value=30),
            make_pollution_payload("Constant", [-3, -2], value=-20),
            make_pollution_payload("Val d'Été, East/West", np.arange(-4, 0.1, 0.5)),
            make_pollution_payload("Without weather", [-1, 0]),
            make_pollution_payload("Alpha", [0], value=99, http_status=503),
            make_pollution_payload("Alpha", [0], body='{"list": [{"dt": 17'),
        ],
        "weather_payloads": [
            make_weather_payload("Alpha", range(-140, 1)),
            make_weather_payload("Constant", [-3, -2]),
            make_weather_payload("Val d'Été, East/West", [-3.5, -1.5, 0.5]),
            make_weather_payload("Alpha", []),
        ],
        "weather_forecasts": [
            {
                "city": "Alpha",
                "issued_at": CLOCK,
                "ts": ts_at(hour),
                "temperature_2m": None if hour % 5 else float(hour),
            }
            for hour in [*range(3, 60), *range(30, 40)]
        ],
        "daily_forecasts": [
            {
                "city": city,
                "forecast_date": today + timedelta(days=days),
                "avg_aqi": value,
            }
            for city, days, value in forecasts
        ],
        "attributions": [
            {
                "model": model,
                "city": "Alpha",
                "ts": CLOCK,
                "feature": feature,
                "contribution": value,
            }
            for model, feature, value in contributions
        ],
        **make_registry_rows(),
    }


def _offset_obs_ids(observations: list[dict]) -> list[dict]:
    return [{**row, "obs_id": row["obs_id"] + 10_000} for row in observations]
