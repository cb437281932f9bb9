"""Per-city time series features: calendar fields, lags, rolling statistics, interactions and targets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airshed.columns import (
    DERIVED_FEATURES,
    HORIZONS,
    LAG_OFFSETS,
    ROLLING_LENGTHS,
    STORED_COLUMNS,
)
from airshed.features.cleaning import GAP_REACH, cap_spikes, clean, hot_caps
from airshed.functions.air_index import IndexScale
from airshed.functions.utc import CALENDAR_FIELDS
from airshed.operators.shifts import (
    Formula,
    add_formulas,
    lag,
    lead,
    rolling_mean,
    rolling_std,
)
from airshed.operators.slices import DedupeSpec, Slices

FEATURES = {
    **{name: Formula(sql) for name, sql in CALENDAR_FIELDS.items()},
    **{f"pm2_5_lag_{offset}": lag("pm2_5", offset) for offset in LAG_OFFSETS},
    **{f"aqi_lag_{offset}": lag("real_aqi", offset) for offset in LAG_OFFSETS},
    **{
        f"pm2_5_roll_mean_{length}": rolling_mean("pm2_5", length)
        for length in ROLLING_LENGTHS
    },
    **{
        f"pm2_5_roll_std_{length}": rolling_std("pm2_5", length)
        for length in ROLLING_LENGTHS
    },
    **{
        f"aqi_roll_mean_{length}": rolling_mean("real_aqi", length, skip=1)
        for length in ROLLING_LENGTHS
    },
    "temp_x_pm25": Formula("temperature_2m * pm2_5"),
    "wind_x_pm25": Formula("windspeed_10m * pm2_5"),
    "humidity_x_pm25": Formula("relativehumidity_2m * pm2_5"),
    **{f"aqi_t_plus_{horizon}": lead("real_aqi", horizon) for horizon in HORIZONS},
    **{f"ts_plus_{horizon}": lead("ts", horizon) for horizon in HORIZONS},
    "aqi_24h_avg": rolling_mean("real_aqi", 24),
    "aqi_lag_1h": lag("real_aqi", 1),
    "aqi_lag_24h": lag("real_aqi", 24),
}


def add_derived_features(
    df: DataFrame, feature_names: Sequence[str], slices: Slices | None = None
) -> DataFrame:
    """Add the ``FEATURES`` listed in ``feature_names``. The input must be unique on (city, ts).

    All features share one shuffle and one sort. Existing columns with the same names are overwritten, which
    backfills targets for rows written before the later readings arrived.
    """
    formulas = _select_formulas(feature_names)
    lookback, lookahead = _max_window_bounds(formulas)
    if not lookback and not lookahead:
        return add_formulas(df, formulas)
    slices = slices or Slices.plan(df)
    return slices.apply(
        df, lambda sliced_df: add_formulas(sliced_df, formulas), lookback, lookahead
    )


def build_feature_rows(
    series_df: DataFrame,
    slices: Slices,
    scale: IndexScale,
    feature_names: Sequence[str] = DERIVED_FEATURES,
    dedupe_spec: DedupeSpec | None = None,
) -> DataFrame:
    """Build feature rows: clean the measurements, compute the AQI, cap spikes, then derive ``feature_names``.

    The AQI is computed from uncapped values and then capped directly, not recomputed. Hot (skewed) cities are read
    twice, with the first pass computing their caps.
    """
    formulas = _select_formulas(feature_names)

    def clean_and_add_aqi(sliced_df: DataFrame) -> DataFrame:
        return scale.with_index(clean(sliced_df))

    caps = None
    if slices.hot:
        hot_cities_df = slices.apply(
            slices.hot.only(series_df),
            clean_and_add_aqi,
            GAP_REACH,
            GAP_REACH,
            dedupe_spec,
        )
        caps = hot_caps(hot_cities_df, slices.hot)

    def compute_features(sliced_df: DataFrame) -> DataFrame:
        return add_formulas(cap_spikes(clean_and_add_aqi(sliced_df), caps), formulas)

    lookback, lookahead = _max_window_bounds(formulas)
    return slices.apply(
        series_df,
        compute_features,
        lookback + GAP_REACH,
        lookahead + GAP_REACH,
        dedupe_spec,
    ).selectExpr(*STORED_COLUMNS, *feature_names)


def _select_formulas(feature_names: Sequence[str]) -> dict[str, Formula]:
    return {name: FEATURES[name] for name in feature_names if name in FEATURES}


def _max_window_bounds(formulas: Mapping[str, Formula]) -> tuple[int, int]:
    return max(formula.before for formula in formulas.values()), max(
        formula.after for formula in formulas.values()
    )
