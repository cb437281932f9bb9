"""Edge case tests for the AQI, health levels, calendar fields and feature categories."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import array, col

from airshed.columns import (
    FEATURE_ROW_COLUMNS,
    FORECAST_INPUTS,
    POLLUTANTS,
    ANALYSIS_INPUTS,
    TARGETS,
)
from airshed.errors import AirshedError
from airshed.functions.air_index import MAX_SEGMENTS, IndexScale
from airshed.functions.numeric import clip_at_zero, round_for_display
from airshed.functions.utc import calendar_field
from airshed.session import create_small_df
from airshed.sources.landing import read_landed
from airshed.views.series import with_health_levels
from tests.support import ts_at, make_df, records


@pytest.fixture(scope="module")
def scale(spark, small_data):
    return IndexScale.load(read_landed(spark, small_data, "breakpoints"))


def _compute_aqi_values(spark, scale, readings: list[dict]) -> list[float | None]:
    aqi_df = scale.with_index(make_df(spark, "readings", readings))
    return [aqi for _, aqi in records(aqi_df.select("reading_id", "real_aqi"))]


def _evaluate(spark, column, values, schema: str) -> list:
    return [
        row[0]
        for row in create_small_df(spark, [(value,) for value in values], schema)
        .select(column)
        .collect()
    ]


def test_aqi_interpolates_segment_endpoints_and_midpoints(spark, scale):
    readings, expected = [], []
    for segment in scale.segments:
        for fraction in (0, 0.5, 1):
            concentration = segment.bp_low * (1 - fraction) + segment.bp_high * fraction
            if segment.pollutant == "o3":
                concentration = 1960 * concentration + (0.5 - fraction) * 1e-10
            readings.append({segment.pollutant: concentration})
            expected.append(segment.i_low * (1 - fraction) + segment.i_high * fraction)
    assert _compute_aqi_values(spark, scale, readings) == pytest.approx(
        expected, abs=1e-8
    )


def test_aqi_is_null_outside_all_segments(spark, scale):
    out_of_range = [
        {"pm2_5": 12.05},
        {"pm2_5": 500.5},
        {"o3": 500.0},
        {"co": float("inf")},
    ]
    out_of_range += [dict.fromkeys(POLLUTANTS, -1.0), {}]
    assert _compute_aqi_values(spark, scale, out_of_range) == [None] * len(out_of_range)


def test_aqi_is_max_of_non_null_pollutant_sub_indices(spark, scale):
    assert _compute_aqi_values(
        spark, scale, [{"pm2_5": 20.0, "pm10": 5.0, "no2": 99_999.0}]
    ) == [67.61373390557941]


def test_overlapping_segments_resolve_to_lowest_segment_id(spark):
    segment = {"pollutant": "co", "bp_low": 0.0, "bp_high": 10.0, "i_low": 0.0}
    df = make_df(
        spark,
        "breakpoints",
        [{**segment, "segment_id": 9, "i_high": 100.0}, {**segment, "i_high": 50.0}],
    )
    assert _compute_aqi_values(
        spark, IndexScale.load(df), [{"co": 10.0}, {"pm10": 10.0}]
    ) == [50.0, None]


def test_rejects_oversized_breakpoint_table(spark):
    with pytest.raises(AirshedError, match="segments"):
        IndexScale.load(make_df(spark, "breakpoints", [{}] * (MAX_SEGMENTS + 1)))


def test_health_levels_include_range_colours_and_advice(spark):
    store_df = make_df(
        spark, "feature_store", [{"ts": ts_at(0), "real_aqi": 301.0}, {"ts": ts_at(1)}]
    )
    hazardous, no_data = records(with_health_levels(store_df).drop("city"), "ts")
    assert hazardous[2:6] == (
        "301+",
        "Hazardous",
        "#7f1d1d",
        "linear-gradient(135deg, #7f1d1d 0%, #450a0a 100%)",
    )
    assert no_data[2:6] == (
        None,
        "No Data",
        "#94a3b8",
        "linear-gradient(135deg, #475569 0%, #334155 100%)",
    )
    assert hazardous[6] and no_data[6]


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 28, 23, 59, 59, 999_999, timezone.utc),
        datetime(2024, 2, 29, tzinfo=timezone.utc),
    ]
    fields = array(
        *map(
            calendar_field,
            ("hour", "day_of_week", "is_weekend", "day_of_month", "month", "quarter"),
        )
    )
    assert _evaluate(spark, fields, timestamps, "ts timestamp") == [
        [23, 6, 1, 28, 12, 4],
        [0, 3, 0, 29, 2, 1],
    ]


def test_half_even_rounding_and_clipping_preserve_nulls(spark):
    assert _evaluate(
        spark, round_for_display(col("x")), [0.125, 0.375, None], "x double"
    ) == [0.12, 0.38, None]
    assert _evaluate(spark, clip_at_zero(col("x")), [-3.0, 2.0, None], "x double") == [
        0.0,
        2.0,
        None,
    ]


def test_column_sets_have_their_documented_sizes():
    assert [
        len(set(columns))
        for columns in (FEATURE_ROW_COLUMNS + TARGETS, FORECAST_INPUTS, ANALYSIS_INPUTS)
    ] == [58, 45, 55]
