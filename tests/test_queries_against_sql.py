"""Tests that each named query matches its reference SQL, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from airshed.plans.catalogue import QUERIES
from tests.support import assert_same_rows, run_sql


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}

# Queries whose plan changes when a city is a hot key or a lookup table is too large to broadcast.
SKEW_QUERIES = (
    "backfill_features",
    "hourly_ingest",
    "ingest_catch_up",
    "export_city_series",
    "weather_nearest_join",
    "clean_readings",
    "daily_index",
    "cap_outliers",
    "fill_all_gaps",
    "lag_features",
    "rolling_features",
    "future_targets",
    "training_matrix",
    "mean_imputation",
    "describe_columns",
    "index_histogram",
    "index_box_by_month",
    "index_outliers",
    "smoothed_index",
    "index_autocorrelation",
    "score_stored_rows",
    "forecast_from_latest_row",
    "production_model_errors",
    "persistence_errors",
    "linear_attributions",
    "stream_weather_match",
    "stream_window_features",
    "index_density",
    "index_response",
)
CASES = [
    *((name, "sample") for name in REFERENCE_SQL),
    *((name, "odd") for name in REFERENCE_SQL),
    *((name, "cut") for name in SKEW_QUERIES),
]


@pytest.fixture(scope="module")
def inputs(spark, cutting_spark, medium_data, odd_data):
    """Map each kind of test case to its Spark session and data directory."""
    return {
        "sample": (spark, medium_data),
        "odd": (spark, odd_data),
        "cut": (cutting_spark, medium_data),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield a future for each selected case. Queries run concurrently because a small query uses only one core."""
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]

    def run_query(name: str, kind: str):
        return QUERIES[name](*inputs[kind]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_matches_reference_sql(inputs, results, name, kind):
    _, data_dir = inputs[kind]
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name, kind].result(), expected)
