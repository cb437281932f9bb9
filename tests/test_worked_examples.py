"""Test queries on small synthetic datasets against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from airshed.plans import features, forecasting, ingestion, profiling, registry, serving
from airshed.settings import MODEL_NAME
from tests.support import NAN, ts_at, write_landing_file, records

MICROSECOND_IN_HOURS = 1 / 3_600_000_000
# The current time is fixed at 14:00 on Friday, 14 March 2025.
MIDNIGHT_MS = int(ts_at(-14).timestamp() * 1000)
DAY_MS = 86_400_000


def march_date(day: int) -> date:
    return date(2025, 3, day)


def stored(city: str, aqi_by_hour: dict, **extra_columns) -> list[dict]:
    return [
        {"city": city, "ts": ts_at(hour), "real_aqi": aqi, **extra_columns}
        for hour, aqi in aqi_by_hour.items()
    ]


def forecasts(city: str, *entries: tuple) -> list[dict]:
    return [
        {"city": city, "forecast_date": march_date(day), "avg_aqi": aqi}
        for day, aqi in entries
    ]


def make_model_versions(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("model_name", "version", "run_id", "stage"), row)) for row in rows
    ]


def make_linear_model_tables(**weights: tuple) -> dict[str, list[dict]]:
    rows = [
        {"run_id": 1, "feature": name, **dict(zip(("w_24", "w_48", "w_72"), coefs))}
        for name, coefs in weights.items()
    ]
    return {
        "model_versions": make_model_versions((MODEL_NAME, 1, 1, "Production")),
        "model_weights": rows,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for table, rows in tables.items():
            write_landing_file(tmp_path, table, rows)
        return query(spark, str(tmp_path))

    return run_query


def test_today_average_uses_half_open_day_and_rounds_half_to_even(run):
    feature_rows = stored(
        "A",
        {
            -14 - MICROSECOND_IN_HOURS: 900,
            -14: 0.25,
            0: NAN,
            10 - MICROSECOND_IN_HOURS: 0,
            10: 900,
        },
    )
    feature_rows += stored("Silent", {-30: 5}) + stored("Zero", {0: 0})
    assert records(run(serving.today_average, feature_store=feature_rows)) == [
        ("A", march_date(14), 0.12, 2),
        ("Silent", march_date(14), None, 0),
        ("Zero", march_date(14), 0, 1),
    ]


def test_daily_history_starts_exactly_three_days_ago_with_no_upper_bound(run):
    feature_rows = stored(
        "A", {-72 - MICROSECOND_IN_HOURS: 900, -72: 0.25, -71: 0.5, -48: None, 48: 7}
    )
    assert records(run(serving.daily_history, feature_store=feature_rows)) == [
        ("A", march_date(11), 0.38, 2),
        ("A", march_date(12), None, 0),
        ("A", march_date(16), 7, 1),
    ]


def test_forecast_list_averages_duplicates_and_counts_nulls(run):
    forecast_rows = forecasts(
        "A", (14, 900), (15, 6), (15, 6), (15, 0), (15, NAN), (30, None)
    )
    result_df = run(serving.forecast_list, daily_forecasts=forecast_rows)
    assert records(result_df) == [
        ("A", march_date(15), 4, 4),
        ("A", march_date(30), None, 1),
    ]


def test_trend_prioritizes_forecast_then_today_then_history(run):
    feature_rows = stored("A", {-24: 1, 0: 0, 24: 900}) + stored("Blank", {0: None})
    forecast_rows = forecasts("A", (15, None), (17, 2), (20, 3), (21, 900))
    assert records(
        run(
            serving.seven_day_trend,
            feature_store=feature_rows,
            daily_forecasts=forecast_rows,
        )
    ) == [
        ("A", march_date(13), "Historical", 1),
        ("A", march_date(14), "Today", 0),
        ("A", march_date(15), "Forecast", None),
        ("A", march_date(17), "Forecast", 2),
        ("A", march_date(20), "Forecast", 3),
        ("Blank", march_date(14), "Historical", None),
    ]


def test_forecast_cards_truncate_aqi_but_categorize_raw_value(run):
    feature_rows = stored("A", {0: 50}) + stored("Blank", {0: None})
    forecast_rows = forecasts("A", (15, 50.9), (16, None), (18, 301))
    assert records(
        run(
            serving.forecast_cards,
            feature_store=feature_rows,
            daily_forecasts=forecast_rows,
        )
    ) == [
        ("A", 0, march_date(14), "Friday", "March 14, 2025", 50, "Good", "#10b981"),
        (
            "A",
            1,
            march_date(15),
            "Saturday",
            "March 15, 2025",
            50,
            "Moderate",
            "#fbbf24",
        ),
        (
            "A",
            2,
            march_date(16),
            "Sunday",
            "March 16, 2025",
            None,
            "No Data",
            "#94a3b8",
        ),
        (
            "A",
            3,
            march_date(18),
            "Tuesday",
            "March 18, 2025",
            301,
            "Hazardous",
            "#7f1d1d",
        ),
    ]


def test_hourly_grid_includes_empty_hours_and_uses_time_based_lag(run):
    feature_rows = stored(
        "A", {-24: 1, -23 - MICROSECOND_IN_HOURS: 3}, pm2_5=8
    ) + stored("A", {-23: None, 0.5: 5})
    assert records(run(profiling.hourly_grid, feature_store=feature_rows)) == [
        ("A", ts_at(-24), 2, 8, 2, None),
        ("A", ts_at(-23), 1, None, None, None),
        *(("A", ts_at(hour), 0, None, None, None) for hour in range(-22, 0)),
        ("A", ts_at(0), 1, None, 5, 2),
    ]


def test_monthly_index_includes_empty_months_and_null_rows_extend_date_range(run):
    first_of_march = -13 * 24 - 14
    feature_rows = stored(
        "A",
        {
            -80 * 24: None,
            first_of_march - MICROSECOND_IN_HOURS: 9,
            first_of_march: 1,
            0: 2,
        },
    )
    assert records(run(profiling.monthly_index, feature_store=feature_rows)) == [
        ("A", date(2024, 12, 31), None, 0),
        ("A", date(2025, 1, 31), None, 0),
        ("A", date(2025, 2, 28), 9, 1),
        ("A", march_date(31), 1.5, 2),
    ]


def test_histogram_bins_include_lower_edge_and_last_bin_includes_upper_edge(run):
    feature_rows = (
        stored("A", {0: 0, 1: 1.99, 2: 2, 3: 100, 4: None})
        + stored("Flat", {0: 7})
        + stored("Blank", {0: None})
    )
    bins = records(run(profiling.index_histogram, feature_store=feature_rows))
    assert len(bins) == 100
    assert [row for row in bins if row[-1]] == [
        ("A", 0, 0, 2, 2),
        ("A", 1, 2, 4, 1),
        ("A", 49, 98, 100, 1),
        ("Flat", 25, 7, pytest.approx(7.02), 1),
    ]


def test_box_plot_treats_value_on_iqr_fence_as_whisker_and_beyond_as_outlier(run):
    feature_rows = stored("A", {0: -1.5, 1: 2, 2: 3, 3: 4, 4: 7, 5: None, -30 * 24: 5})
    assert records(run(profiling.index_box_by_month, feature_store=feature_rows)) == [
        ("A", 0, 6, 2.25, 3.5, 4.75, -1.5, 7, 0),
        ("A", 2, 1, 5, 5, 5, 5, 5, 0),
        ("A", 3, 5, 2, 3, 4, 2, 7, 1),
    ]


def test_index_response_excludes_rows_with_null_feature_or_aqi(run):
    feature_rows = stored("A", {0: 10, 1: 30}, pm2_5=0) + stored("A", {2: 50}, pm2_5=40)
    feature_rows += stored("A", {3: None}, pm2_5=900) + stored("A", {4: 900})
    assert records(run(profiling.index_response, feature_store=feature_rows)) == [
        ("A", "pm2_5", 0, 0, 2, 2, 20, 10, 30),
        ("A", "pm2_5", 19, 38, 40, 1, 50, 50, 50),
    ]


def test_selects_highest_production_version(run):
    runs = [
        {"model_name": "two", "run_name": "ridge", "start_ms": 0, "inputs": ["b", "a"]}
    ]
    versions = make_model_versions(
        ("two", 1, 9, "Production"),
        ("two", 2, 1, "Production"),
        ("two", 3, 1, "Staging"),
    )
    versions += make_model_versions(
        ("lost", 1, 9, "Production"), ("none", 1, 1, "production")
    )
    assert records(
        run(registry.production_models, model_runs=runs, model_versions=versions)
    ) == [
        ("lost", "no_signature", 1, 9, None, None),
        ("none", "no_production", None, None, None, None),
        ("two", "ok", 2, 1, "ridge", ["b", "a"]),
    ]


def test_run_logs_preserve_null_values_and_skip_empty_maps(run):
    base_run = {"model_name": "m", "start_ms": MIDNIGHT_MS + 1}
    runs = [
        base_run | {"params": {"a": "1", "b": None}, "metrics": {"a": 2, "c": NAN}},
        base_run | {"params": {}},
    ]
    start_ts = ts_at(-14 + 1_000 * MICROSECOND_IN_HOURS)
    assert records(run(registry.run_log_entries, model_runs=runs)) == [
        (1, "metric", "a", "m", start_ts, None, 2),
        (1, "metric", "c", "m", start_ts, None, None),
        (1, "param", "a", "m", start_ts, "1", None),
        (1, "param", "b", "m", start_ts, None, None),
    ]


def test_future_rows_preserve_minutes_and_use_latest_weather_forecast_even_if_null(run):
    feature_rows = stored("A", {7: 900}, pm2_5=900) + stored("A", {8.5: 4})
    weather_rows = [
        {"city": "A", "ts": ts_at(hour), "temperature_2m": 1}
        for hour in (9.5, 10.5, 11)
    ]
    weather_rows.append({"city": "A", "ts": ts_at(10.5)})
    future_df = run(
        forecasting.future_feature_rows,
        feature_store=feature_rows,
        weather_forecasts=weather_rows,
    )
    rows = records(
        future_df.select(
            "ts",
            "real_aqi",
            "pm2_5",
            "temperature_2m",
            "hour",
            "day_of_week",
            "is_weekend",
        )
    )
    assert rows[:2] == [
        (ts_at(9.5), 4, None, 1, 23, 4, 0),
        (ts_at(10.5), 4, None, None, 0, 5, 1),
    ]
    assert (len(rows), rows[-1]) == (72, (ts_at(80.5), 4, None, None, 22, 0, 0))


def test_null_forecast_counts_as_present(run):
    feature_rows = stored("A", {0: 1}) + stored("Complete", {0: 1})
    forecast_rows = forecasts("A", (14, 1), (17, None), (18, 1)) + forecasts(
        "Complete", (15, 1), (16, 1), (16, 1), (17, 1)
    )
    missing_df = run(
        forecasting.missing_forecast_days,
        feature_store=feature_rows,
        daily_forecasts=forecast_rows,
    )
    assert records(missing_df) == [
        ("A", march_date(15), 1, 48),
        ("A", march_date(16), 2, 48),
    ]


def test_latest_row_is_forward_filled_and_forecasts_are_clipped_at_zero(run):
    model_tables = make_linear_model_tables(
        intercept=(1, 0, -100), real_aqi=(2, 0, 1), aqi_lag_2=(0, 3, 0), pm2_5=(9, 9, 9)
    )
    feature_rows = stored("A", {-500: 10, -400: 20, -300: None})
    assert records(
        run(
            forecasting.forecast_from_latest_row,
            feature_store=feature_rows,
            **model_tables,
        )
    ) == [
        ("A", 24, ts_at(-300), ts_at(-276), 41),
        ("A", 48, ts_at(-300), ts_at(-252), 30),
        ("A", 72, ts_at(-300), ts_at(-228), 0),
    ]


def test_linear_attributions_use_global_mean_as_baseline(run):
    feature_rows = stored("A", {0: 0, 1: 6}) + stored("B", {0: None, 1: 5})
    attributions_df = run(
        forecasting.linear_attributions,
        feature_store=feature_rows,
        **make_linear_model_tables(real_aqi=(-1, -2, -3)),
    )
    assert records(attributions_df.filter("feature IN ('real_aqi', 'hour')")) == [
        ("A", "hour", 0, 0, 0),
        ("A", "real_aqi", -2, 2, 6),
        ("B", "hour", 0, 0, 0),
        ("B", "real_aqi", -2, -2, 2),
    ]


def test_mean_imputation_uses_only_training_rows(run):
    feature_rows = stored("A", {0: 2, 1: None, 2: 4, 3: None}) + stored(
        "Single", {0: 900}, pm2_5=900
    )
    imputed_df = run(features.mean_imputation, feature_store=feature_rows)
    assert records(
        imputed_df.select("city", "ts", "split", "real_aqi", "pm2_5", "n_filled")
    ) == [
        ("A", ts_at(0), "train", 2, None, 0),
        ("A", ts_at(1), "train", 3, None, 1),
        ("A", ts_at(2), "train", 4, None, 0),
        ("A", ts_at(3), "test", 3, None, 1),
        ("Single", ts_at(0), "test", 900, 900, 0),
    ]


def test_upsert_counts_use_null_safe_equality_and_only_latest_reading(run):
    feature_rows = stored("A", {0: 1, 1: 1, 2: 1}, pm2_5=5) + stored("A", {3: 1})
    incoming = [
        ("A", 0, 9),
        ("A", 0, 5),
        ("A", 1, None),
        ("A", 3, NAN),
        ("a", 0, 5),
        ("a", 0, 6),
    ]
    readings = [
        {"city": city, "ts": ts_at(hour), "pm2_5": value}
        for city, hour, value in incoming
    ]
    counts_df = run(
        ingestion.upsert_counts, feature_store=feature_rows, readings=readings
    )
    assert records(counts_df) == [("A", 0, 1, 2, 1), ("a", 1, 0, 0, 0)]
