"""Monitoring of production forecast accuracy and per-city data freshness."""

from datetime import datetime

from pyspark.sql import DataFrame

from airshed.jobs.latest import latest_stored_rows
from airshed.jobs.train import load_production_model
from airshed.learning.forecasting import held_out_errors, persistence_errors
from airshed.operators.merge import combine_per_city
from airshed.sources.lake import Lake
from airshed.sources.reports import Report
from airshed.views.series import get_latest_rows
from airshed.views.serving import forecast_accuracy


def run_monitoring(lake: Lake, clock: datetime, output: str | None = None) -> DataFrame:
    """Publish per-city data freshness and error metrics for the Production model and served forecasts.

    Returns one row per city. ``skill`` is the model's relative RMSE reduction against the persistence (no-change)
    baseline. A negative value means the baseline is more accurate.
    """
    store_df = lake.store.read()
    report = Report(lake.spark, output or lake.path("monitoring"))
    report.publish(
        {
            "latest_city_rows": get_latest_rows(latest_stored_rows(lake), clock),
            "production_model_errors": held_out_errors(
                store_df, load_production_model(lake)
            ),
            "persistence_errors": persistence_errors(store_df),
            "forecast_accuracy": forecast_accuracy(
                lake.forecasts.read(), store_df, clock
            ),
        }
    )
    return combine_per_city(
        report.read("latest_city_rows").select("city", "age_hours"),
        report.read("production_model_errors").selectExpr(
            "city", "rmse_avg AS model_rmse"
        ),
        report.read("persistence_errors").selectExpr(
            "city", "rmse_avg AS persistence_rmse"
        ),
        report.read("forecast_accuracy").selectExpr("city", "rmse AS served_rmse"),
    ).selectExpr("*", "1 - try_divide(model_rmse, persistence_rmse) AS skill")
