"""DataFrame operations on the run log and model registry: ranking, registering, promoting and resolving versions."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from airshed.errors import ModelUnavailableError
from airshed.functions.numeric import round_for_display
from airshed.functions.utc import epoch_millis, midnight, today
from airshed.operators.lookup import Lookup
from airshed.operators.numbering import add_global_row_numbers, add_group_row_numbers
from airshed.settings import MODEL_NAME

IN_PRODUCTION = "stage = 'Production'"


def metric_sql(key: str) -> str:
    """Return a SQL expression for a run metric, which is null if the metric is missing or NaN."""
    return f"nanvl(try_element_at(metrics, '{key}'), NULL)"


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum of a counter column, or 0 if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0] or 0


def _filter_started_today(runs: DataFrame, now: datetime) -> DataFrame:
    start = midnight(today(now))
    return runs.filter(
        f"start_ms >= {epoch_millis(start)} AND start_ms < {epoch_millis(start + timedelta(days=1))}"
    )


def _filter_finished(runs: DataFrame) -> DataFrame:
    return runs.selectExpr("*", f"{metric_sql('RMSE_avg')} AS rmse_avg").filter(
        "rmse_avg IS NOT NULL"
    )


def build_new_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Build registry rows, including ``rmse_avg``, for finished runs that are not yet registered.

    Version numbers continue from each model's highest version, ordered by run start time.
    """
    unregistered_df = _filter_finished(runs).join(
        versions.select("run_id").distinct(), "run_id", "left_anti"
    )
    unregistered_df = unregistered_df.select(
        "run_id", "model_name", "start_ms", "rmse_avg"
    )
    numbered_df, _ = add_global_row_numbers(
        unregistered_df, "model_name", "start_ms", "run_id"
    )
    offsets_df = (
        numbered_df.select("model_name", "row_no")
        .unionByName(versions.select("model_name", "version"), allowMissingColumns=True)
        .groupBy("model_name")
        .agg(expr("coalesce(max(version), 0) + 1 - min(row_no) AS shift"))
    )
    joined_df = Lookup.of(offsets_df, ["model_name"]).attach(
        numbered_df, spread_by="run_id"
    )
    return joined_df.selectExpr(
        f"row_no + {max_or_zero(versions, 'version_id') + 1} AS version_id",
        "model_name",
        "row_no + shift AS version",
        "run_id",
        "'None' AS stage",
        "rmse_avg",
    )


def promote_best_of_today(
    versions: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Return all versions with a ``new_stage`` column that promotes each model's best version on the date of ``now``.

    Versions are ranked by lowest mean RMSE, then lowest version number; runs from earlier days are excluded.
    Superseded Production versions are archived. Models with no finished run today are unchanged.
    """
    best_df = (
        versions.join(
            _filter_finished(_filter_started_today(runs, now)).select(
                "run_id", "rmse_avg"
            ),
            "run_id",
        )
        .groupBy("model_name")
        .agg(expr("min(struct(rmse_avg, version)).version AS best"))
    )
    joined_df = Lookup.of(best_df, ["model_name"]).attach(
        versions, "left", spread_by="version"
    )
    return joined_df.selectExpr(
        *versions.columns,
        f"""CASE WHEN version = best THEN 'Production'
                 WHEN best IS NOT NULL AND {IN_PRODUCTION} THEN 'Archived'
                 ELSE stage END AS new_stage""",
    )


def get_production_models(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's latest Production version, its input names, and a ``status`` showing if either is missing."""
    production_df = versions.groupBy("model_name").agg(
        expr(f"max(version) FILTER (WHERE {IN_PRODUCTION}) AS version"),
        expr(f"max_by(run_id, version) FILTER (WHERE {IN_PRODUCTION}) AS run_id"),
    )
    return production_df.join(
        runs.select("run_id", "run_name", "inputs"), "run_id", "left"
    ).selectExpr(
        "model_name",
        """CASE WHEN version IS NULL THEN 'no_production'
                WHEN inputs IS NULL THEN 'no_signature'
                ELSE 'ok' END AS status""",
        "version",
        "run_id",
        "run_name",
        "inputs",
    )


def flatten_run_logs(runs: DataFrame) -> DataFrame:
    """Flatten each run into one row per parameter and one row per metric."""

    def explode_entries(kind: str, text_sql: str, number_sql: str) -> DataFrame:
        return runs.selectExpr("*", f"explode({kind}s)").selectExpr(
            "run_id",
            f"'{kind}' AS kind",
            "key AS name",
            "model_name",
            "timestamp_millis(start_ms) AS started_at",
            f"string({text_sql}) AS text_value",
            f"double({number_sql}) AS number_value",
        )

    return explode_entries("param", "value", "NULL").union(
        explode_entries("metric", "NULL", "nanvl(value, NULL)")
    )


def get_production_run_id(versions: DataFrame, model_name: str = MODEL_NAME) -> int:
    """Return the run ID of a model's latest Production version."""
    latest = (
        versions.filter(col("model_name") == model_name)
        .filter(IN_PRODUCTION)
        .orderBy(desc("version"))
        .first()
    )
    if latest is None:
        raise ModelUnavailableError(f"Model {model_name!r} has no Production version.")
    if latest.run_id is None:
        raise ModelUnavailableError(
            f"Production version {latest.version} of {model_name!r} has no run."
        )
    return latest.run_id
