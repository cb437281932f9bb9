"""Per-city statistical profiles of the feature store.

Ranking runs after aggregation, so each city's window holds a small, fixed number of rows.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, explode, expr, lit, row_number
from pyspark.sql.types import NumericType

from airshed.columns import KEY_COLUMNS, MEASURES, POLLUTANTS, WEATHER
from airshed.features.cleaning import CAP_QUANTILE, CAPPED
from airshed.features.derived import add_derived_features
from airshed.functions.levels import level_text
from airshed.functions.utc import calendar_field
from airshed.operators.correlation import city_correlations
from airshed.operators.hot_cities import HotCities
from airshed.operators.lookup import Lookup
from airshed.operators.quantiles import city_quantiles, quantiles_name
from airshed.operators.slices import Slices

QUARTILES = (0.25, 0.5, 0.75)
AUTOCORRELATION_LAGS = (1, 24)
# The relative rank error of a quantile sketch is at most 1 / accuracy.
SKETCH_ACCURACY = 2000


def _unpivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fields: Mapping[str, str],
) -> DataFrame:
    """Unpivot to one row per measure. In the SQL templates in ``fields``, ``{0}`` is the measure name."""
    stack_args = ", ".join(
        f"'{name}', {', '.join(sql.format(name) for sql in fields.values())}"
        for name in columns
    )
    return df.selectExpr(
        *keys,
        f"stack({len(columns)}, {stack_args}) AS (column_name, {', '.join(fields)})",
    )


def _build_measure_aggregates(columns: Sequence[str], *functions: str) -> list[Column]:
    """Build aggregate expressions aliased as ``<function>_<measure>``."""
    return [
        expr(f"{function}(double({name})) AS {function}_{name}")
        for name in columns
        for function in functions
    ]


def _rank_within_city(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy("city").orderBy(*order_by))
    )


def _select_index_values(store: DataFrame) -> DataFrame:
    return store.select(*KEY_COLUMNS, "real_aqi").filter("real_aqi IS NOT NULL")


def describe(store: DataFrame, hot: HotCities) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per city and measure."""
    aggregates = _build_measure_aggregates(
        MEASURES, "count", "avg", "stddev", "min", "max"
    )
    quartiles_col = quantiles_name("{0}")
    fields = {
        "n_values": "count_{0}",
        "mean": "avg_{0}",
        "std": "stddev_{0}",
        "min_value": "min_{0}",
        "p25": f"{quartiles_col}[0]",
        "p50": f"{quartiles_col}[1]",
        "p75": f"{quartiles_col}[2]",
        "max_value": "max_{0}",
    }
    return _unpivot_measures(
        city_quantiles(store, MEASURES, QUARTILES, hot, also=aggregates),
        ["city"],
        MEASURES,
        fields,
    )


def null_profile(store: DataFrame) -> DataFrame:
    """Count nulls per city and measure, ranked by descending null count."""
    counts_df = store.groupBy("city").agg(
        count("*").alias("n_rows"), *_build_measure_aggregates(MEASURES, "count")
    )
    null_counts_df = _unpivot_measures(
        counts_df,
        ["city"],
        MEASURES,
        {"n_rows": "n_rows", "n_null": "n_rows - count_{0}"},
    )
    return _rank_within_city(null_counts_df, desc("n_null"), "column_name")


def _with_iqr_fences(
    df: DataFrame, hot: HotCities, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each group's AQI quartiles and 1.5 * IQR fences, and flag values outside the fences."""
    quartiles_col = quantiles_name("real_aqi")
    fences_df = (
        city_quantiles(df, ["real_aqi"], QUARTILES, hot, group_cols)
        .selectExpr(
            "city",
            *group_cols,
            f"{quartiles_col}[0] AS q1",
            f"{quartiles_col}[1] AS median",
            f"{quartiles_col}[2] AS q3",
        )
        .selectExpr(
            "*",
            "q1 - 1.5D * (q3 - q1) AS low_fence",
            "q3 + 1.5D * (q3 - q1) AS high_fence",
        )
    )
    joined_df = Lookup.of(fences_df, ["city", *group_cols]).attach(df)
    return joined_df.withColumn(
        "outside", expr("real_aqi < low_fence OR real_aqi > high_fence")
    )


def box_by_month(store: DataFrame, hot: HotCities) -> DataFrame:
    """Compute AQI box plot statistics per city and month of year. Month 0 covers all of a city's values."""
    aqi_df = _select_index_values(store).withColumn(
        "month", explode(array(lit(0), calendar_field("month")))
    )
    return (
        _with_iqr_fences(aqi_df, hot, ["month"])
        .groupBy("city", "month")
        .agg(
            expr("count(*) AS n_values"),
            *(expr(f"first({name}) AS {name}") for name in ("q1", "median", "q3")),
            expr("min(real_aqi) FILTER (WHERE NOT outside) AS whisker_low"),
            expr("max(real_aqi) FILTER (WHERE NOT outside) AS whisker_high"),
            expr("count_if(outside) AS n_outliers"),
        )
    )


def find_outliers(store: DataFrame, hot: HotCities) -> DataFrame:
    """Return rows whose AQI is outside their city's IQR fences, with the ``side`` and the ``fence`` crossed."""
    return (
        _with_iqr_fences(_select_index_values(store), hot)
        .filter("outside")
        .selectExpr(
            *KEY_COLUMNS,
            "real_aqi",
            "if(real_aqi < low_fence, 'low', 'high') AS side",
            "if(real_aqi < low_fence, low_fence, high_fence) AS fence",
        )
    )


def hourly_profile(store: DataFrame) -> DataFrame:
    """Compute the mean AQI per city and hour of day, with a 95% confidence interval (normal approximation)."""
    return (
        _select_index_values(store)
        .groupBy("city", calendar_field("hour").alias("hour"))
        .agg(
            expr("count(*) AS n_values"),
            expr("avg(real_aqi) AS avg_aqi"),
            expr("1.96D * stddev_samp(real_aqi) / sqrt(count(*)) AS margin"),
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "avg_aqi - margin AS band_low",
            "avg_aqi + margin AS band_high",
        )
    )


def level_counts(store: DataFrame) -> DataFrame:
    """Count rows per city and health level, ranked by descending count."""
    grouped = store.groupBy(
        "city", level_text("real_aqi", "short_label").alias("label")
    )
    return _rank_within_city(
        grouped.agg(count("*").alias("n_rows")), desc("n_rows"), "label"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each city's full correlation matrix in long format. The upper triangle is computed and then mirrored."""
    upper_triangle_df = city_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs_sql = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    return upper_triangle_df.selectExpr(
        "*", f"explode({symmetric_pairs_sql}) AS names"
    ).selectExpr(
        "city", "names[0] AS column_a", "names[1] AS column_b", "n_pairs", "correlation"
    )


def pollutant_correlations(store: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the six pollutants and AQI."""
    return correlation_matrix(store, [*POLLUTANTS, "real_aqi"])


def weather_correlations(store: DataFrame) -> DataFrame:
    """Correlate each weather measure with AQI, ranked by signed correlation rounded to six decimals."""
    correlations_df = city_correlations(store, [(name, "real_aqi") for name in WEATHER])
    measures_df = correlations_df.selectExpr(
        "city", "column_a AS measure", "n_pairs", "correlation"
    )
    return _rank_within_city(
        measures_df, F.round("correlation", 6).desc_nulls_last(), "measure"
    )


def autocorrelation(store: DataFrame, slices: Slices) -> DataFrame:
    """Compute AQI autocorrelation at lags of 1 and 24 rows."""
    lag_cols = [f"aqi_lag_{offset}" for offset in AUTOCORRELATION_LAGS]
    correlations_df = city_correlations(
        add_derived_features(store, lag_cols, slices),
        [(name, "real_aqi") for name in lag_cols],
    )
    return correlations_df.selectExpr(
        "city",
        "int(substring_index(column_a, '_', -1)) AS lag_rows",
        "n_pairs",
        "correlation",
    )


def lag_correlations(store: DataFrame, slices: Slices) -> DataFrame:
    """Compute the correlation matrix of AQI and its 1-row and 24-row lags."""
    columns = ["real_aqi", *(f"aqi_lag_{offset}" for offset in AUTOCORRELATION_LAGS)]
    return correlation_matrix(add_derived_features(store, columns, slices), columns)


def column_inventory(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, whether it is numeric, and its non-null and null counts."""
    counts_df = df.selectExpr(
        "count(*) AS _rows", *(f"count({name}) AS {name}" for name in df.columns)
    )
    stack_args = ", ".join(
        f"'{field.name}', '{field.dataType.simpleString()}', {isinstance(field.dataType, NumericType)}, {field.name}"
        for field in df.schema
    )
    return counts_df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, is_numeric, n_values)",
        "_rows",
    ).selectExpr("* EXCEPT (_rows)", "_rows - n_values AS n_null")


def approximate_caps(store: DataFrame) -> DataFrame:
    """Estimate outlier caps from fixed-size mergeable sketches, with an exact count of the values above each cap."""
    caps_df = store.groupBy("city").agg(
        *(
            expr(
                f"approx_percentile({name}, {CAP_QUANTILE}, {SKETCH_ACCURACY}) AS cap_{name}"
            )
            for name in CAPPED
        )
    )
    counts_df = (
        Lookup.of(caps_df)
        .attach(store)
        .groupBy("city")
        .agg(
            *_build_measure_aggregates(CAPPED, "count"),
            *(expr(f"first(cap_{name}) AS cap_{name}") for name in CAPPED),
            *(
                expr(f"count_if({name} > cap_{name}) AS above_{name}")
                for name in CAPPED
            ),
        )
    )
    return _unpivot_measures(
        counts_df,
        ["city"],
        CAPPED,
        {"n_values": "count_{0}", "cap": "cap_{0}", "n_above": "above_{0}"},
    )


def approximate_quartiles(readings_df: DataFrame) -> DataFrame:
    """Summarise each pollutant in one pass over the raw feed. Quartiles are approximate; other statistics are exact."""
    quartile_exprs = [
        expr(
            f"approx_percentile({name}, array{QUARTILES}, {SKETCH_ACCURACY}) AS sketch_{name}"
        )
        for name in POLLUTANTS
    ]
    fields = {
        "n_values": "count_{0}",
        "mean": "avg_{0}",
        "min_value": "min_{0}",
        "p25": "sketch_{0}[0]",
        "p50": "sketch_{0}[1]",
        "p75": "sketch_{0}[2]",
        "max_value": "max_{0}",
    }
    summary_df = readings_df.agg(
        *_build_measure_aggregates(POLLUTANTS, "count", "avg", "min", "max"),
        *quartile_exprs,
    )
    return _unpivot_measures(summary_df, [], POLLUTANTS, fields)
