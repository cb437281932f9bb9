"""Training and scoring matrices built from the feature store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.columns import (
    CONTINUOUS_MEASURES,
    FORECAST_INPUTS,
    KEY_COLUMNS,
    ANALYSIS_INPUTS,
    TARGETS,
)
from airshed.features.derived import add_derived_features
from airshed.functions.numeric import double_sql
from airshed.functions.utc import CALENDAR_FIELDS
from airshed.operators.gaps import fill_all_gaps, gap_fill_scan
from airshed.operators.numbering import (
    add_global_row_numbers,
    add_series_row_numbers,
    row_number_scan,
)
from airshed.operators.sampling import random_split
from airshed.operators.slices import SLICE, Slices

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def _split_sql(row_count: str | int) -> str:
    return f"if(row_no < 4L * {row_count} div 5, 'train', 'test') AS split"


def split_each_city(df: DataFrame, slices: Slices) -> DataFrame:
    """Add ``split``: 'train' for the earliest 80% of each city's rows, 'test' for the rest."""
    return add_series_row_numbers(df, slices).selectExpr(
        *df.columns, _split_sql("n_rows")
    )


def split_all_cities(df: DataFrame) -> DataFrame:
    """Add ``row_no`` and ``split`` using a global timestamp order, breaking ties by city."""
    numbered_df, row_count = add_global_row_numbers(df, "ts", "city")
    return numbered_df.selectExpr("*", _split_sql(row_count))


def training_matrix(
    store_df: DataFrame, input_cols: Sequence[str] = FORECAST_INPUTS
) -> DataFrame:
    """Return ``input_cols``, the targets and a per-city chronological split for rows that have all three targets.

    Inputs are derived over the full series before any row is dropped, and may be null.
    """
    slices = Slices.plan(store_df)
    labelled_df = add_derived_features(
        store_df, [*input_cols, *TARGETS], slices
    ).na.drop(subset=list(TARGETS))
    return split_each_city(
        labelled_df.selectExpr(*KEY_COLUMNS, *input_cols, *TARGETS, SLICE), slices
    ).drop(SLICE)


def build_scoring_matrix(
    store_df: DataFrame, input_cols: Sequence[str] = FORECAST_INPUTS
) -> DataFrame:
    """Return every stored row with ``input_cols`` derived and gap-filled."""
    slices = Slices.plan(store_df)
    return fill_all_gaps(
        add_derived_features(store_df, input_cols, slices),
        slices,
        _nullable_inputs(input_cols),
    )


def build_holdout_matrix(
    store_df: DataFrame, input_cols: Sequence[str] = FORECAST_INPUTS
) -> DataFrame:
    """Return the test split of ``training_matrix``, with inputs gap-filled as in ``build_scoring_matrix``."""
    slices = Slices.plan(store_df)
    is_labelled = " AND ".join(f"{name} IS NOT NULL" for name in TARGETS)
    features_df = add_derived_features(store_df, [*input_cols, *TARGETS], slices)
    filled_df = slices.carry(
        features_df,
        gap_fill_scan(_nullable_inputs(input_cols)),
        row_number_scan(is_labelled),
    )
    return (
        filled_df.filter(is_labelled)
        .selectExpr("*", _split_sql("n_rows"))
        .filter(IS_TEST)
    )


def get_latest_inputs(store_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Return each city's latest ``ts`` and the latest non-null value of every input, defaulting to 0.

    These match the city's last row in ``build_scoring_matrix``.
    """
    latest_exprs = (
        f"coalesce(max_by({name}, CASE WHEN {name} IS NOT NULL THEN ts END), 0) AS {name}"
        for name in input_cols
    )
    return (
        add_derived_features(store_df, input_cols)
        .groupBy("city")
        .agg(expr("max(ts) AS ts"), *map(expr, latest_exprs))
    )


def build_analysis_matrix(store_df: DataFrame) -> DataFrame:
    """Return the rows that have an AQI, with gap-filled ``ANALYSIS_INPUTS`` and a random ``split``."""
    slices = Slices.plan(store_df)
    labelled_df = add_derived_features(store_df, ANALYSIS_INPUTS, slices).filter(
        "real_aqi IS NOT NULL"
    )
    filled_df = fill_all_gaps(labelled_df, slices, _nullable_inputs(ANALYSIS_INPUTS))
    return filled_df.selectExpr(*KEY_COLUMNS, "real_aqi", *ANALYSIS_INPUTS).withColumn(
        "split", random_split()
    )


def compute_training_means(
    matrix_df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return each column's mean over the training split, omitting columns that are all null in that split."""
    means = (
        matrix_df.filter(IS_TRAIN)
        .selectExpr(*(f"avg({name}) AS {name}" for name in columns))
        .first()
    )
    return {name: mean for name, mean in means.asDict().items() if mean is not None}


def imputed_sql(column: str, means: Mapping[str, float]) -> str:
    """Return SQL that replaces nulls in ``column`` with its mean, if ``means`` has one."""
    return (
        f"coalesce({column}, {double_sql(means[column])})"
        if column in means
        else column
    )


def impute_measures(store_df: DataFrame) -> DataFrame:
    """Split each city chronologically and impute null measures with the training means.

    ``n_filled`` is the number of imputed values in each row.
    """
    matrix_df = split_each_city(store_df, Slices.plan(store_df))
    means = compute_training_means(matrix_df, CONTINUOUS_MEASURES)
    return matrix_df.select(
        *KEY_COLUMNS,
        "split",
        *(
            expr(f"{imputed_sql(name, means)} AS {name}")
            for name in CONTINUOUS_MEASURES
        ),
        expr(
            f"{' + '.join(['0', *(f'int({name} IS NULL)' for name in means)])} AS n_filled"
        ),
    )


def _nullable_inputs(input_cols: Sequence[str]) -> list[str]:
    return [name for name in input_cols if name not in CALENDAR_FIELDS]
