"""Pearson correlation over rows where both values are non-null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def pearson(col_a: str, col_b: str) -> Column:
    """Return a Pearson correlation aggregate, which is null for fewer than two pairs or if either column is constant.

    Spark's ``corr`` fails on a constant column in ANSI mode, and merging partial variances of identical values may not
    give exactly 0. Constant columns are therefore detected by comparing min and max.
    """

    def is_non_constant(column: str, other_column: str) -> str:
        paired_value = f"CASE WHEN {other_column} IS NOT NULL THEN {column} END"
        return f"min({paired_value}) < max({paired_value})"

    pair = f"{col_a}, {col_b}"
    corr = f"try_divide(regr_sxy({pair}), sqrt(regr_sxx({pair}) * regr_syy({pair})))"
    return expr(
        f"CASE WHEN {is_non_constant(col_a, col_b)} AND {is_non_constant(col_b, col_a)} "
        f"THEN {corr} / greatest(abs({corr}), 1) END"
    )


def city_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n_pairs`` and ``correlation`` for each city and column pair."""
    stack_args = ", ".join(
        f"{index}, {col_a}, {col_b}" for index, (col_a, col_b) in enumerate(pairs)
    )
    names_a, names_b = (", ".join(f"'{name}'" for name in side) for side in zip(*pairs))
    return (
        df.selectExpr("city", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("city", "pair")
        .agg(expr("count(a, b) AS n_pairs"), pearson("a", "b").alias("correlation"))
        .selectExpr(
            "city",
            f"array({names_a})[pair] AS column_a",
            f"array({names_b})[pair] AS column_b",
            "n_pairs",
            "correlation",
        )
    )
