"""Small numeric helpers."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import bround, when

NAN_SQL = "double('NaN')"


def double_sql(value: float) -> str:
    """Format ``value`` as an exact SQL double literal. A bare ``12.1`` would use decimal arithmetic instead."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def round_for_display(column: Column) -> Column:
    """Round to two decimal places using half-even rounding."""
    return bround(column, 2)


def clip_at_zero(column: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(column < 0, 0.0).otherwise(column)


def quantile_ranks(quantile: float, size: int) -> tuple[int, int]:
    """Return the zero-based lower and upper ranks that bound a quantile of ``size`` sorted values."""
    position = quantile * (size - 1)
    return math.floor(position), math.ceil(position)


def interpolate_quantile(
    quantile: float, size: int, lower: float, upper: float
) -> float:
    """Linearly interpolate a quantile from the values at its ``quantile_ranks``, matching Spark's ``percentile``."""
    if lower == upper:
        return lower
    position = quantile * (size - 1)
    return (math.ceil(position) - position) * lower + (
        position - math.floor(position)
    ) * upper


def quantile_ranks_sql(quantile: str, size: str) -> tuple[str, str]:
    """Return the SQL equivalent of ``quantile_ranks``."""
    return f"floor({quantile} * ({size} - 1))", f"ceil({quantile} * ({size} - 1))"


def quantile_sql(quantile: str, size: str, value_template: str) -> str:
    """Return the SQL equivalent of ``interpolate_quantile``.

    ``value_template`` is a SQL format string for the value at rank ``{0}``.
    """
    position, (lower_rank, upper_rank) = (
        f"{quantile} * ({size} - 1)",
        quantile_ranks_sql(quantile, size),
    )
    lower = value_template.format(lower_rank)
    upper = value_template.format(upper_rank)
    return f"if({lower} = {upper}, {lower}, ({upper_rank} - {position}) * {lower} + ({position} - {lower_rank}) * {upper})"
