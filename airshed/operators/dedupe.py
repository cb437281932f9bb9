"""Deduplication to one row per key, selected by a version column.

Each column is aggregated with its own ``max_by`` or ``min_by``. For numeric columns this is a hash aggregate with
map-side partial aggregation, so even a key with a billion duplicates shuffles only one row per task. Rows with the
same key and version must be identical.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def dedupe_by_max(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the highest ``version_col`` for each key, preserving its null values."""
    return _dedupe(df, keys, version_col, "max_by")


def dedupe_by_min(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the lowest ``version_col`` for each key, preserving its null values."""
    return _dedupe(df, keys, version_col, "min_by")


def dedupe_by_order(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row for each key by a multi-column SQL ordering. This also reduces rows before the shuffle."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number).filter("_place = 1").drop("_place")


def _dedupe(
    df: DataFrame, keys: Sequence[str], version_col: str, agg_func: str
) -> DataFrame:
    aggregates = [
        expr(f"{agg_func}({name}, {version_col}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates)
