"""Upserting a batch into a keyed DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

CHANGE_COLUMN = "_change"
CHANGE_TYPES = ("inserted", "updated", "unchanged", "untouched")


def merge(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keep_stored_if: str = "false",
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, recording each row's change type in ``CHANGE_COLUMN``.

    Keys must be unique on each side, and the result contains every key from both. A batch row overwrites the columns
    present in the batch, even with nulls; other columns keep their stored values. Batch-only columns are added to the
    schema. ``keep_stored_if`` is a SQL condition on ``stored.*`` and ``batch.*`` that skips the update, for example
    when the stored row is newer.
    """
    batch_cols = {name: dtype for name, dtype in batch.dtypes if name not in keys}
    stored_cols = stored.columns
    stored_fields = (
        c if c in stored_cols else f"CAST(NULL AS {dtype}) AS {c}"
        for c, dtype in batch_cols.items()
    )
    change = f"""CASE WHEN batch IS NULL THEN 'untouched'
                      WHEN _is_stored IS NULL THEN 'inserted'
                      WHEN ({keep_stored_if}) OR stored = batch THEN 'unchanged'
                      ELSE 'updated' END"""
    output_cols = (
        f"merged.{c}" if c in batch_cols else c
        for c in dict.fromkeys([*stored_cols, *batch_cols])
    )
    return (
        stored.selectExpr("*", "true AS _is_stored")
        .join(
            batch.selectExpr(*keys, f"struct({', '.join(batch_cols)}) AS batch"),
            list(keys),
            "full",
        )
        .selectExpr("*", f"struct({', '.join(stored_fields)}) AS stored")
        .selectExpr("*", f"{change} AS {CHANGE_COLUMN}")
        .selectExpr(
            "*",
            f"if({CHANGE_COLUMN} IN ('inserted', 'updated'), batch, stored) AS merged",
        )
        .selectExpr(*output_cols, CHANGE_COLUMN)
    )


def change_counts() -> list[Column]:
    """Return aggregates that count merged rows by change type."""
    return [
        expr(f"count_if({CHANGE_COLUMN} = '{change}') AS {change}")
        for change in CHANGE_TYPES
    ]


def combine_per_city(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of all DataFrames into one row per city.

    Each input must have at most one value per city and column. This is equivalent to a chain of full outer joins but
    needs only one shuffle.
    """
    union_df = first_df
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df.groupBy("city").agg(
        *(F.max(name).alias(name) for name in union_df.columns if name != "city")
    )
