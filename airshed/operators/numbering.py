"""Exact row numbering without sorting all rows in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, lit

from airshed.operators.slices import (
    OVER_WHOLE_SLICE,
    SeriesScan,
    Slices,
    over_series,
    over_slices,
)
from airshed.session import materialize


def add_series_row_numbers(df: DataFrame, slices: Slices) -> DataFrame:
    """Add ``row_no``, the 0-based row number per city in time order, and ``n_rows``, the city's row count."""
    return slices.carry(df, row_number_scan())


def row_number_scan(condition: str = "true") -> SeriesScan:
    """Build the ``SeriesScan`` for ``add_series_row_numbers``, counting only rows that match the SQL ``condition``."""
    row_number = (
        f"count_if({condition}) {over_series('UNBOUNDED PRECEDING')} - 1 AS row_no"
    )
    row_count = f"count_if({condition}) {OVER_WHOLE_SLICE} AS n_rows"
    return SeriesScan(
        within=lambda sliced_df: sliced_df.selectExpr("*", row_number, row_count),
        per_slice=["max(n_rows) AS size"],
        across=[
            f"sum(size) {over_slices('UNBOUNDED PRECEDING', 'CURRENT ROW')} - size AS _offset",
            f"sum(size) {over_slices('UNBOUNDED PRECEDING', 'UNBOUNDED FOLLOWING')} AS _total",
        ],
        corrections={"row_no": "row_no + _offset", "n_rows": "_total"},
    )


def add_global_row_numbers(
    df: DataFrame, *order_by: str | Column
) -> tuple[DataFrame, int]:
    """Add ``row_no``, the 0-based row number in the total ordering ``order_by``. Return the DataFrame and row count.

    Rows are range-partitioned and numbered within each partition; only partition sizes are collected to the driver.
    Spark resamples range bounds on every evaluation, so a checkpoint is needed between counting and numbering.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    *offsets, total = accumulate((size for _, _, size in partition_stats), initial=0)
    shifts = {
        partition: offset - first_id
        for (partition, first_id, _), offset in zip(partition_stats, offsets)
    }
    shifts_json = json.dumps(
        [shifts.get(partition) for partition in range(max(shifts, default=0) + 1)]
    )
    shift = from_json(lit(shifts_json), "array<bigint>")[col("_range")]
    return (
        partitioned_df.select(*df.columns, (col("_serial") + shift).alias("row_no")),
        total,
    )


def add_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: str, block_expr: str
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group by the SQL ordering ``order_by``.

    ``block_expr`` is a coarser form of that ordering, such as ``id div 65536``. The blocks of a large group are
    numbered in separate tasks, and only the block sizes are shuffled to a single task.
    """
    keys = ", ".join(group_by)
    blocks_df = df.withColumn("_block", expr(block_expr))
    offsets = (
        blocks_df.groupBy(*group_by, "_block")
        .count()
        .selectExpr(
            *group_by,
            "_block",
            f"sum(count) OVER (PARTITION BY {keys} ORDER BY _block) - count AS _offset",
        )
    )
    return blocks_df.join(offsets, [*group_by, "_block"]).selectExpr(
        *df.columns,
        f"_offset + row_number() OVER (PARTITION BY {keys}, _block ORDER BY {order_by}) AS place",
    )
