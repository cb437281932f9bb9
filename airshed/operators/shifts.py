"""Lags, leads and rolling statistics of sliced series, all expressed as arithmetic on shifted columns.

Spark recomputes a sliding frame from scratch for every row, whereas a shift costs the same at any offset. Rolling
statistics are therefore pooled from blocks: a short block has three rows, a long block has four short blocks, and a
window has up to four blocks. Within blocks, nulls and missing rows are represented as NaN. NaN propagates through the
arithmetic without any null checks, so a statistic is only defined for a complete window.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from airshed.functions.numeric import NAN_SQL, double_sql
from airshed.operators.slices import over_series

_BLOCK_LENGTHS = (1, 3, 12)


class Shift(NamedTuple):
    """``column`` lagged by ``back`` rows, or a ``statistic`` of the ``block`` rows ending at that offset."""

    column: str
    back: int = 0
    block: int = 0
    statistic: str = "mean"

    @property
    def source(self) -> str:
        """The name of the column to shift."""
        return (
            f"_{self.column}_{self.statistic}_of_{self.block}"
            if self.block
            else self.column
        )

    @property
    def name(self) -> str:
        """The name of the column that holds the shifted values."""
        return (
            f"_{self.source}_{'back' if self.back > 0 else 'ahead'}_{abs(self.back)}"
            if self.back
            else self.source
        )


class Formula(NamedTuple):
    """A SQL expression over the current row's columns and the ``shifts`` it references."""

    sql: str
    shifts: Sequence[Shift] = ()

    @property
    def before(self) -> int:
        """The number of preceding rows the formula depends on."""
        return max(
            [0, *(shift.back + max(shift.block - 1, 0) for shift in self.shifts)]
        )

    @property
    def after(self) -> int:
        """The number of following rows the formula depends on."""
        return max([0, *(-shift.back for shift in self.shifts)])


def lag(column: str, offset: int) -> Formula:
    """Build a formula for the value ``offset`` rows earlier."""
    shift = Shift(column, offset)
    return Formula(shift.name, [shift])


def lead(column: str, offset: int) -> Formula:
    """Build a formula for the value ``offset`` rows later."""
    return lag(column, -offset)


def rolling_mean(column: str, window_size: int, skip: int = 0) -> Formula:
    """Build a formula for the mean of the ``window_size`` rows ending ``skip`` rows before the current row."""
    mean = _pooled_mean(
        _block_shifts(column, window_size, _longest_block(window_size), skip)
    )
    return Formula(f"nanvl({mean.sql}, NULL)", mean.shifts)


def rolling_std(column: str, window_size: int) -> Formula:
    """Build a formula for the sample standard deviation of the last ``window_size`` rows (exactly 0 if constant)."""
    sum_squares = _pooled_sum_of_squares(
        _block_shifts(column, window_size, _longest_block(window_size))
    )
    return Formula(
        f"nanvl(sqrt({sum_squares.sql} * {double_sql(1 / (window_size - 1))}), NULL)",
        sum_squares.shifts,
    )


def add_formulas(sliced_df: DataFrame, formulas: Mapping[str, Formula]) -> DataFrame:
    """Add or replace one column per formula. Formulas without shifts work on unsliced rows too."""
    pooled_cols = sorted(
        {
            shift.column
            for formula in formulas.values()
            for shift in formula.shifts
            if shift.block
        }
    )
    passthrough_cols = [name for name in sliced_df.columns if name not in formulas]
    return _evaluate(
        _with_block_stats(sliced_df, pooled_cols) if pooled_cols else sliced_df,
        passthrough_cols,
        formulas,
    )


def _with_block_stats(sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    single_row_exprs = (
        f"coalesce({column}, {NAN_SQL}) AS {Shift(column, block=1).name}"
        for column in columns
    )
    sliced_df = sliced_df.selectExpr("*", *single_row_exprs)
    for sub_block_size, block_size in pairwise(_BLOCK_LENGTHS):
        block_stats = {
            Shift(column, 0, block_size, statistic).name: pool_fn(
                _block_shifts(column, block_size, sub_block_size)
            )
            for column in columns
            for statistic, pool_fn in (
                ("mean", _pooled_mean),
                ("scatter", _pooled_sum_of_squares),
            )
        }
        sliced_df = _evaluate(sliced_df, sliced_df.columns, block_stats)
    return sliced_df


def _longest_block(window_size: int) -> int:
    return max(
        block_size for block_size in _BLOCK_LENGTHS if window_size % block_size == 0
    )


def _block_shifts(
    column: str, window_size: int, block_size: int, skip: int = 0
) -> list[Shift]:
    return [
        Shift(column, skip + offset, block_size)
        for offset in range(0, window_size, block_size)
    ]


def _pooled_mean(blocks: list[Shift]) -> Formula:
    return Formula(
        f"({' + '.join(block.name for block in blocks)}) * {double_sql(1 / len(blocks))}",
        blocks,
    )


def _pooled_sum_of_squares(blocks: list[Shift]) -> Formula:
    """Build the sum of squared deviations from the pooled mean by adding within-block and between-block terms."""
    within = [
        block._replace(statistic="scatter") for block in blocks if block.block > 1
    ]
    weight = double_sql(blocks[0].block / len(blocks))
    between = [
        f"pow({left.name} - {right.name}, 2) * {weight}"
        for left, right in combinations(blocks, 2)
    ]
    return Formula(
        f"({' + '.join([*(block.name for block in within), *between])})",
        blocks + within,
    )


def _evaluate(
    sliced_df: DataFrame,
    passthrough_cols: Sequence[str],
    formulas: Mapping[str, Formula],
) -> DataFrame:
    shift_exprs = [
        f"lag({shift.source}, {shift.back}, {NAN_SQL if shift.block else 'NULL'}) {over_series()} AS {shift.name}"
        for shift in sorted(
            {
                shift
                for formula in formulas.values()
                for shift in formula.shifts
                if shift.back
            }
        )
    ]
    formula_exprs = (f"{formula.sql} AS {name}" for name, formula in formulas.items())
    return sliced_df.selectExpr("*", *shift_exprs).selectExpr(
        *passthrough_cols, *formula_exprs
    )
