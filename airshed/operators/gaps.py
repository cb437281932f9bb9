"""Forward and backward filling of nulls in sliced time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.operators.slices import (
    OVER_WHOLE_SLICE,
    SLICE,
    SeriesScan,
    Slices,
    over_series,
    over_slices,
)

_EARLIER, _LATER = "_earlier", "_later"


def fill_short_gaps(
    sliced_df: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Forward fill nulls from up to ``limit`` rows earlier, or else backward fill from up to ``limit`` rows later."""
    # Spark evaluates a few lag/lead calls about three times as fast as two sliding window frames.
    shifts = [
        f"{func}({{0}}, {offset}) {over_series()}"
        for func in ("lag", "lead")
        for offset in range(1, limit + 1)
    ]
    fill_template = f"coalesce({{0}}, {', '.join(shifts)})"
    return sliced_df.withColumns(
        {name: expr(fill_template.format(name)) for name in columns}
    )


def fill_all_gaps(df: DataFrame, slices: Slices, columns: Sequence[str]) -> DataFrame:
    """Forward fill nulls per city with no distance limit, falling back to backward fill and then to 0."""
    return slices.carry(df, gap_fill_scan(columns))


def gap_fill_scan(columns: Sequence[str]) -> SeriesScan:
    """Build the ``SeriesScan`` for ``fill_all_gaps``.

    For a sliced city, each slice is only forward filled; the cross-slice step fills the remaining nulls.
    """
    # A row with no earlier value precedes its slice's first non-null value, so there is no need for a forward-looking
    # window frame, which Spark evaluates in quadratic time.
    fill_exprs = {
        name: expr(
            f"coalesce(last({name}, true) {over_series('UNBOUNDED PRECEDING')}, "
            f"CASE WHEN {SLICE} = 0 THEN coalesce(first({name}, true) {OVER_WHOLE_SLICE}, 0) END)"
        )
        for name in columns
    }

    def nearest_sql(bound: str, frame: str) -> str:
        return f"struct({', '.join(f'last({bound}_{name}, true) {frame} AS {name}' for name in columns)})"

    return SeriesScan(
        within=lambda sliced_df: sliced_df.withColumns(fill_exprs),
        per_slice=[
            f"{bound}_by({name}, CASE WHEN {name} IS NOT NULL THEN ts END) AS {bound}_{name}"
            for name in columns
            for bound in ("min", "max")
        ],
        across=[
            f"{nearest_sql('max', over_slices('UNBOUNDED PRECEDING', '1 PRECEDING'))} AS {_EARLIER}",
            f"{nearest_sql('min', over_slices('UNBOUNDED PRECEDING', 'CURRENT ROW', descending=True))} AS {_LATER}",
        ],
        corrections={
            name: f"coalesce({name}, {_EARLIER}.{name}, {_LATER}.{name}, 0)"
            for name in columns
        },
    )
