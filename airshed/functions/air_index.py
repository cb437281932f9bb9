"""Air quality index (AQI), computed as the maximum of piecewise linear per-pollutant sub-indices."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from airshed.columns import POLLUTANTS
from airshed.errors import AirshedError
from airshed.functions.numeric import NAN_SQL, double_sql

# Ozone is reported in micrograms per cubic metre, but its breakpoints are in parts per million.
OZONE_UGM3_PER_PPM = 1960
MAX_SEGMENTS = 1000
SUB_INDICES = tuple(f"aqi_{name}" for name in POLLUTANTS)


class BreakpointSegment(NamedTuple):
    """Linear mapping from the inclusive concentration range ``[bp_low, bp_high]`` to ``[i_low, i_high]``."""

    pollutant: str
    bp_low: float
    bp_high: float
    i_low: float
    i_high: float

    @property
    def slope(self) -> float:
        """AQI points per unit of concentration."""
        return (
            (self.i_high - self.i_low) / (self.bp_high - self.bp_low)
            if self.bp_high != self.bp_low
            else 0.0
        )


@dataclass(frozen=True)
class IndexScale:
    """Breakpoint segments that define the AQI. They are inlined as literals in the query plan to avoid a join."""

    segments: tuple[BreakpointSegment, ...]

    @classmethod
    def load(cls, breakpoints_df: DataFrame) -> "IndexScale":
        """Load the breakpoint table. Where segments overlap, the lowest ``segment_id`` takes precedence."""
        rows = (
            breakpoints_df.orderBy("segment_id")
            .select(*BreakpointSegment._fields)
            .take(MAX_SEGMENTS + 1)
        )
        if len(rows) > MAX_SEGMENTS:
            raise AirshedError(
                f"The breakpoint table has more than {MAX_SEGMENTS} segments."
            )
        return cls(tuple(BreakpointSegment(*row) for row in rows))

    def with_sub_indices(self, df: DataFrame) -> DataFrame:
        """Add the ``SUB_INDICES`` columns. A sub-index is null if no segment covers the pollutant's concentration."""
        # Like null, NaN matches no segment, but it avoids a null check on every comparison. Those checks push the
        # generated method past the JVM's JIT compilation size limit, making it several times slower.
        concentration_exprs = [
            f"o3 / {OZONE_UGM3_PER_PPM}" if name == "o3" else name
            for name in POLLUTANTS
        ]
        non_null_exprs = (
            f"coalesce({expr}, {NAN_SQL}) AS _{name}"
            for name, expr in zip(POLLUTANTS, concentration_exprs)
        )
        sub_index_exprs = (
            f"{self._lookup(name)} AS {column}"
            for name, column in zip(POLLUTANTS, SUB_INDICES)
        )
        return df.selectExpr("*", *non_null_exprs).selectExpr(
            *df.columns, *sub_index_exprs
        )

    def with_index(self, df: DataFrame) -> DataFrame:
        """Set ``real_aqi`` to the highest sub-index (null if none) and ``n_sub_indices`` to the non-null count."""
        return self.with_sub_indices(df).selectExpr(
            *(name for name in df.columns if name != "real_aqi"),
            f"greatest({', '.join(SUB_INDICES)}) AS real_aqi",
            f"{' + '.join(f'int({name} IS NOT NULL)' for name in SUB_INDICES)} AS n_sub_indices",
        )

    def _lookup(self, pollutant: str) -> str:
        column = f"_{pollutant}"
        when_clauses = [
            f"WHEN {column} >= {double_sql(segment.bp_low)} AND {column} <= {double_sql(segment.bp_high)} "
            f"THEN {double_sql(segment.slope)} * ({column} - {double_sql(segment.bp_low)}) + {double_sql(segment.i_low)}"
            for segment in self.segments
            if segment.pollutant == pollutant
        ]
        return f"CASE {' '.join(when_clauses)} END" if when_clauses else "double(NULL)"
