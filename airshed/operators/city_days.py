"""Filtering for the rows that affect a given set of (city, day) pairs."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.utc import epoch_day_sql
from airshed.operators.lookup import Lookup

# The low 32 bits of a mask cover the block's own days; the high 32 cover the following days that its rows can affect.
_BLOCK_DAYS = 32


@dataclass(frozen=True)
class CityDays:
    """A set of UTC days per city. A row affects its own day and every day that starts within ``reach`` after it.

    Days are stored as one 64-bit mask per city and block of days, to keep them small enough to broadcast.
    """

    blocks: Lookup
    reach: timedelta

    @classmethod
    def of(cls, days: DataFrame, reach: timedelta = timedelta()) -> "CityDays":
        """Build the set from a DataFrame of ``city`` and epoch ``day``. Duplicates are allowed."""
        days_ahead = math.ceil(reach / timedelta(days=1))
        if days_ahead >= _BLOCK_DAYS:
            raise ValueError(f"Rows can reach at most {_BLOCK_DAYS - 1} days ahead.")
        blocks = days.selectExpr(
            "*",
            f"explode(sequence({_block(f'day - {days_ahead}')}, {_block('day')})) AS _block",
        )
        day_mask = expr(f"bit_or(shiftleft(1L, {_day_bit_sql('day')})) AS _days")
        return cls(
            Lookup.of(
                blocks.groupBy("city", "_block").agg(day_mask), ["city", "_block"]
            ),
            reach,
        )

    def bearing(self, df: DataFrame) -> DataFrame:
        """Return the rows that affect any day in the set, once each, with the two helper columns ``copies`` needs."""
        first_day = epoch_day_sql()
        last_day = epoch_day_sql(self.reach)
        mask = f"shiftleft(-1L, {_day_bit_sql(first_day)}) & ~shiftleft(-2L, {_day_bit_sql(last_day)})"
        return self.blocks.attach(
            df.withColumn("_block", expr(_block(first_day)))
        ).filter(f"(_days & {mask}) != 0")

    def copies(self, df: DataFrame) -> DataFrame:
        """Explode the output of ``bearing`` into one row per affected day in the set, stored in ``_day``."""
        day_expr = (
            f"explode(sequence({epoch_day_sql()}, {epoch_day_sql(self.reach)})) AS _day"
        )
        return (
            df.selectExpr("*", day_expr)
            .filter(f"getbit(_days, {_day_bit_sql('_day')}) = 1")
            .drop("_block", "_days")
        )


def _block(day: str) -> str:
    return f"floor(({day}) / {_BLOCK_DAYS})"


def _day_bit_sql(day: str) -> str:
    return f"int(({day}) - {_BLOCK_DAYS} * _block)"
