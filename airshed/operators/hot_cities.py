"""Skew detection and salted joins for cities that are too large for one task.

Per-city processing is cheapest when all of a city's rows are in one task. A single counting pass over a few columns
determines where that is safe. The other cities are *hot*, and every operator that groups by city splits them into
buckets ("pieces").
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from airshed.operators.lookup import Lookup
from airshed.operators.salting import (
    HOT_ROWS_SETTING,
    MIN_HOT_ROWS,
    PIECES,
    SALT,
    get_min_hot_rows,
    salted,
    salted_join,
)
from airshed.session import materialize, create_small_df

# Unless set in the session config, the hot threshold is the row count per core, clamped between MIN_HOT_ROWS and this.
MAX_HOT_ROWS = 400_000
MIN_PIECE_ROWS = 100
# Up to this many hot cities and buckets, their lookup tables can be broadcast without a size check.
FEW_CITIES, FEW_PIECES = 200, 10_000


def span_aggregates() -> list[Column]:
    """Return aggregates for a span of one series: ``first`` and ``last`` in epoch microseconds, ``size`` in rows."""
    return [
        expr("unix_micros(min(ts)) AS first"),
        expr("unix_micros(max(ts)) AS last"),
        expr("count(*) AS size"),
    ]


@dataclass(frozen=True)
class HotCities:
    """Any number of hot cities with their ``span_aggregates``, and the target number of rows per bucket.

    The bucket size is bounded regardless of input size. ``names`` is only set when there are few cities and buckets.
    """

    spans: Lookup | None = None
    piece_rows: int = MIN_HOT_ROWS
    names: tuple[str, ...] = ()

    @classmethod
    def find(cls, df: DataFrame) -> "HotCities":
        """Detect hot cities by counting rows per city. The result is also valid for any subset of ``df``."""
        spark = df.sparkSession
        candidates_df = (
            df.groupBy("city")
            .agg(*span_aggregates())
            .filter(f"size > {get_min_hot_rows(spark)}")
        )
        largest_spans = candidates_df.orderBy(desc("size")).take(FEW_CITIES + 1)
        if not largest_spans:
            return cls()
        threshold = int(
            spark.conf.get(HOT_ROWS_SETTING, None) or _hot_row_threshold(df)
        )
        hot_spans = [span for span in largest_spans if span.size > threshold]
        if not hot_spans:
            return cls()
        bucket_size = max(threshold // 4, MIN_PIECE_ROWS)
        if (
            len(hot_spans) > FEW_CITIES
            or sum(span.size for span in hot_spans) > FEW_PIECES * bucket_size
        ):
            return cls(
                Lookup.of(candidates_df.filter(f"size > {threshold}")), bucket_size
            )
        spans = Lookup(
            create_small_df(spark, hot_spans, candidates_df.schema),
            ["city"],
            is_small=True,
        )
        return cls(spans, bucket_size, tuple(span.city for span in hot_spans))

    def __bool__(self) -> bool:
        return self.spans is not None

    def lookup(self, values: DataFrame, key: Sequence[str]) -> Lookup:
        """Build a ``Lookup`` from a DataFrame with a few rows per hot city or bucket."""
        return (
            Lookup(materialize(values), list(key), is_small=True)
            if self.names
            else Lookup.of(values, key)
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to hot cities. When there are only a few, the filter is pushed down to the scan."""
        return (
            df.filter(col("city").isin(*self.names))
            if self.names
            else self._per_city().attach(df)
        )

    def marked(self, df: DataFrame, spread_by: str = "ts") -> DataFrame:
        """Add ``PIECES``: the bucket count for hot cities, and null for all others."""
        bucket_counts = self._per_city(
            f"int(ceil(size / {self.piece_rows})) AS _city_pieces"
        )
        return bucket_counts.attach(df, "left", spread_by).withColumnRenamed(
            "_city_pieces", PIECES
        )

    def salted(self, df: DataFrame) -> DataFrame:
        """Add ``SALT``: a 1-based bucket number hashed from ``ts`` for hot cities, and 0 for all others."""
        return salted(self.marked(df), "ts") if self else df.withColumn(SALT, lit(0))

    def join(
        self, df: DataFrame, per_city_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` to ``per_city_df`` on ``city``, salting the hot cities."""
        if not self:
            return df.join(per_city_df, "city", how)
        return salted_join(
            self.marked(df), self.marked(per_city_df, "city"), ["city"], "ts", how
        )

    def _per_city(self, *columns: str) -> Lookup:
        return replace(
            self.spans, values=self.spans.values.selectExpr("city", *columns)
        )


def _hot_row_threshold(df: DataFrame) -> int:
    return min(
        max(
            df.count() // df.sparkSession.sparkContext.defaultParallelism, MIN_HOT_ROWS
        ),
        MAX_HOT_ROWS,
    )
