"""Skew-safe lookup joins that add per-group values, such as a city's quartiles, to every row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from airshed.operators.salting import PIECES, get_min_hot_rows, salted_join
from airshed.session import materialize

# Session config key for the maximum size of a broadcast lookup, measured in bytes of JSON.
BROADCAST_BYTES_SETTING = "spark.airshed.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# A few salt buckets per shuffle partition are enough to distribute a key evenly.
_PIECES_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, with one or a few rows per ``key``.

    Spark cannot know an aggregate's size in advance, so it would shuffle every row for the join. A lookup that is small
    enough is broadcast instead. Larger ones are joined with the hot keys salted.
    """

    values: DataFrame
    key: list[str]
    is_small: bool
    # Min and max city in ``values``. Inner joins push this range down to the scan for file skipping.
    cities: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = ("city",)) -> "Lookup":
        """Materialize ``df`` and measure whether it is small enough to broadcast."""
        df = materialize(df)
        bounds = ["min(city)", "max(city)"] if "city" in keys else []
        size_bytes, *city_range = df.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)", *bounds
        ).first()
        max_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return cls(df, list(keys), size_bytes <= max_bytes, tuple(city_range))

    def attach(
        self, df: DataFrame, how: str = "inner", spread_by: str = "ts"
    ) -> DataFrame:
        """Inner or left join ``df`` to the lookup. ``spread_by`` is hashed for salting and should vary within a key."""
        if self.cities and how == "inner":
            df = df.filter(col("city").between(*self.cities))
        if self.is_small:
            return df.join(broadcast(self.values), self.key, how)

        bucket_size = get_min_hot_rows(df.sparkSession)
        max_buckets = _PIECES_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys = (
            df.groupBy(*self.key)
            .count()
            .filter(f"count > {bucket_size}")
            .orderBy(desc("count"), *self.key)
        )
        # Any key past the limit has less than 1 / max_buckets of the rows, too few to overload a partition.
        bucket_counts = materialize(hot_keys.limit(max_buckets)).selectExpr(
            *self.key,
            f"int(least(ceil(count / {bucket_size}), {max_buckets})) AS {PIECES}",
        )
        sides = (
            side.join(broadcast(bucket_counts), self.key, "left")
            for side in (df, self.values)
        )
        return salted_join(*sides, self.key, spread_by, how)
