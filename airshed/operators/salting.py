"""Key salting to distribute the rows of hot keys across multiple tasks.

Inputs must have a ``PIECES`` column: the number of salt buckets for a hot key, or null for any other key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

SALT, PIECES = "_salt", "_pieces"

# Session config key for the row count above which a city, or any other key, is considered hot.
HOT_ROWS_SETTING = "spark.airshed.hotCityRows"
MIN_HOT_ROWS = 25_000


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group never needs splitting."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


def salted(df: DataFrame, spread_by: str) -> DataFrame:
    """Add ``SALT``: a 1-based bucket number hashed from ``spread_by`` for hot keys, and 0 for all others."""
    return df.withColumn(
        SALT, expr(f"coalesce(pmod(hash({spread_by}), {PIECES}) + 1, 0)")
    ).drop(PIECES)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, replicating each hot key's lookup rows across its salt buckets."""
    replicated_df = lookup_df.withColumn(
        SALT, expr(f"explode(sequence(0, coalesce({PIECES}, 0)))")
    ).drop(PIECES)
    return salted(df, spread_by).join(replicated_df, [*keys, SALT], how).drop(SALT)
