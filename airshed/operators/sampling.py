"""Deterministic sampling that depends only on the row key and seed, not on file order, partitioning or retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, when, xxhash64

from airshed.operators.hot_cities import HotCities
from airshed.operators.salting import SALT
from airshed.settings import SEED


def lot(namespace: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash of city and timestamp. Hashes in different namespaces are independent."""
    return xxhash64(lit(seed), lit(namespace), "city", "ts")


def random_split(seed: int = SEED) -> Column:
    """Label about 20% of rows 'test' and the rest 'train'."""
    return when(pmod(lot("split", seed), lit(5)) == 0, "test").otherwise("train")


def sample(df: DataFrame, size: int, namespace: str, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(lot(namespace, seed), "city", "ts").limit(size)


def sample_per_city(
    df: DataFrame, size: int, hot: HotCities, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows per city uniformly without replacement, numbered from 1 in ``draw``.

    Hot cities are first sampled per salt bucket, which always retains the rows with the city's lowest hashes.
    """

    def keep_lowest_hashes(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(lot("sample", seed), "ts")
        )
        return candidates_df.withColumn("draw", rank).filter(f"draw <= {size}")

    if hot:
        df = keep_lowest_hashes(hot.salted(df), "city", SALT).drop(SALT)
    return keep_lowest_hashes(df, "city")
