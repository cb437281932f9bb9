"""Batch and streaming readers for the Parquet landing tables."""

import os

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.files import escape_glob
from airshed.sources.schemas import SCHEMAS


def landed_path(data_dir: str, name: str) -> str:
    """Return the path of a landing table, which is either a single Parquet file or a directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return nan_as_null(
        spark.read.schema(SCHEMAS[name]).parquet(landed_path(data_dir, name))
    )


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature store from the landing directory."""
    return read_landed(spark, data_dir, "feature_store")


def stream_landed(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream a landing table, reading whole files up to a total of ``batch_bytes`` per micro-batch."""
    # The default maxFileAge would skip a newly landed file whose modification time is over a week old.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source requires a directory or a glob, so use a glob to support single files too.
    return nan_as_null(reader.parquet(escape_glob(landed_path(data_dir, name))))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Feeds use both for missing values, but aggregates skip only null."""
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )
