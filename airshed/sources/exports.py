"""Read time series exported by other systems as JSON Lines (from a document store) or CSV with a header.

All values are read as strings and then cast, so a malformed value becomes null without affecting the rest of its row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    trim,
    when,
)

from airshed.columns import MEASURES
from airshed.sources.landing import nan_as_null
from airshed.sources.schemas import conform_to_schema

FORMATS = ("json", "csv")

_FIELDS = dict.fromkeys(("city", "timestamp", *MEASURES), "string")
_TIMEZONE_SUFFIX_PATTERN = r":[0-9.]+ ?(Z|UTC|[+-][0-9:]+)$"


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    default_city: str | None = None,
) -> DataFrame:
    """Read only the feature store columns from an export, parsing its ``timestamp`` column as ``ts``.

    Missing and malformed values, including timestamps, become null. Rows without a city use ``default_city``.
    """
    if file_format == "json":
        raw_df = spark.read.schema(
            ", ".join(f"`{name}` {data_type}" for name, data_type in _FIELDS.items())
        ).json(path)
    elif file_format == "csv":
        raw_df = conform_to_schema(
            spark.read.csv(path, header=True, escape='"', enforceSchema=False), _FIELDS
        )
    else:
        raise ValueError(
            f"An export's format is one of {FORMATS}, not {file_format!r}."
        )
    measure_cols = (col(name).try_cast("double").alias(name) for name in MEASURES)
    parsed_df = raw_df.select(
        coalesce("city", lit(default_city)).alias("city"),
        _parse_timestamp("timestamp").alias("ts"),
        *measure_cols,
    )
    return nan_as_null(parsed_df).withColumn("us_aqi", col("us_aqi").try_cast("int"))


def _parse_timestamp(column_name: str) -> Column:
    """Parse an ISO 8601 timestamp, plain or wrapped as ``{"$date": ...}``. Assume UTC if it has no time zone."""
    ts_string = trim(coalesce(get_json_object(column_name, "$['$date']"), column_name))
    utc_string = concat(ts_string.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return (
        when(ts_string.rlike(_TIMEZONE_SUFFIX_PATTERN), ts_string)
        .otherwise(utc_string)
        .try_cast("timestamp")
    )
