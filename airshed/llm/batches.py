"""Helpers for passing columns to NumPy code in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airshed.llm.frames import with_struct_fields
from airshed.llm.text import null_to_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit. Rows are never split."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return null_to_empty("text").cast("binary")


def with_batch_columns(
    df: DataFrame, source: Column, batch_fn: Callable[[pa.Array], dict], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``batch_fn`` maps each batch of ``source`` to a dict keyed by column name."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(batch_fn, batches):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return with_struct_fields(df, compute_columns(source))
