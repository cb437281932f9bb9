"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.landing import landed_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema from the file or directory ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(landed_path(data_dir, name))
