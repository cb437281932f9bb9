"""Fold assignment and stratified sampling of labelled training examples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from airshed.errors import AirshedError
from airshed.session import materialize
from airshed.settings import SEED

MAX_LABELS = 1_000


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of the ``doc_id`` string modulo ``n_folds``, reproducible in any tool. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_per_label(
    labels: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` distinct (``doc_id``, ``label``) rows per label, numbered from 1 in ``draw``.

    Rows with a null id or label are dropped. The sample depends only on the ids and the seed. More than ``MAX_LABELS``
    labels raise ``AirshedError``, so the result is bounded in size and is returned with a broadcast hint.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    counts = (
        valid_labels.groupBy("label")
        .agg(approx_count_distinct("doc_id"))
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise AirshedError(f"A classifier can learn at most {MAX_LABELS} labels.")

    # Downsample to about twice the sample size first, so that a frequent label does not skew the window partitions.
    fractions = create_map(
        *(
            lit(item)
            for label, count in counts
            for item in (label, (2 * sample_size + 50) / count)
        )
    )
    uniform_hash = xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5
    downsampled = (
        valid_labels.filter(uniform_hash < fractions[col("label")])
        if counts
        else valid_labels
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    )
    return broadcast(
        materialize(
            downsampled.distinct()
            .withColumn("draw", rank)
            .filter(col("draw") <= sample_size)
        )
    )
