"""Exact corpus token statistics, computed from a histogram of document token lengths.

The histogram has one row per distinct length, so at most sqrt(2T) + 1 rows for a corpus of T tokens. Once it is
written, totals, quantiles and truncation statistics can be computed without rescanning the corpus.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from airshed.llm.bpe import count_tokens
from airshed.llm.vocabulary import Vocabulary
from airshed.session import materialize

# Suffix sums are computed within blocks of this many consecutive lengths, then across the block totals.
_LENGTHS_PER_BLOCK = 256


def token_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text and apply ``histogram_from_counts``. Null or empty text has length 0."""
    return histogram_from_counts(count_tokens(docs.select("text"), vocabulary))


def histogram_from_counts(token_counts: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``, treating null as 0.

    Each input row is one document; empty input yields an empty histogram. The other output columns are:

    - ``n_docs``: documents of exactly this length.
    - ``docs_at_least``, ``tokens_at_least``: documents of this length or longer, and their total tokens.
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    - ``share_at_most``: fraction of documents unaffected by that truncation.
    - ``total_docs``, ``total_tokens``: corpus totals.
    """
    length = coalesce("n_tokens", lit(0)).cast("long").alias("n_tokens")
    counts = materialize(token_counts.groupBy(length).agg(count("*").alias("n_docs")))
    bins = counts.selectExpr(
        "*",
        "n_tokens * n_docs AS tokens",
        f"n_tokens div {_LENGTHS_PER_BLOCK} AS block",
    )

    running_window = Window.orderBy(desc("block"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = bins.groupBy("block").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    block_offsets = block_totals.select(
        "block",
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_above")
            for name in ("docs", "tokens")
        ),
        *(
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ),
    )
    block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    sums = bins.join(block_offsets, "block").select(
        "n_tokens",
        "n_docs",
        (col("docs_above") + F.sum("n_docs").over(block_window)).alias("docs_at_least"),
        (col("tokens_above") + F.sum("tokens").over(block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    cdf = _docs_at_most() / col("total_docs")
    return sums.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(col("n_tokens")),
            "share_at_most": cdf,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability in [0, 1], return the smallest ``n_tokens`` that covers that ``share`` of the documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares must lie between 0 and 1.")
    # Use decimals because 0.07 * 100 is slightly greater than 7 in floating point.
    exact_probs = array(
        *(lit(Decimal(str(p))) for p in sorted(set(probabilities)))
    ).cast("array<decimal(13,12)>")

    def is_in_bin(probability: Column) -> Column:
        rank = greatest(ceil(probability * col("total_docs")), lit(1))
        return (rank > _docs_at_most() - col("n_docs")) & (rank <= _docs_at_most())

    quantiles = histogram.select(
        explode(F.filter(exact_probs, is_in_bin)).alias("share"), "n_tokens"
    )
    return quantiles.withColumn("share", col("share").cast("double"))


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the corpus-wide ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("Context limits cannot be negative.")
    limit = col("context_limit")

    # Suffix sums decrease with length, so the largest one above the limit covers every truncated document.
    def max_above_limit(name: str) -> Column:
        return F.max(when(col("n_tokens") > limit, col(name)).otherwise(0)).alias(name)

    return (
        histogram.select(
            "*", explode(lit(list(limits)).cast("array<long>")).alias("context_limit")
        )
        .groupBy("context_limit", "total_tokens")
        .agg(max_above_limit("docs_at_least"), max_above_limit("tokens_at_least"))
        .select(
            "context_limit",
            col("docs_at_least").alias("docs_cut"),
            _tokens_after_truncation(limit).alias("tokens_kept"),
            (col("total_tokens") - _tokens_after_truncation(limit)).alias(
                "tokens_lost"
            ),
        )
    )


def _docs_at_most() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the corpus token count after truncating the documents in this row's suffix sums to ``limit``."""
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")
