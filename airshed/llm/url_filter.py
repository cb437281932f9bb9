"""URL classification with gradient-boosted trees on lexical features, using only DataFrame functions."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airshed.llm.boosting import (
    BoostedTrees,
    BoostingParams,
    bin_features,
    fit_boosted_trees,
)
from airshed.llm.frames import ROW_COLUMN, expand_struct_once, pack_rows, unpack_rows
from airshed.llm.text import ascii_lower, null_to_empty
from airshed.llm.url_rules import ALLOW, BLOCK, extract_host, match_rules, extract_path
from airshed.operators.lookup import Lookup
from airshed.session import materialize
from airshed.settings import SEED
from airshed.sources.files import HadoopDirectory

# Pseudocount used to smooth each suffix's block rate towards the global block rate.
_SMOOTHING = 5
_MODEL_FILE = "url_model.json"


@dataclass(frozen=True)
class SuffixStatistics:
    """Block rate statistics for target encoding each kind of URL suffix.

    Labelled URLs are counted in two folds. Training URLs are encoded with out-of-fold counts only, to prevent target
    leakage.
    """

    counts: dict[str, Lookup]
    blocked_share: float

    @classmethod
    def of(cls, labelled_df: DataFrame, blocked_share: float) -> "SuffixStatistics":
        """Compute the statistics from all rows of a DataFrame with ``url`` and ``blocked`` columns."""
        suffixes = [
            struct(lit(kind).alias("kind"), value.alias("suffix"))
            for kind, value in _suffixes().items()
        ]
        fold_counts = [
            struct(
                count_if(in_fold).alias("n"),
                count_if(in_fold & col("blocked")).alias("n_blocked"),
            )
            for in_fold in (col("half") == 0, col("half") == 1)
        ]
        counts = materialize(
            labelled_df.select(
                "blocked", _url_fold().alias("half"), inline(array(*suffixes))
            )
            .groupBy("kind", "suffix")
            .agg(array(*fold_counts).alias("halves"))
        )

        def build_lookup(kind: str) -> Lookup:
            kind_counts = counts.filter(col("kind") == kind)
            return Lookup.of(
                kind_counts.selectExpr(f"suffix AS {kind}", f"halves AS {kind}_halves"),
                [kind],
            )

        return cls({kind: build_lookup(kind) for kind in _suffixes()}, blocked_share)

    def featurize(self, pages: DataFrame, training: bool = False) -> DataFrame:
        """Return the packed rows of ``pages`` with their binned ``url`` features in ``bins``."""
        df = pack_rows(
            pages,
            url=null_to_empty("url"),
            host=extract_host("url"),
            path=extract_path("url"),
            **_suffixes(),
        )
        features = list(lexical_features().values())
        for kind, counts in self.counts.items():
            df = counts.attach(df, "left", spread_by="url")
            fold_counts = col(f"{kind}_halves")
            folds = (
                [fold_counts[1 - _url_fold()]]
                if training
                else [fold_counts[0], fold_counts[1]]
            )
            n, n_blocked = (
                coalesce(sum(fold[name] for fold in folds), lit(0))
                for name in ("n", "n_blocked")
            )
            features.append(
                (n_blocked + _SMOOTHING * self.blocked_share) / (n + _SMOOTHING)
            )
        return df.select(
            ROW_COLUMN, expand_struct_once(struct(bin_features(features).alias("bins")))
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: boosted trees and the suffix statistics used in their features."""

    statistics: SuffixStatistics
    trees: BoostedTrees

    def score(self, pages: DataFrame) -> DataFrame:
        """Add the ``block_probability`` of each page's ``url``. A null URL is scored as an empty string."""
        return unpack_rows(
            self.statistics.featurize(pages), block_probability=self.trees.probability()
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a directory that does not already contain one.

        The statistics grow with the number of URLs, so they are stored as Parquet tables.
        """
        for kind, counts in self.statistics.counts.items():
            counts.values.write.parquet(os.path.join(model_dir, kind))
        payload = {
            "blocked_share": self.statistics.blocked_share,
            **self.trees.as_json(),
        }
        HadoopDirectory(spark, model_dir).create_json(_MODEL_FILE, payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "UrlModel":
        """Load a saved model."""
        payload = HadoopDirectory(spark, model_dir).read_json(_MODEL_FILE)
        counts = {
            kind: Lookup.of(spark.read.parquet(os.path.join(model_dir, kind)), [kind])
            for kind in _suffixes()
        }
        return cls(
            SuffixStatistics(counts, payload["blocked_share"]),
            BoostedTrees.from_json(payload),
        )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 1_000_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Fit a model on ``url`` and a boolean ``blocked`` label, after dropping duplicates and rows with nulls.

    The suffix statistics use all rows. So do the trees, up to ``max_examples`` rows; above that, they are trained on a
    sample of about that size, selected by URL hash. With no training data, every URL scores 0.5.
    """
    train_df = materialize(labelled_df.select("url", "blocked").dropna().distinct())
    n, n_blocked = train_df.select(count("*"), count_if("blocked")).first()
    statistics = SuffixStatistics.of(train_df, (n_blocked + 1) / (n + 2))
    sample = train_df.filter(
        pmod(xxhash64(lit(SEED), "url"), lit(max(n, 1))) < max_examples
    )
    examples = statistics.featurize(sample, training=True).select(
        "bins", col(f"{ROW_COLUMN}.blocked").alias("label")
    )
    return UrlModel(statistics, fit_boosted_trees(examples, boosting))


def label_with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Label the URLs that match a rule, as training data for a model that generalizes to unmatched URLs."""
    matched_df = match_rules(pages.select("url"), rules).filter(col("rule").isNotNull())
    return matched_df.select("url", (col("rule_verdict") == BLOCK).alias("blocked"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``match_rules`` columns, the model's ``block_probability`` and a ``verdict`` to ``pages``.

    A matching rule takes precedence. Otherwise the verdict is "block" if the probability exceeds ``threshold``, and
    "allow" if not. Every row gets a verdict, even if its URL is null or malformed.
    """
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return model.score(match_rules(pages, rules)).withColumn(
        "verdict", coalesce("rule_verdict", model_verdict)
    )


def lexical_features() -> dict[str, Column]:
    """Return the features derived only from the ``url``, ``host`` and ``path`` columns, which must be non-null."""
    url, query = col("url"), regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: str | Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    char_frequencies = transform(
        array_distinct(regexp_extract_all(url, lit("(?s)."), 0)),
        lambda char: 1 - length(replace(url, char)) / length(url),
    )
    return {
        "length": length(url),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": try_divide(count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": try_divide(count_matches("host", "[0-9]"), length("host")),
        "entropy": aggregate(
            char_frequencies, lit(0.0), lambda acc, p: acc - p * log2(p)
        ),
        "parameters": count_matches(query, "[^&;]+"),
        "query_length": length(query),
    }


def _suffixes() -> dict[str, Column]:
    """Return the ``url`` components to target encode: TLD, domain, file extension and first path directory."""
    host = extract_host("url")
    path = extract_path("url")
    return {
        "top_level": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "extension": ascii_lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        "section": regexp_extract(path, "^/([^/]*)/", 1),
    }


def _url_fold() -> Column:
    return pmod(F.hash("url"), lit(2))
