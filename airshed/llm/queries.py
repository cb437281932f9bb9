"""Named queries for the corpus operators. Each takes a session and a table directory and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get

from airshed.llm.bpe import decode_documents, encode_documents
from airshed.llm.examples import assign_fold
from airshed.llm.language import fit_language_model
from airshed.llm.line_dedup import drop_common_lines
from airshed.llm.mixing import assign_schedules_round_robin, plan_mix
from airshed.llm.neighbours import find_nearest_neighbours
from airshed.llm.quality_classifier import fit_quality_model, score_quality
from airshed.llm.quality_rules import LINE_RULES, TEXT_METRICS, apply_quality_rules
from airshed.llm.simhash import find_near_duplicate_groups
from airshed.llm.tables import read_table
from airshed.llm.text import sha256_hex
from airshed.llm.token_counts import token_length_histogram
from airshed.llm.url_filter import fit_url_model, classify_urls, label_with_rules
from airshed.llm.url_rules import ALLOW, BLOCK, build_rule_table
from airshed.llm.vocabulary import Vocabulary, load_vocabulary

# Weights at the start and end of training, with means of 5, 2 and 1. The mix shifts from high- to low-weight sources.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in a 150% corpus mix, sorted by first position."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, CURRICULUM), keep_text=False
    )
    summary = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return summary.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on the rule-labelled pages."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    rules = build_rule_table(spark, URL_RULES)
    classified = classify_urls(
        pages, rules, fit_url_model(label_with_rules(pages, rules))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return find_near_duplicate_groups(
        _read_texts(spark, sf_dir), shingle_words=3, max_distance=2
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` fifth of the documents."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", assign_fold(5) == 0
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning each document's line counts and remaining-text digest."""
    cleaned = drop_common_lines(
        _read_texts(spark, sf_dir), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha256_hex("text").alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality flags and removed-line statistics."""
    rule_count_cols = (f"n_{rule}_lines" for rule in LINE_RULES)
    flagged = apply_quality_rules(_read_texts(spark, sf_dir))
    return flagged.select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "lost_share", *rule_count_cols
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on all but the ``held_out`` third of the labels."""
    docs = _read_texts(spark, sf_dir)
    held_out = assign_fold(3) == 1
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .withColumnRenamed("quality", "label")
    )
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(
        _read_texts(spark, sf_dir), load_vocabulary(tokenizer_path)
    ).drop("token_ids")


def token_histogram(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a histogram of document token lengths, with the totals, quantile and truncated total at each length."""
    return token_length_histogram(
        _read_texts(spark, sf_dir), load_vocabulary(tokenizer_path)
    )


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``token_ids``, with SHA-256 digests of the ids and the decoded text for verification."""
    return decode_documents(
        encode_documents(docs.select("doc_id", "text"), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha256_hex(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256_hex("decoded").alias("decoded_sha256"),
        "token_ids",
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


QUERIES = (
    curriculum_mix,
    url_verdicts,
    nearest_vectors,
    simhash_groups,
    language_predictions,
    line_dedup,
    quality_verdicts,
    quality_scores,
    bpe_round_trip,
    token_histogram,
)
