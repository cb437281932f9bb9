"""Rule-based quality filtering: remove low-quality lines, then evaluate each document by how much text remains.

All transformations are narrow, so no shuffle is required.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from airshed.llm.batches import text_bytes, with_batch_columns
from airshed.llm.frames import ROW_COLUMN, expand_struct_once, pack_rows, unpack_rows
from airshed.llm.text import WHITESPACE, split_lines

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Common web page boilerplate in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "uses cookies",
    "accept cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "skip to content",
    "subscribe to our newsletter",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "mentions légales",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
    "política de cookies",
)
_MENU_SEPARATOR = r"[|>»›•·]+"
_SENTENCE_END = r"[.!?…。！？؟।](?!\d)"
_SYMBOL_RUN = r"[!?#*$%&@^~=_+<>|\\]{2,}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Lengths are in code points."""

    # Minimum word count per document, and maximum percentage of words in repeated 5-grams.
    min_words: int = 10
    max_repeat_percent: int = 20
    # navigation: a line with at least this many menu separators and at most this average item length.
    min_separators: int = 2
    max_item_length: int = 30
    # boilerplate: a line of at most this length that contains one of the phrases (case-insensitive).
    max_boilerplate_length: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # punctuation: a line with no sentence terminator, or with more than this fraction in runs such as "!!" or "###".
    max_mark_share: float = 0.1
    # Maximum fraction of its lines' text that a document can lose and still be kept.
    max_lost_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the columns from ``compute_text_metrics`` and ``clean_lines`` to ``docs``, plus two quality flags.

    ``base_failed`` is true if the original text is too short or too repetitive. ``kept`` is true if it passes those
    checks and the line rules remove at most ``max_lost_share`` of it. Null and empty texts have no words, so they
    fail. Each row is evaluated only on its own ``text``, regardless of length.
    """
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    flagged = clean_lines(compute_text_metrics(docs), rules).withColumn(
        "base_failed", too_short | repetitive
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``: ``text`` without the lines that fail a rule, or an empty string if ``text`` is null.

    ``n_<rule>_lines`` counts the removed lines by the first rule they fail. ``lost_share`` is the fraction of all
    lines' code points that was removed, or 0 if there are none. Blank lines are always kept.
    """
    lines = transform(
        split_lines(f"{ROW_COLUMN}.text"),
        lambda line: struct(line.alias("line"), _first_failed_rule(line, rules)),
    )
    flagged = pack_rows(docs).select(
        ROW_COLUMN, expand_struct_once(struct(lines.alias("lines")))
    )

    def filter_lines(failed_rule: str | None) -> Column:
        return F.filter("lines", lambda entry: entry.fault.eqNullSafe(failed_rule))

    def total_length(entries: str | Column) -> Column:
        return aggregate(entries, lit(0), lambda acc, entry: acc + F.length(entry.line))

    return unpack_rows(
        flagged,
        clean_text=array_join(filter_lines(None).line, "\n"),
        lost_share=coalesce(
            1 - try_divide(total_length(filter_lines(None)), total_length("lines")),
            lit(0.0),
        ),
        **{
            f"n_{rule}_lines": size(filter_lines(rule)).cast("long")
            for rule in LINE_RULES
        },
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes them all."""
    length = F.length(line)
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
    is_menu = (n_separators >= rules.min_separators) & (
        length / (n_separators + 1) <= rules.max_item_length
    )
    boilerplate_pattern = "(?iu)" + (
        "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    )
    symbol_run_chars = F.length(
        array_join(regexp_extract_all(line, lit(_SYMBOL_RUN), 0), "")
    )
    return (
        when(btrim(line, lit(WHITESPACE)) == "", None)
        .when(is_menu, "navigation")
        .when(
            (length <= rules.max_boilerplate_length) & line.rlike(boilerplate_pattern),
            "boilerplate",
        )
        .when(
            ~line.rlike(_SENTENCE_END)
            | (symbol_run_chars > rules.max_mark_share * length),
            "punctuation",
        )
        .alias("fault")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add five counts computed over the full ``text``, all 0 for null text.

    The columns are ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``SYMBOLS``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and ``n_repeat_words`` (words covered by a 5-gram
    that occurs more than once, including its first occurrence).
    """

    def compute_batch(texts: pa.Array) -> dict:
        counts = np.array(
            [_text_metrics(text) for text in texts.to_pylist()], np.int64
        ).reshape(-1, len(TEXT_METRICS))
        return dict(zip(TEXT_METRICS, counts.T))

    return with_batch_columns(
        docs,
        text_bytes(),
        compute_batch,
        ", ".join(f"{name} long" for name in TEXT_METRICS),
    )


def _text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, WHITESPACE.encode()).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
