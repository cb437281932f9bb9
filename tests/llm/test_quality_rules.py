"""Test the quality rules against a reference implementation and hand-labelled cases."""

import random
import re
from collections import Counter

import pytest

from airshed.llm.quality_rules import (
    LINE_RULES,
    TEXT_METRICS,
    apply_quality_rules,
    clean_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

# Synthetic boilerplate, spam and valid lines, each mapped to the rule it violates (or None).
EXPECTED_VIOLATIONS = {
    "Home | News | Contact us.": "navigation",
    "Start » Shop » Shoes": "navigation",
    "© 2020 Someone. ALL RIGHTS RESERVED.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "Version 1.2 download": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today.***": "punctuation",
    "It rained.": None,
    '"Did it rain?" she asked': None,
    "雨が降った。": None,
    "The model holds wherever a > b is true for the inputs, and in the rarer case that b > c it is refitted.": None,
    "The court found that the privacy policy was misleading. " * 4: None,
    " \t": None,
}


def brute_force_quality_rules(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    repeated_ngram = "a b c d e. " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "#*$%&|<>@\n#*$%&|<>@\n \n \n",
        repeated_ngram + generate_prose(0, 40),
        repeated_ngram + generate_prose(0, 39),
    ]
    rows = [
        *enumerate(
            [*texts, generate_prose(1, 100_000) + " " + generate_prose(1, 1_000)]
        ),
        (5, "one"),
        (None, generate_prose(2)),
    ]
    result = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    expected = Counter(
        (doc_id, *brute_force_quality_rules(text)) for doc_id, text in rows
    )
    assert to_multiset(result, "doc_id", *TEXT_METRICS, "base_failed") == expected


def test_repeated_ngrams_are_counted_per_document(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a\n", "b ", "é", " \t"], k=rng.randrange(60)))
        for _ in range(2_000)
    ]
    rows = list(enumerate([*texts, *["a b c d e"] * 5, *["a a a"] * 5]))
    result = apply_quality_rules(documents(spark, rows).coalesce(1))
    expected = Counter(
        (doc_id, *brute_force_quality_rules(text)) for doc_id, text in rows
    )
    assert to_multiset(result, "doc_id", *TEXT_METRICS, "base_failed") == expected


def test_each_line_triggers_expected_rule(spark):
    for row in clean_lines(documents(spark, enumerate(EXPECTED_VIOLATIONS))).collect():
        violation = EXPECTED_VIOLATIONS[row.text]
        assert [row[f"n_{rule}_lines"] for rule in LINE_RULES] == [
            rule == violation for rule in LINE_RULES
        ], row.text
        assert (row.clean_text, row.lost_share) == (
            ("", 1) if violation else (row.text, 0)
        )


def test_rejects_documents_when_cleaning_removes_more_than_half(spark):
    body = generate_prose(3, 20)
    half_invalid = f"{body}\n{'x' * len(body)}"
    texts = [
        body,
        f"a | b | c\n{body}\n\nTerms of use.",
        half_invalid,
        half_invalid + "x",
        None,
    ]
    rows = (
        apply_quality_rules(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, True, True, False, False]
    assert [row.base_failed for row in rows] == [False, False, False, False, True]
    assert [row.clean_text for row in rows] == [body, body + "\n", body, body, ""]
    assert rows[1].lost_share == pytest.approx(22 / (22 + len(body)))


def test_filtering_evaluates_udf_once_without_shuffle(spark):
    filtered = apply_quality_rules(documents(spark, [(1, "a")])).filter("kept")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
