"""Test URL rules against hand-labelled cases, and the boosted trees on held-out URLs. All URLs are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import col, expr

from airshed.llm.boosting import BoostingParams, bin_features, fit_boosted_trees
from airshed.llm.queries import URL_RULES
from airshed.llm.url_filter import (
    UrlModel,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from airshed.llm.url_rules import (
    extract_host,
    match_rules,
    extract_path,
    build_rule_table,
)
from airshed.session import create_small_df
from tests.llm.corpus import to_multiset, with_conflicting_columns

EXPECTED_MATCHES = {
    "https://Blog.EXAMPLE.org/es/1?x=/#y": (
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "x://É.com/de/://a.org/\n": ("É.com", "/de/://a.org/\n", "com/de/", "block"),
    "http://"
    + "a." * 20_000
    + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", "allow"),
    "http://a.com/fr": ("a.com", "/fr", None, None),
    "file:///es/": ("", "/es/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled article URLs and three kinds of spam: random hosts, long query strings and the .win TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = "".join(rng.choices(["news", "daily", "city", "wiki", "park"], k=2))
        tld = rng.choice(["com", "org", "net"])
        query = rng.choice(["", "?page=2"])
        kind = rng.randrange(6)
        if kind == 0:
            host = f"{rng.getrandbits(48):x}"
        elif kind == 1:
            query = "?" + "&".join(f"{name}={rng.randrange(99)}" for name in "abcde")
        elif kind == 2:
            tld = "win"
        rows.append(
            (f"https://{host}.{tld}/story/{rng.randrange(10_000)}{query}", kind < 3)
        )
    return rows


def test_rules_match_subdomains_and_prefer_longest_match(spark, either_layout):
    urls = [*EXPECTED_MATCHES, *["http://example.org/en/12"] * 150]
    pages = with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )
    matched = match_rules(
        pages,
        build_rule_table(
            spark, [*URL_RULES, ("allow", "COM", "/de/"), ("block", None, "/")]
        ),
    )
    assert to_multiset(
        matched, "url", "host", "path", "rule", "rule_verdict"
    ) == Counter((url, *EXPECTED_MATCHES[url]) for url in urls)


def test_lexical_features(spark):
    urls = create_small_df(
        spark, [("s://a-1.b/c/d2/?x=1&y#z&",), ("aabc",), ("",)], "url string"
    )
    parsed_urls = urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    full, plain, empty = (
        row.asDict() for row in parsed_urls.withColumns(lexical_features()).collect()
    )
    expected = {
        "length": 24,
        "host_length": 5,
        "path_length": 6,
        "host_depth": 2,
        "path_depth": 2,
        "host_hyphens": 1,
    }
    expected |= {
        "digit_ratio": 3 / 24,
        "host_digit_ratio": 1 / 5,
        "parameters": 2,
        "query_length": 5,
    }
    assert {name: full[name] for name in expected} == expected
    assert (plain["entropy"], empty["entropy"], empty["digit_ratio"]) == (1.5, 0, None)


def test_stump_takes_newton_step_regardless_of_partitioning(spark):
    training_df = spark.range(8).select(
        bin_features([col("id") % 2, col("id")]).alias("bins"), expr("id >= 4 AS label")
    )
    stump_params = BoostingParams(trees=1, depth=1, learning_rate=1, penalty=1)
    model = fit_boosted_trees(training_df, stump_params)
    # Each leaf has a gradient sum of +/-2 and a Hessian sum of 1.
    assert model.base == 0 and model.trees[0].splits[1][0] == 1
    assert model.trees[0].values == {1: 0, 2: -1, 3: 1}
    assert fit_boosted_trees(training_df.repartition(3), stump_params) == model


def test_model_classifies_held_out_urls_when_no_rule_matches(spark):
    schema = "url string, blocked boolean"
    training_df = create_small_df(
        spark, [*make_labelled_urls(0, 1_500), (None, True), ("x", None)], schema
    )
    model = fit_url_model(
        training_df, max_examples=1_000, boosting=BoostingParams(trees=5)
    )

    held_out = [
        *make_labelled_urls(1, 300),
        ("https://9f3a77c1.win/trusted/1", False),
        *((url, None) for url in EXPECTED_MATCHES),
    ]
    rules = build_rule_table(spark, [("allow", "win", "/trusted/")])
    classified = classify_urls(
        with_conflicting_columns(create_small_df(spark, held_out, schema)), rules, model
    ).collect()
    assert len(classified) == len(held_out)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in classified
    )
    assert (
        sum(row.blocked == (row.verdict == "block") for row in classified) >= 0.97 * 301
    )
    (overridden,) = (row for row in classified if row.rule)
    assert overridden.verdict == "allow" and overridden.block_probability > 0.5


def test_save_and_load_preserves_scores(spark, tmp_path):
    urls = create_small_df(
        spark,
        [*make_labelled_urls(2, 200), (None, None)],
        "url string, blocked boolean",
    )
    model = fit_url_model(urls, boosting=BoostingParams(trees=2))
    model.save(spark, str(tmp_path))
    loaded = UrlModel.load(spark, str(tmp_path))
    assert loaded.trees == model.trees and len(model.trees.trees) == 2
    assert to_multiset(loaded.score(urls), "url", "block_probability") == to_multiset(
        model.score(urls), "url", "block_probability"
    )
