"""Test BPE encoding, decoding and token counts against the tokenizers library and plain Python calculations."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from airshed.errors import AirshedError
from airshed.llm.bpe import decode_documents, encode_documents, encode_texts
from airshed.llm.fragments import split_fragments
from airshed.llm.merging import BpeMerger
from airshed.llm.token_counts import (
    histogram_from_counts,
    token_length_histogram,
    length_quantiles,
    truncation_stats,
)
from airshed.llm.vocabulary import load_vocabulary
from airshed.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Fragments that trigger edge cases in the pre-tokenisation pattern when concatenated.
TEXT_FRAGMENTS = (
    "'",
    "s",
    "t",
    "re",
    "ve",
    "m",
    "l",
    "ll",
    "d",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "the",
    "é",
    "語",
    "1",
    "½",
    "!",
    "§",
    "🙂",
    "\u0301",
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
    "\x00",
    "=" * 30,
    "a" * 30,
)


@pytest.fixture(scope="module")
def assert_as_library(vocabulary, library_tokenizer):
    merger = BpeMerger(vocabulary)

    def assert_encoding_matches(texts: list[str]) -> None:
        expected = [
            library_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            encode_texts([text.encode() for text in texts], merger).to_pylist()
            == expected
        )

    return assert_encoding_matches


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=8,
    )
)
def test_encoding_matches_library_for_arbitrary_batches(assert_as_library, texts):
    assert_as_library(texts)


def test_encoding_matches_library_at_fragment_boundaries(assert_as_library):
    rng = random.Random(0)
    assert_as_library(
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9)))
            for _ in range(20_000)
        ]
    )


def test_unicode_character_classes_match_library(assert_as_library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x34000, 17),
    ]
    assert_as_library(
        [
            f"{chr(code_point)}'s 1{chr(code_point)}\n\n{chr(code_point)}"
            for code_point in code_points
        ]
    )


def test_encoding_matches_library_for_long_character_runs(assert_as_library):
    rng = random.Random(1)
    assert_as_library(
        [
            "".join(rng.choices("ACGT", k=50_000)),
            "a" * 20_001,
            " " * 5_000 + "x",
            "0" * 49,
            "-" * 48,
        ]
    )


def test_splits_words_between_unmergeable_bytes(vocabulary):
    fragments, offsets = split_fragments([b"hello world", "qé語".encode()], vocabulary)
    assert fragments.to_pylist()[:2] == [b"hello", b" world"]
    assert offsets[2] - offsets[1] >= 3


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(AirshedError, match="plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_documents_round_trip(spark, vocabulary, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        generate_prose(0, 400_000),
        *(generate_prose(1, 200, lang) for lang in SYLLABLES),
    ]
    rows = [*enumerate(texts), (5, "one"), (None, "no id")]
    decoded_df = decode_documents(
        encode_documents(with_conflicting_columns(documents(spark, rows)), vocabulary),
        vocabulary,
    )
    actual_rows = (
        decoded_df.select("doc_id", "text", "token_ids", "n_tokens", "decoded")
        .toArrow()
        .to_pylist()
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual_rows) == Counter(rows)
    for row in actual_rows:
        assert (
            row["token_ids"]
            == library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            row["text"] or "",
        )


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert (
        decode_documents(encode_documents(docs, vocabulary), vocabulary).first().decoded
        == "a\ufffdb"
    )


def test_decodes_arbitrary_and_invalid_token_ids(spark, vocabulary, library_tokenizer):
    rng = random.Random(2)
    id_sequences = [rng.choices(range(400), k=12) for _ in range(50)] + [
        [],
        [50256],
        [64, 99_999, 65],
    ]
    cases = [
        (ids, library_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_sequences
    ]
    encoded_df = create_small_df(
        spark,
        [*cases, (None, None), ([64, None, -1], "a")],
        "token_ids array<int>, expected string",
    )
    assert all(
        row.decoded == row.expected
        for row in decode_documents(encoded_df, vocabulary).collect()
    )


def test_histogram_counts_encoded_lengths(spark, vocabulary, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *(generate_prose(seed, 10 * seed) for seed in range(20)),
    ]
    histogram_df = token_length_histogram(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts])),
        vocabulary,
    )
    expected = Counter(len(library_tokenizer.encode(text or "").ids) for text in texts)
    assert dict(histogram_df.select("n_tokens", "n_docs").collect()) == expected


def test_suffix_sum_statistics_match_brute_force(spark):
    rng = random.Random(3)
    lengths = sorted(
        [0, 0, 255, 256, 70_000]
        + [7] * 30
        + [rng.randrange(1, 3_000) for _ in range(65)]
    )
    histogram_df = histogram_from_counts(
        create_small_df(spark, [(n or None,) for n in lengths], "n_tokens long")
    )

    for row in histogram_df.collect():
        suffix_lengths = [n for n in lengths if n >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(suffix_lengths),
            sum(suffix_lengths),
        )
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row.share_at_most == sum(n <= row.n_tokens for n in lengths) / 100
        assert (row.total_docs, row.total_tokens) == (100, sum(lengths))

    quantiles_df = length_quantiles(
        histogram_df, [percent / 100 for percent in range(101)]
    )
    assert sorted(quantiles_df.collect()) == [
        (percent / 100, lengths[max(percent - 1, 0)]) for percent in range(101)
    ]

    retained_tokens = {
        limit: sum(min(n, limit) for n in lengths)
        for limit in (0, 7, 8, 1_024, 70_000, 10**10)
    }
    assert sorted(truncation_stats(histogram_df, list(retained_tokens)).collect()) == [
        (limit, sum(n > limit for n in lengths), total, sum(lengths) - total)
        for limit, total in retained_tokens.items()
    ]
