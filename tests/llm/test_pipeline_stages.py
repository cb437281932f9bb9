"""Test each pipeline stage in isolation, including edge-case rows that upstream stages would normally remove."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

import corpus_pipeline
from corpus_pipeline import COLUMNS
from tests.llm import test_line_dedup, test_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

SAMPLE_DOCS = [
    *((i, f"{generate_prose(i, 400)}\nA footer.") for i in range(12)),
    *[(20, generate_prose(20))] * 3,
    (21, generate_prose(20)),
    (22, generate_prose(22, 20_000)),
    (None, generate_prose(23)),
]
ROWS = [*SAMPLE_DOCS, *enumerate(EDGE_CASE_TEXTS, 100), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory) -> DataFrame:
    """Return ``ROWS`` read from Parquet, with the remaining columns null and extra columns with conflicting names."""
    path = str(tmp_path_factory.mktemp("stage") / "docs")
    df = documents(spark, ROWS).withColumns(
        {"n_chars": lit(None).cast("long"), "_metadata": lit(1)}
    )
    with_conflicting_columns(df).write.parquet(path)
    return spark.read.parquet(path)


def collect_texts(result: DataFrame) -> Counter:
    assert tuple(result.columns) == COLUMNS
    return to_multiset(result, "doc_id", "text")


def test_quality_rules_keep_exactly_the_prose_documents(spark, docs):
    assert collect_texts(corpus_pipeline.quality_rules(spark, docs, "")) == Counter(
        SAMPLE_DOCS
    )


def test_line_dedup_keeps_every_row(spark, docs):
    expected = Counter(
        row[:2] for row in test_line_dedup.brute_force_line_dedup(ROWS).elements()
    )
    assert collect_texts(corpus_pipeline.line_dedup(spark, docs, "")) == expected


def test_near_dedup_keeps_min_id_per_group(spark, docs):
    retained_rows = collect_texts(
        corpus_pipeline.near_dedup(spark, docs, "")
    ).elements()
    expected = Counter(
        row[:2] for row in test_simhash.brute_force_near_dedup(ROWS) if row[0] == row[2]
    )
    assert (
        Counter(
            (doc_id, f"{test_simhash.reference_simhash(text):016x}")
            for doc_id, text in retained_rows
        )
        == expected
    )


def test_mixing_single_null_source_samples_each_non_blank_row_once_or_twice(
    spark, docs
):
    single_epoch = Counter(row for row in ROWS if split_words(row[1]))
    assert (
        single_epoch
        < collect_texts(corpus_pipeline.mix_sources(spark, docs, ""))
        < single_epoch + single_epoch
    )


def test_every_row_is_tokenised(spark, docs, library_tokenizer):
    expected = [
        (doc_id, library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    assert [
        (row.doc_id, row.token_ids)
        for row in corpus_pipeline.tokenise(spark, docs, "").collect()
    ] == expected


def test_tokenise_orders_by_file_name_not_file_size(spark, tmp_path):
    for part, ids in enumerate([range(90, 95), range(60, 0, -1), range(70, 90)]):
        table = pa.table(
            {"doc_id": list(ids), "text": [generate_prose(doc_id) for doc_id in ids]}
        )
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=7)
    tokens = corpus_pipeline.tokenise(spark, spark.read.parquet(str(tmp_path)), "")
    assert [row.doc_id for row in tokens.collect()] == [
        *range(90, 95),
        *range(60, 0, -1),
        *range(70, 90),
    ]


def test_tokenise_orders_six_digit_part_numbers_after_five_digit_ones(spark, tmp_path):
    parts = [9_999, 10_001, 99_999, 100_000]
    for part in parts:
        pq.write_table(
            pa.table({"doc_id": [part], "text": ["a"]}),
            tmp_path / f"part-{part:05d}-job-c000.parquet",
        )
    tokens = corpus_pipeline.tokenise(spark, spark.read.parquet(str(tmp_path)), "")
    assert [row.doc_id for row in tokens.collect()] == parts


def test_tokenise_preserves_row_order_of_derived_dataframe(spark, docs):
    joined = docs.join(docs.select("doc_id").filter("doc_id < 12"), "doc_id").orderBy(
        desc("doc_id")
    )
    assert [
        row.doc_id for row in corpus_pipeline.tokenise(spark, joined, "").collect()
    ] == list(range(11, -1, -1))
