"""Test the named queries and the pipeline on sample tables, synthetic cases and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airshed.llm import queries, queries_sql
from airshed.llm.__main__ import main
from airshed.llm.tables import SCHEMAS
from tests.llm import test_line_dedup, test_neighbours, test_quality_rules, test_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_queries_concurrently(spark, data_dir: str, query_fns) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, data_dir).collect(), query_fns),
            )
        )


@pytest.fixture(scope="module")
def results(spark, small_data) -> dict:
    return run_queries_concurrently(spark, small_data, queries.QUERIES)


@pytest.fixture(scope="module")
def table(small_data):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{small_data}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


def test_exact_queries_match_brute_force(results, table, library_tokenizer):
    texts = table("documents", "doc_id", "text")
    assert Counter(
        results[queries.simhash_groups]
    ) == test_simhash.brute_force_near_dedup(texts)
    assert sorted(results[queries.line_dedup]) == sorted(
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts in test_line_dedup.brute_force_line_dedup(texts)
    )
    assert sorted(row[:7] for row in results[queries.quality_verdicts]) == sorted(
        (doc_id, *test_quality_rules.brute_force_quality_rules(text))
        for doc_id, text in texts
    )
    vectors = table("embeddings", "vec_id", "embedding")
    assert sorted(results[queries.nearest_vectors]) == test_neighbours.brute_force_knn(
        vectors, 20
    )

    encoded = [
        (doc_id, text, library_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    ]
    assert sorted(results[queries.bpe_round_trip]) == sorted(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    )
    assert dict(row[:2] for row in results[queries.token_histogram]) == Counter(
        len(ids) for _, _, ids in encoded
    )


@pytest.mark.parametrize("name", ["line_dedup", "nearest_vectors"])
def test_query_matches_reference_sql(results, small_data, name):
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(f"{small_data}/{view}.parquet").create_view(view)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(
        pa.Table.from_pylist([row.asDict() for row in results[getattr(queries, name)]]),
        expected,
    )


def test_curriculum_mix_meets_budget(results, table):
    sources = dict(table("documents", "doc_id", "source"))
    sizes = Counter()
    for source, text in table("documents", "source", "text"):
        sizes[source] += len(split_words(text))
    plan = results[queries.curriculum_mix]
    targets = {sources[row.doc_id]: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())

    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    words_per_weight = max(targets[source] / weights[source] for source in sizes)
    for source, size in sizes.items():
        source_rows = [row for row in plan if sources[row.doc_id] == source]
        assert targets[source] == pytest.approx(
            min(2 * size, words_per_weight * weights[source])
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_every_page_is_classified_and_model_agrees_with_rules(results, table):
    classified = results[queries.url_verdicts]
    assert sorted(row[:1] for row in classified) == sorted(table("pages", "page_id"))
    agrees_with_rule = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in classified
        if row.rule
    ]
    assert sum(agrees_with_rule) >= 0.8 * len(agrees_with_rule) > 0


def test_model_accuracy_on_held_out_documents(results, table):
    for query, labels, n_folds, held_out_fold in (
        (
            queries.language_predictions,
            dict(table("documents", "doc_id", "lang")),
            5,
            0,
        ),
        (queries.quality_scores, dict(table("labels", "doc_id", "quality")), 3, 1),
    ):
        rows = results[query]
        assert all(
            row.held_out
            == (zlib.crc32(str(row.doc_id).encode()) % n_folds == held_out_fold)
            for row in rows
        )
        prediction_col = "predicted" if "predicted" in rows[0] else "lang_pred"
        is_correct = [
            row[prediction_col] == labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_cli_writes_result_and_lists_queries(
    spark, results, small_data, tmp_path, capsys
):
    main(
        [
            "quality_verdicts",
            "--tables",
            small_data,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert sorted(spark.read.parquet(str(tmp_path / "result")).collect()) == sorted(
        results[queries.quality_verdicts]
    )
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "token_histogram" in capsys.readouterr().out


def test_empty_tables_give_empty_results(spark, small_data, tmp_path):
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert not any(
        run_queries_concurrently(
            spark, str(tmp_path), (corpus_pipeline.run, *queries.QUERIES)
        ).values()
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer):
    clean_texts = {doc_id: generate_prose(doc_id, 40 + doc_id) for doc_id in range(40)}
    rows = [
        (doc_id, f"Home | A | B\n{text}\nA footer.", "en", "abc"[doc_id % 3])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (100, clean_texts[1].upper(), None, None),
        (None, clean_texts[2], "en", "a"),
        (101, "spam. " * 50, "en", "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 200)])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_output(stage: str) -> list[dict]:
        files = sorted((tmp_path / "out" / stage).glob("*.parquet"))
        return [row for file in files for row in pq.read_table(file).to_pylist()]

    filtered, line_deduped, near_deduped, mixed, tokens = (
        read_stage_output(name) for name, _ in corpus_pipeline.STAGES
    )
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*clean_texts, 0, 100, None]
    )
    assert not any("Home" in row["text"] for row in filtered)
    assert len(line_deduped) == len(filtered)
    assert sorted(
        (row["doc_id"], row["text"], row["n_chars"]) for row in near_deduped
    ) == [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]
    assert all(
        tuple(stage_rows[0]) == corpus_pipeline.COLUMNS
        for stage_rows in (filtered, line_deduped, near_deduped, mixed)
    )
    total_words = sum(len(split_words(text)) for text in clean_texts.values())
    assert sum(len(split_words(row["text"])) for row in mixed) == pytest.approx(
        1.5 * total_words, abs=120
    )
    assert [
        (row["doc_id"], library_tokenizer.decode(row["token_ids"])) for row in tokens
    ] == [(row["doc_id"], row["text"]) for row in mixed]
