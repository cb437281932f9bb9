"""Pipeline that cleans, deduplicates, mixes and tokenises raw documents for training.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the last
return the ``documents`` schema, with ``n_chars`` kept in sync with the text. Extra input columns are dropped.
Texts are never truncated, all columns are nullable, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from airshed.llm.line_dedup import drop_common_lines
from airshed.llm.mixing import assign_schedules_round_robin, mix_documents
from airshed.llm.quality_rules import apply_quality_rules
from airshed.llm.queries import CURRICULUM, encode_with_digests
from airshed.llm.simhash import drop_near_duplicates
from airshed.llm.stages import restore_write_order, run_stages
from airshed.llm.vocabulary import load_vocabulary
from airshed.session import build_session, new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents and lines that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _with_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping every document.

    Null text becomes an empty string. Duplicate rows count as one document and are all kept.
    """
    return _with_text(
        drop_common_lines(docs.select(*COLUMNS), min_documents=10, min_length=1), "text"
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null ids sort last, and at most one copy of a duplicate row is kept. Null texts and texts with no words form one group.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source mix, in curriculum order. A document may be skipped or sampled twice.

    Texts with no words are never sampled. Null is treated as a regular source, and duplicate rows are sampled separately.
    """
    return mix_documents(
        docs.select(*COLUMNS), assign_schedules_round_robin(docs, CURRICULUM)
    ).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text, in write order.

    Null or empty text produces no tokens. Duplicate rows each produce their own output row.
    """
    return encode_with_digests(
        restore_write_order(docs.select("doc_id", "text")), load_vocabulary()
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("bpe_tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under its name in ``output_dir`` (by default a new path in the session's shared
    directory) and read back by the next stage. Losing an executor therefore recomputes at most part of one stage, and
    rerunning with the same ``output_dir`` resumes from the first incomplete stage.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir or new_scratch_path(spark))


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "--tables", required=True, help="folder of the corpus tables; it is only read"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results, new or of a stopped run",
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


def _with_text(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumns(
        {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    ).select(*COLUMNS)


if __name__ == "__main__":
    main()
