"""Test resuming a multi-stage pipeline after a failure."""

import pytest
from pyspark.sql.functions import raise_error, upper

from airshed.errors import AirshedError
from airshed.llm.stages import run_stages
from tests.llm.corpus import to_multiset, documents


def without_first(spark, docs, data_dir):
    return docs.filter("doc_id > 0")


def in_capitals(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    documents(spark, enumerate(["a", "b", None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_failed_run_resumes_at_first_incomplete_stage(spark, data_dir, tmp_path):
    output = tmp_path / "out"
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [("filter", without_first), ("change", failing)],
            data_dir,
            str(output),
        )
    # Simulate partial output left by an interrupted write in the failed stage.
    documents(spark, [(9, "half done")]).write.mode("append").parquet(
        str(output / "change")
    )
    partial_files = set((output / "change").iterdir())

    for final_stage in (in_capitals, failing):
        result = run_stages(
            spark, [("filter", failing), ("change", final_stage)], data_dir, str(output)
        )
        assert to_multiset(result, "doc_id", "text") == {(1, "B"): 1, (2, None): 1}
    assert set((output / "change").iterdir()) == partial_files


def test_rejects_output_dir_when_stages_or_input_files_change(
    spark, data_dir, tmp_path
):
    output = str(tmp_path / "out")
    run_stages(spark, [("filter", without_first)], data_dir, output)
    with pytest.raises(AirshedError, match="other stages"):
        run_stages(spark, [("change", in_capitals)], data_dir, output)

    documents(spark, [(3, "c")]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(AirshedError, match="other files"):
        run_stages(spark, [("filter", without_first)], data_dir, output)
