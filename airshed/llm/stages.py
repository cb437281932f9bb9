"""Resumable execution of a sequence of pipeline stages."""

import hashlib
import logging
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StructType

from airshed.errors import AirshedError
from airshed.llm.frames import pack_rows, unpack_rows
from airshed.llm.tables import read_table
from airshed.sources.files import HadoopDirectory, Journal

log = logging.getLogger(__name__)

# A stage takes the session, the previous stage's output, and the input table directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named ``stages`` on the ``documents`` table in ``data_dir`` and return the last stage's output.

    Each stage's output is written as Parquet under its name in ``output_dir``, recorded in a commit log there, and read
    back for the next stage. Rerunning with the same directory skips committed stages. Partial output from an unfinished
    stage is neither read nor deleted; the retry writes to a directory with a unique suffix.

    Raises ``AirshedError`` if ``output_dir`` holds a run with different stage names or input files. Input files are
    compared by path only.
    """
    docs = read_table(spark, data_dir, "documents")
    corpus_hash = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()
    commit_log = Journal(spark, output_dir)
    n_committed, _ = commit_log.latest()
    for stage_number, (name, stage) in enumerate(stages, 1):
        if stage_number > n_committed:
            output_metadata = _write(stage(spark, docs, data_dir), output_dir, name)
            commit_log.add(
                {"stage": name, "corpus": corpus_hash, **output_metadata},
                after=stage_number - 1,
            )
        entry = commit_log.entry(stage_number)
        if (entry["stage"], entry["corpus"]) != (name, corpus_hash):
            raise AirshedError(
                f"{output_dir} holds a run of other stages or on other files. Name a new folder."
            )
        path = os.path.join(output_dir, entry["folder"])
        log.info("The result of %s is in %s", name, path)
        docs = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(path)
    return docs


def restore_write_order(df: DataFrame) -> DataFrame:
    """Sort rows read from a single write back into write order. Return ``df`` unchanged if it is not a file scan.

    Spark reads files in size order. Sorting by file name is not enough, as part numbers are only padded to five digits.
    """
    if not _is_file_scan(df):
        return df
    file_name = input_file_name()
    sort_keys = {
        "part": regexp_extract(file_name, "/part-([0-9]+)[^/]*$", 1).try_cast("long"),
        "name_length": length(file_name),
        "file": file_name,
        "split": input_file_block_start(),
        "serial": monotonically_increasing_id(),
    }
    return unpack_rows(pack_rows(df, **sort_keys).orderBy(*sort_keys))


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan followed only by projections and filters."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _write(df: DataFrame, output_dir: str, name: str) -> dict:
    """Write ``df`` to a new directory and return the directory name and schema needed to read it back."""
    already_exists = HadoopDirectory(df.sparkSession, output_dir).exists(name)
    folder = f"{name}-{uuid.uuid4().hex}" if already_exists else name
    df.write.parquet(os.path.join(output_dir, folder))
    return {"folder": folder, "schema": df.schema.jsonValue()}
