"""Find superseded warehouse folders for a retention policy to clean up. The library never deletes them itself."""

import os
from collections.abc import Iterator

from pyspark.sql import SparkSession

from airshed.errors import AirshedError
from airshed.jobs.latest import LATEST_ROWS
from airshed.sources.files import HadoopDirectory, Journal
from airshed.sources.lake import Lake
from airshed.sources.reports import Report
from airshed.sources.tables import Table

# Tables and reports are stored in the warehouse root or one of its immediate subfolders.
_MAX_SCAN_DEPTH = 2


def list_superseded(lake: Lake, keep_versions: int = 2) -> list[str]:
    """List table and report folders that are no longer referenced by any retained version.

    Retain more than one version if a job that started before the latest write may still be reading.
    """
    if keep_versions < 1:
        raise AirshedError("The current version of a table is always kept.")
    roots = (
        lake.warehouse,
        lake.registry_path,
        lake.store_path,
        os.path.join(lake.store_path, LATEST_ROWS),
    )
    datasets = (
        dataset
        for root in roots
        for dataset in _find_tables_and_reports(lake.spark, root, _MAX_SCAN_DEPTH)
    )
    superseded_folders = {
        folder
        for dataset in datasets
        for folder in dataset.superseded_folders(keep_versions)
    }
    return sorted(
        folder
        for folder in superseded_folders
        if HadoopDirectory(lake.spark, folder).exists()
    )


def _find_tables_and_reports(
    spark: SparkSession, path: str, max_depth: int
) -> Iterator[Table | Report]:
    _, latest_commit = Journal(spark, path).latest()
    if "partitions" in latest_commit:
        yield Table(spark, path)
    elif "edition" in latest_commit:
        yield Report(spark, path)
    elif max_depth and HadoopDirectory(spark, path).exists():
        for name in HadoopDirectory(spark, path).names():
            yield from _find_tables_and_reports(
                spark, os.path.join(path, name), max_depth - 1
            )
