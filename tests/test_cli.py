"""Tests for the CLI and the reports its jobs publish."""

import inspect
from pathlib import Path

import pytest

from airshed.cli import JOBS, main
from airshed.features.matrices import training_matrix
from airshed.jobs.monitoring import run_monitoring
from airshed.plans import serving_sql
from airshed.plans.catalogue import QUERIES
from airshed.sources.lake import Lake
from tests.support import assert_same_rows, ts_at, run_sql, to_pandas


def _run_cli(lake: Lake, *args: str) -> None:
    main([*args, "--landing", lake.landing, "--warehouse", lake.warehouse])


def test_every_job_accepts_its_cli_options():
    for job, options in JOBS.values():
        inspect.signature(job).bind("lake", **dict.fromkeys(options))


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_command_writes_result_as_of_given_clock(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "today_average",
            "--landing",
            odd_data,
            "--clock",
            "2025-03-13T23:30-02:00",
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(odd_data, serving_sql.TODAY_AVERAGE)
    )


def test_stream_command_processes_all_available_input(lake):
    _run_cli(lake, "stream", "readings_upsert")
    assert not lake.store.read().where("city = 'Newcomer'").isEmpty()


def test_known_error_exits_with_clear_message(spark, make_landing):
    with pytest.raises(SystemExit, match="feature store is empty"):
        _run_cli(Lake(spark, make_landing(feature_store=[])), "forecast")
