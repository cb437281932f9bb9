"""Tests for the write semantics and crash recovery of tables and reports."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from airshed.columns import KEY_COLUMNS
from airshed.errors import ConcurrentWriteError
from airshed.jobs.store import SeriesExport, load_city, run_readings_upsert
from airshed.session import create_small_df
from airshed.sources.files import Journal
from airshed.sources.tables import (
    MAX_FOLDERS_PER_PARTITION,
    KeyedTable,
    Table,
    WriteCounts,
)
from tests.builders import make_edge_case_store
from tests.support import ts_at, make_df, records, stop_at_commit

SEED_ROWS = [
    ("A", ts_at(-100), 1.0, 10.0),
    ("A", ts_at(-1), 2.0, 20.0),
    ("A", ts_at(0), None, 30.0),
]


@pytest.fixture
def table(spark, tmp_path):
    seed_df = create_small_df(
        spark, SEED_ROWS, "city string, ts timestamp, x double, y double"
    )
    return KeyedTable(spark, str(tmp_path / "table"), KEY_COLUMNS, seed=seed_df)


def _make_batch(spark, rows, value_schema: str = "x double"):
    return create_small_df(spark, rows, f"city string, ts timestamp, {value_schema}")


def test_upsert_overwrites_only_supplied_columns(spark, table):
    batch_df = _make_batch(
        spark, [("A", ts_at(-1), None), ("A", ts_at(0), None), ("a", ts_at(0), 5.0)]
    )
    assert table.upsert(batch_df).counts() == WriteCounts(
        inserted=1, updated=1, unchanged=1
    )
    expected = [
        SEED_ROWS[0],
        ("A", ts_at(-1), None, 20.0),
        SEED_ROWS[2],
        ("a", ts_at(0), 5.0, None),
    ]
    assert records(table.read()) == expected
    assert table.upsert(batch_df).counts() == WriteCounts(unchanged=3)
    assert records(table.read()) == expected


def test_schema_evolution_does_not_rewrite_other_partitions(spark, table):
    table.upsert(_make_batch(spark, [("A", ts_at(0), 3.0)]))
    old_files = table.between(ts_at(-100), ts_at(-100)).inputFiles()
    table.upsert(_make_batch(spark, [("A", ts_at(0), 7)], "z int"))
    assert records(table.read()) == [
        (*SEED_ROWS[0], None),
        (*SEED_ROWS[1], None),
        ("A", ts_at(0), 3.0, 30.0, 7),
    ]
    assert (
        len(old_files) == 1
        and table.between(ts_at(-100), ts_at(-100)).inputFiles() == old_files
    )


def test_insert_only_batch_does_not_rewrite_existing_files(spark, table):
    table.upsert(_make_batch(spark, [("A", ts_at(0), 3.0)]))
    existing_files = set(table.read().inputFiles())
    assert table.upsert(
        _make_batch(spark, [("A", ts_at(1), 4.0), ("B", ts_at(0), 5.0)])
    ).counts() == WriteCounts(inserted=2)
    assert (
        existing_files < set(table.read().inputFiles())
        and not table.superseded_folders()
    )
    assert records(table.between(ts_at(0))) == [
        ("A", ts_at(0), 3.0, 30.0),
        ("A", ts_at(1), 4.0, None),
        ("B", ts_at(0), 5.0, None),
    ]


def test_overlapping_batches_rewrite_only_previous_batch(spark, table):
    for hour in range(4):
        version, _ = table.written_since(0)
        result = table.upsert(
            _make_batch(spark, [("A", ts_at(hour), 7.0), ("A", ts_at(hour + 1), 8.0)])
        )
    assert result.counts() == WriteCounts(inserted=1, updated=1)
    assert records(table.written_since(version)[1].select("ts", "x")) == [
        (ts_at(3), 7.0),
        (ts_at(4), 8.0),
    ]
    assert table.read().count() == 7


def test_upsert_unsaved_returns_written_rows_and_remove_deletes_keys(spark, table):
    for rows in (
        [("A", ts_at(0), 3.0), ("B", ts_at(0), 4.0)],
        [("B", ts_at(0), None), ("C", ts_at(0), 5.0)],
    ):
        batch_df = _make_batch(spark, rows)
        result = table.upsert_unsaved(batch_df, keys=batch_df.union(batch_df))
        assert records(result.rows) == rows and result.counts() == WriteCounts(
            inserted=1, updated=1
        )
    table.remove(
        _make_batch(spark, [("B", ts_at(0), None), ("unknown", ts_at(0), None)])
    )
    assert records(table.read()) == [
        *SEED_ROWS[:2],
        ("A", ts_at(0), 3.0, 30.0),
        ("C", ts_at(0), 5.0, None),
    ]


def test_load_city_uses_predicate_pushdown_on_sorted_files(lake, capsys):
    run_readings_upsert(lake)
    for file in lake.store.read().inputFiles():
        keys = pq.ParquetFile(urlparse(file).path).read(KEY_COLUMNS)
        assert keys == keys.sort_by([(name, "ascending") for name in KEY_COLUMNS])
    recent_df = load_city(lake, "Alpha", since=ts_at(0))
    assert records(recent_df.select(*KEY_COLUMNS)) == [
        ("Alpha", ts_at(hour)) for hour in range(3)
    ]
    recent_df.explain("formatted")
    assert "EqualTo(city,Alpha)" in capsys.readouterr().out


def test_conditional_upsert_keeps_newer_stored_version(spark, table):
    for version, value in ((5, 1.0), (3, 2.0)):
        table.upsert(
            _make_batch(spark, [("A", ts_at(0), value, version)], "x double, v long"),
            "stored.v > batch.v",
        )
    assert records(table.between(ts_at(0))) == [("A", ts_at(0), 1.0, 30.0, 5)]


def test_crash_before_commit_leaves_table_unchanged_and_retry_succeeds(
    spark, table, monkeypatch
):
    table.upsert(_make_batch(spark, [("A", ts_at(0), 3.0)]))
    rows_before = records(table.read())
    batch_df = _make_batch(spark, [("B", ts_at(0), 4.0)])
    with stop_at_commit(monkeypatch, "table"):
        table.upsert(batch_df, notes={"step": 2})
    reopened = KeyedTable(spark, table.path, KEY_COLUMNS)
    assert records(reopened.read()) == rows_before and "step" not in reopened.notes()
    reopened.upsert(batch_df, notes={"step": 2})
    assert (
        records(table.read()) == [*rows_before, ("B", ts_at(0), 4.0, None)]
        and table.notes()["step"] == 2
    )


def test_task_retries_do_not_affect_rows_or_write_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task stands for a lost executor.")

    def make_flaky_df(start: int, stop: int, value: float):
        df = spark.range(start, stop, 1, 2).selectExpr(
            "'A' AS city", "timestamp_seconds(id) AS ts", f"{value}D AS x"
        )
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_COLUMNS,
        period_hours=1,
        seed=make_flaky_df(0, 9000, 1.0),
    )
    assert table.upsert(make_flaky_df(8000, 20_000, 2.0)).counts() == WriteCounts(
        inserted=11_000, updated=1000
    )
    assert records(table.read().groupBy("x").count()) == [(1.0, 8000), (2.0, 12_000)]


def test_reads_are_snapshot_isolated_and_superseded_folders_are_listed(spark, table):
    table.upsert(_make_batch(spark, [("A", ts_at(0), 3.0)]))
    snapshot_df = table.between(ts_at(0))
    table.upsert(_make_batch(spark, [("A", ts_at(0), 4.0)]))
    assert records(snapshot_df.select("x")) == [(3.0,)]
    (superseded_dir,) = table.superseded_folders()
    assert all(superseded_dir in file for file in snapshot_df.inputFiles())
    assert not any(superseded_dir in file for file in table.read().inputFiles())


def test_empty_batch_writes_nothing(spark, table):
    assert table.upsert(_make_batch(spark, [])).counts() == WriteCounts()
    assert not Path(table.path).exists()


def test_insert_new_skips_existing_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_COLUMNS)
    for rows in (
        [],
        [("A", ts_at(0), 1.0)],
        [("A", ts_at(0), 2.0), ("A", ts_at(1), 3.0)],
    ):
        table.insert_new(_make_batch(spark, rows))
    assert records(table.read()) == [("A", ts_at(0), 1.0), ("A", ts_at(1), 3.0)]


def test_append_compacts_only_partitions_over_folder_limit(spark, tmp_path):
    table = Table(spark, str(tmp_path), expr("int(id > 0)"))
    table.append(spark.range(1))
    unaffected_files = table.read([0]).inputFiles()
    for row_id in range(1, MAX_FOLDERS_PER_PARTITION + 2):
        table.append(spark.range(row_id, row_id + 1))
    assert records(table.read()) == [
        (row_id,) for row_id in range(MAX_FOLDERS_PER_PARTITION + 2)
    ]
    assert (
        len(table.read([1]).inputFiles()) == 1
        and table.read([0]).inputFiles() == unaffected_files
    )


def test_reopened_table_keeps_original_partition_period(spark, table):
    table.upsert(_make_batch(spark, [("A", ts_at(0), 3.0)]))
    reopened = KeyedTable(spark, table.path, KEY_COLUMNS, period_hours=720)
    assert reopened.upsert(
        _make_batch(spark, [("A", ts_at(0), 4.0)])
    ).counts() == WriteCounts(updated=1)


def test_commit_log_finds_latest_version_and_rejects_concurrent_write(spark, tmp_path):
    for version in range(11):
        Journal(spark, str(tmp_path)).add({"é": version}, after=version)
        assert Journal(spark, str(tmp_path)).latest() == (version + 1, {"é": version})
    with pytest.raises(ConcurrentWriteError):
        Journal(spark, str(tmp_path)).add({}, after=10)


def test_export_prunes_buckets_by_city_and_overwrites_previous_export(spark, tmp_path):
    store_df = make_df(spark, "feature_store", make_edge_case_store(None))
    export = SeriesExport(spark, str(tmp_path))
    export.write(store_df)
    for city, row_count in records(store_df.groupBy("city").count()):
        assert records(export.read(city).select("city", "row_no")) == [
            (city, row_no) for row_no in range(row_count)
        ]
        assert len(export.read(city).inputFiles()) < len(export.read().inputFiles())
    export.write(store_df.filter("city = 'Ahead'"), buckets=1_000)
    assert (
        export.read().count()
        == SeriesExport(spark, str(tmp_path)).read("Ahead").count()
        == 3
    )
