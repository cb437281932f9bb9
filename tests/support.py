"""Helpers for building small inputs and comparing results."""

import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.settings import DEFAULT_CLOCK
from airshed.sources.files import Journal
from airshed.sources.schemas import SCHEMAS

CLOCK = DEFAULT_CLOCK
NAN = float("nan")


def ts_at(hours: float) -> datetime:
    """A moment some hours after the clock, or before it if negative."""
    return CLOCK + timedelta(hours=hours)


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """A session setting that holds inside the block."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Rows of a landed table. Columns that a row leaves out are null, and ids count up unless given."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    return pa.Table.from_pylist(
        [{schema.names[0]: number, **row} for number, row in enumerate(rows, 1)], schema
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """``arrow_rows`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_landing_file(
    folder: Path, table: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Add one more file to a landed table."""
    target = folder / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    content = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(content, target / f"{len(list(target.iterdir())):05d}.parquet")


def copy_to_landing(folder: Path, data_dir: str, *tables: str) -> None:
    """Land the given tables of a data folder unchanged."""
    for table in tables:
        write_landing_file(folder, table, pq.read_table(f"{data_dir}/{table}.parquet"))


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the landed tables of a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_pandas(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Rows as a pandas frame in a fixed order, with times in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    columns = {}
    for field, column in zip(rows.schema, rows.columns):
        if pa.types.is_timestamp(field.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        elif pa.types.is_nested(field.type):
            column = pa.array(
                [repr(value) for value in column.to_pylist()], pa.string()
            )
        elif pa.types.is_floating(field.type):
            assert not any(
                column.is_nan().fill_null(False).to_pylist()
            ), f"{field.name} holds NaN instead of null"
        columns[field.name] = column
    table = pa.table(columns)
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in exact_first]
    ).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Both hold the same columns and the same rows in any order, numbers agreeing within ``tolerance``."""
    pd.testing.assert_frame_equal(
        to_pandas(actual),
        to_pandas(expected),
        check_dtype=False,
        rtol=1e-10,
        atol=tolerance,
    )


def count_spark_jobs(spark: SparkSession, action) -> int:
    """The number of Spark jobs that calling ``action`` runs."""
    context = spark.sparkContext
    group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(group))


def records(rows: DataFrame, *order: str) -> list[tuple]:
    """The rows as plain tuples, with times in UTC."""
    return [
        tuple(row.values())
        for row in rows.orderBy(*(order or rows.columns)).toArrow().to_pylist()
    ]


def from_pandas(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    """A pandas frame in shuffled order, with NaN as null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(rows.sample(frac=1, random_state=0), preserve_index=False)
    )


class Stopped(Exception):
    """Stands for a job being killed."""


@contextmanager
def stop_at_commit(monkeypatch, table: str, after: int = 0):
    """Inside the block, the table takes ``after`` commits; at the next, the data is written but the job stops."""
    add, commits = Journal.add, count()

    def add_or_stop(journal: Journal, *arguments, **named) -> None:
        if Path(journal.path).name == table and next(commits) >= after:
            raise Stopped
        add(journal, *arguments, **named)

    with monkeypatch.context() as patch, pytest.raises(
        (Stopped, StreamingQueryException)
    ) as caught:
        patch.setattr(Journal, "add", add_or_stop)
        yield
    assert caught.type is Stopped or Stopped.__name__ in str(caught.value)
