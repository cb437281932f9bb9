"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes before it writes, so a failure in between loses data. Instead, every write goes
to a new directory and becomes visible through one commit log entry that lists the active directories. Files are
never deleted; ``superseded_folders`` lists the directories that a retention policy may remove.
"""

import os
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
)

from airshed.errors import AirshedError
from airshed.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    timestamp_literal,
    to_micros,
)
from airshed.operators.merge import CHANGE_COLUMN, change_counts, merge
from airshed.session import materialize, run_concurrently, create_small_df
from airshed.sources.files import HadoopDirectory, Journal

PARTITION = "part"
MAX_FOLDERS_PER_PARTITION = 24
# Up to this many partitions, each task can write one file per partition without causing a small files problem.
_FEW_PARTITIONS = 2
# The higher limit applies when the batch has at least ``_MIN_FILE_ROWS`` rows per partition per core.
_SEVERAL_PARTITIONS, _MIN_FILE_ROWS = 64, 2_000


class _FileSet(NamedTuple):
    """The output of one write: its directory name under the table path, its partitions and its column types."""

    name: str
    partitions: list[str]
    columns: dict[str, str]


class Table:
    """A versioned Parquet table with integer partition IDs.

    ``partition`` computes each row's partition ID; the default is a single partition. Until the first write, reads
    return ``seed``, and that write copies the seed rows into the table directory. Columns prefixed with an
    underscore are written to the files but excluded from the table schema.
    """

    # Sort columns for each file, so that Parquet statistics allow effective data skipping.
    order: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.seed = seed
        self.partition = lit(0) if partition is None else partition
        self._journal = Journal(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a seed or at least one commit."""
        return self.seed is not None or self._journal.latest()[0] > 0

    def notes(self) -> dict:
        """Return the metadata that jobs committed with their writes, such as progress markers."""
        return self._journal.latest()[1].get("notes", {})

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        return self._rows(self._journal.latest()[1], partitions)

    def written_since(self, version: int) -> tuple[int, DataFrame]:
        """Return the current version and the rows in directories added after ``version``. Version 0 is the seed."""
        current_version, state = self._journal.latest()
        if not version:
            return current_version, self._rows(state, None)
        old_partitions = self._journal.entry(version)["partitions"]
        _, added_state = _split_state(
            state,
            {
                (write_id, part_id)
                for part_id, write_ids in old_partitions.items()
                for write_id in write_ids
            },
        )
        return current_version, self._rows(added_state, None)

    def replace(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, sorted by ``order`` within each file."""
        version, state = self._journal.latest()
        self._commit(
            [self._write(df, order)], version, {"notes": state.get("notes", {})}, notes
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, adding any new columns to the schema, and return the rows written.

        Partitions that have accumulated too many directories are then compacted.
        """
        version, state = self._journal.latest()
        if not state and self.seed is not None:
            df = self.seed.unionByName(df, allowMissingColumns=True)
        file_set = self._write(df)
        self._commit([file_set], version, state)
        self._compact()
        return self._read_back([file_set], file_set.columns)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the directories referenced only by versions older than the last ``keep_versions``."""
        return self._journal.superseded(self._folders, keep_versions)

    def _compact(self) -> None:
        version, state = self._journal.latest()
        fragmented = [
            int(part_id)
            for part_id, write_ids in state["partitions"].items()
            if len(write_ids) > MAX_FOLDERS_PER_PARTITION
        ]
        if fragmented:
            self._commit(
                [self._write(self._rows(state, fragmented))],
                version,
                _drop_partitions(state, fragmented),
            )

    def _folders(
        self, state: dict, partitions: Collection[int] | None = None
    ) -> list[str]:
        return [
            os.path.join(self.path, write_id, f"{PARTITION}={part_id}")
            for part_id, write_ids in state.get("partitions", {}).items()
            if partitions is None or int(part_id) in partitions
            for write_id in write_ids
        ]

    def _rows(self, state: dict, partitions: Collection[int] | None) -> DataFrame:
        if state:
            return self._scan(self._folders(state, partitions), state["columns"])
        if self.seed is None:
            raise AirshedError(f"No table has been written to {self.path}.")
        return (
            self.seed
            if partitions is None
            else self.seed.filter(self._within(partitions))
        )

    def _read_back(
        self, file_sets: Sequence[_FileSet], columns: Mapping[str, str]
    ) -> DataFrame:
        subdirs = (
            (file_set.name, f"{PARTITION}={part_id}")
            for file_set in file_sets
            for part_id in file_set.partitions
        )
        return self._scan(
            [os.path.join(self.path, *subdir) for subdir in subdirs], columns
        )

    def _scan(self, paths: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _within(self, partitions: Collection[int]) -> Column:
        if isinstance(partitions, range):
            return self.partition.between(partitions.start, partitions.stop - 1)
        return self.partition.isin(list(partitions))

    def _write(
        self, df: DataFrame, order: Sequence[str] = (), rebalance: bool = True
    ) -> _FileSet:
        """Write ``df`` to a new directory, which is invisible to readers until it is committed."""
        write_id = uuid.uuid4().hex
        output_dir = os.path.join(self.path, write_id)
        output_df = df.withColumn(PARTITION, self.partition)
        if rebalance:
            # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
            output_df = output_df.hint("rebalance", PARTITION)
        output_df.sortWithinPartitions(
            PARTITION, *(order or self.order)
        ).write.partitionBy(PARTITION).parquet(output_dir)
        entries = (
            entry.partition("=")
            for entry in HadoopDirectory(self.spark, output_dir).names()
        )
        partitions = [part_id for column, _, part_id in entries if column == PARTITION]
        return _FileSet(
            write_id,
            partitions,
            {
                column: dtype
                for column, dtype in df.dtypes
                if not column.startswith("_")
            },
        )

    def _commit(
        self,
        file_sets: Sequence[_FileSet],
        version: int,
        base_state: dict,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Commit ``file_sets`` on top of ``base_state``, failing if ``version`` is no longer the latest."""
        columns, partitions = dict(base_state.get("columns", {})), dict(
            base_state.get("partitions", {})
        )
        for file_set in file_sets:
            columns |= file_set.columns
            partitions |= {
                part_id: [*partitions.get(part_id, []), file_set.name]
                for part_id in file_set.partitions
            }
        notes = {
            **base_state.get("notes", {}),
            **self._standing_notes(),
            **(notes or {}),
        }
        self._journal.add(
            {"columns": columns, "partitions": partitions, "notes": notes},
            after=version,
        )

    def _standing_notes(self) -> dict:
        return {}


def _drop_partitions(state: dict, partitions: Collection[int]) -> dict:
    remaining = {
        part_id: write_ids
        for part_id, write_ids in state.get("partitions", {}).items()
        if int(part_id) not in partitions
    }
    return state | {"partitions": remaining}


def _split_state(state: dict, dirs: Collection[tuple[str, str]]) -> tuple[dict, dict]:
    """Split ``state`` into one with only ``dirs``, given as (write ID, partition ID) pairs, and one without them."""

    def filter_state(include: bool) -> dict:
        entries = state["partitions"].items()
        filtered = {
            part_id: [
                write_id
                for write_id in write_ids
                if ((write_id, part_id) in dirs) == include
            ]
            for part_id, write_ids in entries
        }
        return state | {
            "partitions": {
                part_id: write_ids
                for part_id, write_ids in filtered.items()
                if write_ids
            }
        }

    return filter_state(True), filter_state(False)


class Extent(NamedTuple):
    """Statistics for a batch in one time partition: min and max timestamp in epoch microseconds, and row count."""

    period: int
    first: int
    last: int
    size: int

    def whole_days(self) -> "Extent":
        """Expand the extent to the start of its first UTC day and the end of its last."""
        first, last = (
            micros - micros % MICROS_PER_DAY for micros in (self.first, self.last)
        )
        return self._replace(first=first, last=last + MICROS_PER_DAY - 1)


class WriteCounts(NamedTuple):
    """The number of inserted, updated and unchanged rows in a batch."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0


@dataclass
class BatchWrite:
    """A batch write to ``table``: its materialized rows, its output files and whether it makes up the whole table."""

    table: "KeyedTable"
    rows: DataFrame
    written: Sequence[_FileSet] = ()
    is_whole_table: bool = False

    @cached_property
    def extents(self) -> list[Extent]:
        """The batch's time range and row count in each partition."""
        return self.table.extents(self.rows)

    @property
    def size(self) -> int:
        """The number of rows in the batch."""
        return sum(extent.size for extent in self.extents)

    def counts(self) -> WriteCounts:
        """Count changes from the committed files, so that retried tasks are never counted twice."""
        if not self.written:
            return WriteCounts()
        changes_df = self.table._read_back(self.written, {CHANGE_COLUMN: "string"})
        return WriteCounts(
            *changes_df.agg(*change_counts()).select(*WriteCounts._fields).first()
        )


class KeyedTable(Table):
    """A table with one row per ``key``, partitioned on the ``time`` column into periods of ``period_hours``.

    A key's timestamp never changes, so a write scans only the partitions affected by its batch. Within those, it
    rewrites the directories containing matched keys and writes new keys to a separate one. Files are sorted by key.
    ``period_hours`` applies only to new tables; an existing table keeps the value it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        time: str = "ts",
        period_hours: int = 24,
        seed: DataFrame | None = None,
    ):
        super().__init__(spark, path, seed=seed)
        self.key = list(key)
        self.order = key
        self.time = time
        self.period_hours = self.notes().get("period_hours", period_hours)
        self.partition = expr(
            f"floor(unix_seconds({time}) / {3600 * self.period_hours})"
        )

    def between(self, start: datetime, end: datetime = datetime.max) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive. Other partitions are pruned before file listing."""
        df = self.read(self._periods(epoch_micros(start), epoch_micros(end)))
        return df.filter(
            col(self.time).between(timestamp_literal(start), timestamp_literal(end))
        )

    def extents(self, df: DataFrame) -> list[Extent]:
        """Compute the time range and row count of ``df`` in each table partition that it covers."""
        micros = unix_micros(self.time)
        stats_df = df.groupBy(self.partition).agg(
            F.min(micros), F.max(micros), count("*")
        )
        return [Extent(*row) for row in stats_df.collect()]

    def near(
        self, extents: Sequence[Extent], margin: timedelta = timedelta()
    ) -> DataFrame:
        """Read the rows within ``margin`` of ``extents``. Other rows from the same partitions may be included."""
        return self._near(self._journal.latest()[1], extents, margin)

    def upsert(
        self,
        batch_df: DataFrame,
        keep_stored_if: str = "false",
        notes: Mapping[str, object] | None = None,
        source: DataFrame | None = None,
    ) -> BatchWrite:
        """Upsert a batch with one row per key (see ``merge``), recording ``notes`` in the same commit.

        An empty batch is a no-op for an existing table. ``source`` is a cheap-to-read DataFrame with roughly the batch's
        row count and timestamps. For a new table, it determines whether the batch is large enough to skip a shuffle.
        """
        if not self.exists():
            return self._create(
                batch_df,
                notes,
                source is None or self._makes_small_files(self.extents(source)),
            )
        write = BatchWrite(self, materialize(batch_df))
        if write.extents:
            write.written = self._merge(write.rows, write, keep_stored_if, notes)
        return write

    def upsert_unsaved(self, batch_df: DataFrame, keys: DataFrame) -> BatchWrite:
        """Upsert without checkpointing the batch, which is computed once and then read back from the table.

        ``keys`` is a cheap-to-read DataFrame of the batch's keys and may contain duplicates.
        """
        if not self.exists():
            return self._create(batch_df)
        key_batch = BatchWrite(self, keys)
        file_sets = self._merge(batch_df, key_batch) if key_batch.extents else []
        written_df = self._read_back(
            file_sets, dict(batch_df.dtypes) | {CHANGE_COLUMN: "string"}
        )
        return BatchWrite(
            self,
            written_df.filter(f"{CHANGE_COLUMN} != 'untouched'").drop(CHANGE_COLUMN),
            file_sets,
        )

    def remove(self, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` from a committed table, recording the new version in the ``removed_at`` note."""
        version, state = self._journal.latest()
        matched_state, unmatched_state = _split_state(
            state, self._folders_holding(state, BatchWrite(self, keys))
        )
        if matched_state["partitions"]:
            remaining_df = self._rows(matched_state, None).join(
                keys, self.key, "left_anti"
            )
            self._commit(
                [self._write(remaining_df)],
                version,
                unmatched_state,
                {"removed_at": version + 1},
            )

    def insert_new(self, batch_df: DataFrame) -> BatchWrite:
        """Insert only the rows whose keys are not already in the table."""
        if not self.exists():
            return self._create(batch_df)
        write = BatchWrite(self, materialize(batch_df))
        if write.extents:
            self.append(
                write.rows.join(self.near(write.extents), self.key, "left_anti")
            )
        return write

    def _merge(
        self,
        batch_df: DataFrame,
        keys: BatchWrite,
        keep_stored_if: str = "false",
        notes: Mapping[str, object] | None = None,
    ) -> list[_FileSet]:
        """Merge and commit a batch, and return the file sets that contain its keys."""
        version, state = self._journal.latest()
        affected_partitions = {extent.period for extent in keys.extents}
        seed_copy_tasks = []
        if state:
            matched_state, state = _split_state(
                state, self._folders_holding(state, keys)
            )
            stored_df = self._rows(matched_state, None)
            inserts_df = batch_df.withColumn(CHANGE_COLUMN, lit("inserted"))
            output_dfs = [
                (
                    merge(stored_df, batch_df, self.key, keep_stored_if)
                    if matched_state["partitions"]
                    else inserts_df
                )
            ]
            if matched_state["partitions"] and batch_df is keys.rows:
                # Write new keys separately; otherwise each overlapping batch would rewrite all earlier batches.
                output_dfs = [
                    output_dfs[0].filter(f"{CHANGE_COLUMN} != 'inserted'"),
                    inserts_df.join(stored_df, self.key, "left_anti"),
                ]
        else:
            output_dfs = [
                merge(
                    self._rows(state, affected_partitions),
                    batch_df,
                    self.key,
                    keep_stored_if,
                )
            ]
            seed_copy_tasks = [
                partial(
                    self._write, self.seed.filter(~self._within(affected_partitions))
                )
            ]
        write_tasks = [
            partial(self._write, df, rebalance=self._makes_small_files(keys.extents))
            for df in output_dfs
        ]
        file_sets = run_concurrently(self.spark, *write_tasks, *seed_copy_tasks)
        self._commit(file_sets, version, state, notes)
        self._compact()
        return file_sets[: len(output_dfs)]

    def _makes_small_files(self, extents: Sequence[Extent]) -> bool:
        """Return whether a batch would produce small files if each task wrote one file per partition."""
        min_rows = (
            _MIN_FILE_ROWS * len(extents) * self.spark.sparkContext.defaultParallelism
        )
        is_large = sum(extent.size for extent in extents) >= min_rows
        return len(extents) > (_SEVERAL_PARTITIONS if is_large else _FEW_PARTITIONS)

    def _folders_holding(self, state: dict, keys: BatchWrite) -> set[tuple[str, str]]:
        """Return (write ID, partition ID) for each directory containing any of ``keys``. Only key columns are read."""
        stored_df = self._near(state, keys.extents).select(
            *self.key, input_file_name().alias("_file")
        )
        matched_df = stored_df.join(
            keys.rows.select(*self.key).distinct(), self.key, "left_semi"
        )
        id_cols = (
            regexp_extract("_file", f"([^/]+)/{PARTITION}=([^/]+)/[^/]+$", group)
            for group in (1, 2)
        )
        return set(
            map(
                tuple,
                matched_df.select("_file")
                .distinct()
                .select(*id_cols)
                .distinct()
                .collect(),
            )
        )

    def _near(
        self, state: dict, extents: Sequence[Extent], margin: timedelta = timedelta()
    ) -> DataFrame:
        intervals = [
            (extent.first - to_micros(margin), extent.last + to_micros(margin))
            for extent in extents
        ]
        df = self._rows(
            state, set().union(*(self._periods(*interval) for interval in intervals))
        )
        bounds = (
            timestamp_micros(lit(agg_fn(chain(*intervals), default=0)))
            for agg_fn in (min, max)
        )
        return df.filter(col(self.time).between(*bounds))

    def _create(
        self,
        batch_df: DataFrame,
        notes: Mapping[str, object] | None = None,
        rebalance: bool = True,
    ) -> BatchWrite:
        """Create the table from its first batch, which needs neither a checkpoint nor a merge."""
        file_set = self._write(
            batch_df.withColumn(CHANGE_COLUMN, lit("inserted")), rebalance=rebalance
        )
        self._commit([file_set], 0, {}, notes)
        return BatchWrite(self, self.read(), [file_set], is_whole_table=True)

    def _periods(self, first: int, last: int) -> range:
        period_micros = self.period_hours * MICROS_PER_HOUR
        return range(first // period_micros, last // period_micros + 1)

    def _standing_notes(self) -> dict:
        return {"period_hours": self.period_hours}
