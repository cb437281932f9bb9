"""Utilities for small metadata files on any file system that Spark is configured for."""

import json
import os
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from airshed.errors import ConcurrentWriteError


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with Spark's configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` in it, exists."""
        return self._system.exists(self._at(name))

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._at())
        ]

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise ConcurrentWriteError(
                f"{os.path.join(self.path, name)} was created by another writer."
            )

    def _at(self, name: str = ""):
        return self._hadoop_path(os.path.join(self.path, name))


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches exactly ``path``."""
    directory, name = os.path.split(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
    return os.path.join(directory, f"{{{name}}}")


class Journal:
    """A log of sequentially versioned JSON commits, where the latest commit defines the current state.

    Jobs write their output to new paths and then add one commit that references them. If a job fails at any point,
    readers see either the previous state or the new one. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = HadoopDirectory(spark, os.path.join(path, "_journal"))
        self._length = 0

    def latest(self) -> tuple[int, dict]:
        """Return the version and content of the latest commit, or ``(0, {})`` if the log is empty."""
        # Versions are contiguous, so exponential search finds the latest without listing a long history.
        while self._has(self._length + 1):
            step = 1
            while self._has(self._length + 2 * step):
                step *= 2
            self._length += step
        return self._length, self.entry(self._length) if self._length else {}

    def entry(self, version: int) -> dict:
        """Read the commit for ``version``."""
        return self._folder.read_json(self._name(version))

    def superseded(
        self, get_dirs: Callable[[dict], Iterable[str]], keep_versions: int
    ) -> list[str]:
        """List the directories referenced only by commits older than the last ``keep_versions``."""
        all_versions = range(1, self.latest()[0] + 1)

        def get_referenced_dirs(versions: range) -> set[str]:
            return {
                directory
                for version in versions
                for directory in get_dirs(self.entry(version))
            }

        return sorted(
            get_referenced_dirs(all_versions[:-keep_versions])
            - get_referenced_dirs(all_versions[-keep_versions:])
        )

    def add(self, content: dict, after: int) -> None:
        """Commit version ``after + 1``, failing if a concurrent writer has already committed it."""
        self._folder.create_json(self._name(after + 1), content)

    def _has(self, version: int) -> bool:
        return self._folder.exists(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
