"""Versioned outputs that can be replaced or updated without disrupting concurrent readers.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists. A failed job leaves the
previous version active, and a mistyped path can never overwrite existing data. Each output allows one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.storage import (
    resolve_hadoop_path,
    generate_scratch_path,
    materialize_as_parquet,
)

_COMMIT_MARKER = "_COMMITTED"
_FULL, _CHANGES = "full", "changes"

# Number of version directories at which a table is worth compacting into one.
MAX_VERSIONS = 32

# A generation is a full snapshot plus its deltas. Recently superseded generations are retained for in-flight readers.
RETAINED_GENERATIONS = 4


class VersionedFolder:
    """A sequence of versions, each either a full snapshot that supersedes earlier ones or a delta on top of them.

    To bound disk usage in long-running jobs, an instance deletes the expired generations that it wrote itself.
    It never deletes anything else.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own_generations: list[list[str]] = []

    def current(self) -> list[str]:
        """Return the active version directories, oldest first: the latest snapshot and its subsequent deltas."""
        filesystem, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.path}/v*/{_COMMIT_MARKER}"
        )
        version_names = sorted(
            status.getPath().getParent().getName()
            for status in filesystem.globStatus(marker_glob) or ()
        )
        snapshot_index = max(
            (index for index, name in enumerate(version_names) if name.endswith(_FULL)),
            default=0,
        )
        return [f"{self.path}/{name}" for name in version_names[snapshot_index:]]

    @contextmanager
    def new_version(self, full: bool = True) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an exception."""
        active_dirs = self.current()
        version = (
            int(active_dirs[-1].rpartition("/v")[2].partition("-")[0]) + 1
            if active_dirs
            else 1
        )
        version_dir = f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}-{_FULL if full else _CHANGES}"
        yield version_dir
        filesystem, marker_path = resolve_hadoop_path(
            self.spark, f"{version_dir}/{_COMMIT_MARKER}"
        )
        filesystem.create(marker_path, False).close()
        if full or not self._own_generations:
            self._own_generations.append([])
        self._own_generations[-1].append(version_dir)
        self._retire_own_versions()

    def _retire_own_versions(self) -> None:
        while len(self._own_generations) > RETAINED_GENERATIONS:
            for version_dir in self._own_generations.pop(0):
                filesystem, path = resolve_hadoop_path(self.spark, version_dir)
                filesystem.delete(path, True)


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. If ``schema`` is given, reads before the first write return an empty DataFrame."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        return bool(self.current())

    def read(self) -> DataFrame:
        """Read the active versions. Later writes are not visible in the returned DataFrame."""
        if active_dirs := self.current():
            return self.spark.read.load(
                active_dirs, format="parquet", schema=self.schema
            )
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return a DataFrame backed by the written files."""
        with self.new_version() as version_dir:
            return materialize_as_parquet(df, version_dir, partition_by)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unpartitioned table and return a DataFrame backed by the appended files."""
        with self.new_version(full=False) as version_dir:
            return materialize_as_parquet(df, version_dir)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of output ``name`` under ``output_dir``, or a new shared scratch path if that is not set."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else generate_scratch_path(spark, name)
    )


def publish(
    df: DataFrame, output_dir: str | None, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as the current version of output ``name`` and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    return VersionedTable(spark, resolve_output_path(spark, output_dir, name)).replace(
        df, partition_by
    )
