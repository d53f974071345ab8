"""Streaming file sources and helpers for configuring and starting queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from gradecast.functions.sql import ddl
from gradecast.sources.csv_files import TEXT_OPTIONS, add_streaming_line_positions
from gradecast.sources.tables import TABLE_COLUMNS

EXPORTS_DIR = "exports"

# The state includes every form ID ever seen, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """State location and runtime configuration for a streaming job.

    With a trigger ``interval`` such as '5 minutes' it runs until stopped; otherwise it processes the backlog and exits.
    ``state_partitions`` is fixed on the job's first run and defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    state_dir: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.state_dir.rstrip('/')}/{name}"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query from this job's checkpoint, then restore the session's settings."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings at startup, so a temporary override is enough.
        with _override_session_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.path("checkpoint")
            )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class LandingZone:
    """The directory for incoming files: CSV exports under ``exports``, and Parquet files under each table's name."""

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    def folder(self, source: str) -> str:
        return f"{self.root.rstrip('/')}/{source}"

    def rows(self, table_name: str) -> DataFrame:
        """Read a table's incoming Parquet files as a streaming DataFrame."""
        return (
            self._reader()
            .schema(ddl(TABLE_COLUMNS[table_name]))
            .parquet(self.folder(table_name))
        )

    def lines(self) -> DataFrame:
        """Read incoming CSV exports as a stream of lines with their source positions."""
        exports_dir = self.folder(EXPORTS_DIR)
        return add_streaming_line_positions(
            self._reader().options(**TEXT_OPTIONS).text(exports_dir), exports_dir
        )

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )
