"""Key-based operations: latest-record selection, upserts and stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradecast.functions.columns import column
from gradecast.sources.storage import checkpoint
from gradecast.sources.versions import MAX_VERSIONS, VersionedTable


def get_latest_per_key(df: DataFrame, key: str, sequence: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``sequence`` columns.

    Spark also applies the row-number limit before the shuffle, so each task sends only one row per key regardless of
    how many versions the key has.
    """
    window = Window.partitionBy(column(key)).orderBy(
        *(column(name).desc() for name in sequence)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where(F.col("_age") == 1)
        .drop("_age")
    )


def merge_by_key(existing_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, preferring updates over existing rows. Either input may contain duplicate rows."""
    combined_df = existing_df.withColumn("_is_update", F.lit(False)).unionByName(
        updates_df.withColumn("_is_update", F.lit(True))
    )
    return get_latest_per_key(combined_df, key, ["_is_update"]).drop("_is_update")


class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, as ordered by ``sequence``.

    Upserts append only the incoming rows, are idempotent and can be applied in any order. Reads deduplicate by key.
    Once ``max_versions`` version directories accumulate, they are compacted into one.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: str,
        sequence: Sequence[str],
        max_versions: int = MAX_VERSIONS,
    ):
        self._table = table
        self._key = key
        self._sequence = sequence
        self._max_versions = max_versions

    def read(self) -> DataFrame:
        return get_latest_per_key(self._table.read(), self._key, self._sequence)

    def upsert(self, df: DataFrame) -> None:
        self._table.append(get_latest_per_key(df, self._key, self._sequence))
        if len(self._table.current()) >= self._max_versions:
            self._table.replace(self.read())


class MirroredTable:
    """A stored replica of a table with one row per key, kept in sync by writing only the changes."""

    def __init__(self, table: VersionedTable, key: str):
        self._table = table
        self._key = key
        self._revisions = KeyedTable(table, key, ["_revision"])

    def read(self) -> DataFrame:
        return (
            self._revisions.read()
            .where(~F.col("_is_gone"))
            .drop("_revision", "_is_gone")
        )

    def mirror(self, source_df: DataFrame) -> DataFrame:
        """Upsert new and changed rows, write tombstones for deleted keys, and return the replica."""
        if not self._table.exists():
            initial_df = self._table.replace(
                source_df.withColumns({"_revision": F.lit(0), "_is_gone": F.lit(False)})
            )
            return initial_df.drop("_revision", "_is_gone")
        values = F.struct(
            *(column(name) for name in source_df.columns if name != self._key)
        )
        old_df = self.read().select(column(self._key), values.alias("_old"))
        new_df = source_df.withColumn("_new", values)
        diff_df = new_df.join(old_df, self._key, "full").where(
            ~F.col("_new").eqNullSafe(F.col("_old"))
        )
        revision = (
            self._table.read().agg(F.zeroifnull(F.max("_revision")) + 1).first()[0]
        )
        metadata_cols = {"_revision": F.lit(revision), "_is_gone": F.isnull("_new")}
        changes_df = checkpoint(diff_df.withColumns(metadata_cols).drop("_new", "_old"))
        if not changes_df.isEmpty():
            self._revisions.upsert(changes_df)
        return self.read()


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late the duplicates arrive.

    Streaming deduplication has no map-side phase, so every duplicate of a hot key would be shuffled to one task. To
    limit this skew, duplicates are dropped within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
