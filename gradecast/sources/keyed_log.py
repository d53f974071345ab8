"""An append-only table that supports key lookups without a full scan."""

from __future__ import annotations

from functools import reduce
from itertools import count, takewhile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions import sql
from gradecast.functions.columns import column
from gradecast.sources.versions import VersionedTable

# Number of versions in a tier that triggers compaction into a single version in the next tier.
VERSIONS_PER_TIER = 8

_ROWS_PER_PAGE = 1000
_MAX_RANGES = 256
# Row limit for collecting lookup keys to the driver. Larger lookups read most pages anyway, so they use a plain join.
_MAX_LISTED_ROWS = 5_000_000


class KeyedLog:
    """An append-only log stored as Parquet files sorted by a non-null integer key.

    Lookups push key ranges down to Parquet, which skips all other pages. Tiered compaction of small versions keeps the
    version count logarithmic and rewrites each row only once per tier. An interrupted compaction can leave duplicate
    rows, so readers must deduplicate.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._key = key
        self._new_tiers = (
            VersionedTable(spark, f"{path}/tier-{n}" if n else path, schema)
            for n in count()
        )
        self._tiers: list[VersionedTable] = []

    def read(self) -> DataFrame:
        upper_tiers = takewhile(VersionedTable.exists, map(self._tier, count(1)))
        return reduce(
            DataFrame.union, (tier.read() for tier in upper_tiers), self._tier(0).read()
        )

    def with_keys_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the log rows whose key appears in ``lookup_df``."""
        keys_df = lookup_df.select(column(self._key)).distinct()
        if lookup_df.count() > _MAX_LISTED_ROWS:
            return self.read().join(keys_df, self._key, "left_semi")
        arrow_keys = keys_df.toArrow()
        candidates_df = self.read().filter(
            _build_range_predicate(
                self._key, _compute_key_ranges(np.sort(arrow_keys[0].to_numpy()))
            )
        )
        return candidates_df.join(
            F.broadcast(
                lookup_df.sparkSession.createDataFrame(arrow_keys, keys_df.schema)
            ),
            self._key,
            "left_semi",
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Compact any full tiers, append ``df``, and return a DataFrame backed by the appended files."""
        for number in takewhile(
            lambda n: len(self._tier(n).current()) >= VERSIONS_PER_TIER, count()
        ):
            tier_df = self._tier(number).read()
            salt = F.xxhash64(*map(column, tier_df.columns))
            self._write(
                self._tier(number + 1),
                tier_df.repartitionByRange(column(self._key), salt),
            )
            self._tier(number).replace(tier_df.limit(0))
        return self._write(self._tier(0), df)

    def _tier(self, number: int) -> VersionedTable:
        while len(self._tiers) <= number:
            self._tiers.append(next(self._new_tiers))
        return self._tiers[number]

    def _write(self, tier: VersionedTable, df: DataFrame) -> DataFrame:
        with tier.new_version(full=False) as version_dir:
            sorted_df = df.sortWithinPartitions(column(self._key))
            sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            ).parquet(version_dir)
        return tier.spark.read.schema(tier.schema).parquet(version_dir)


def _compute_key_ranges(sorted_keys: np.ndarray) -> list[tuple[int, int]]:
    """Split the sorted keys at their largest gaps into at most ``_MAX_RANGES`` inclusive ranges."""
    gap_indices = np.argsort(np.diff(sorted_keys.astype(float)))[1 - _MAX_RANGES :]
    return [
        (int(chunk[0]), int(chunk[-1]))
        for chunk in np.split(sorted_keys, np.sort(gap_indices) + 1)
        if len(chunk)
    ]


def _build_range_predicate(key: str, ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate for the ranges as a balanced OR tree, since Spark and Parquet traverse it recursively."""
    if len(ranges) > 1:
        middle = len(ranges) // 2
        return f"({_build_range_predicate(key, ranges[:middle])}) OR ({_build_range_predicate(key, ranges[middle:])})"
    quoted_key = sql.quote_identifier(key)
    return next(
        (f"{quoted_key} >= {low}L AND {quoted_key} <= {high}L" for low, high in ranges),
        "false",
    )
