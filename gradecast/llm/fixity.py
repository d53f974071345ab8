"""Audit replicas of a WARC collection with Merkle trees, and locate the records in which they differ.

One tree is built per file and replica. A leaf hashes the stored bytes of one catalogued record, and an internal node
hashes the offset ranges and digests of its children, in order. Comparison starts at the roots and descends only into
mismatched nodes, so only the mismatched records are reread and decompressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.batches import map_rows
from gradecast.llm.corpus import (
    Materializer,
    get_shuffle_partitions,
    materialize,
    working_tables,
)
from gradecast.llm.task_files import qualify_path
from gradecast.llm.warc import decode, get_record_key, list_warc_files, read_ranges

FAN_OUT = 16

_NODE_KEY = ["file_name", "position"]
# Records that start in the same file split of this size are read by the same task.
_READ_SPLIT_BYTES = 1 << 20


def audit_replicas(
    catalogue: DataFrame, replicas: Sequence[str], fan_out: int = FAN_OUT
) -> DataFrame:
    """Report the condition of each replica for every byte range where the replicas differ.

    The result has the catalogue columns plus ``replica`` (an index into ``replicas``) and ``condition``. The condition
    is 'sound' (the catalogued record with a valid digest, usable as a repair source), 'foreign' (an intact but
    different record), 'corrupt', 'truncated' or 'missing'. Trailing bytes after a file's last record, and uncatalogued
    files, each form one range without a record ID, marked 'surplus' in the replicas that have it. Records that are
    incomplete in every replica are also reported. The result is empty if the replicas are identical and complete, as
    it is for the replicas of an empty catalogue.
    """
    if len(replicas) < 2 or fan_out < 2:
        raise ValueError(
            "an audit needs two replicas or more, and a fan-out of two or more"
        )
    replica_dirs = [qualify_path(catalogue.sparkSession, path) for path in replicas]
    with working_tables(catalogue.sparkSession, "merkle-trees") as materializer:
        ranges = materializer(_add_trailing_ranges(catalogue, replica_dirs))
        mismatched_leaves = find_mismatched_leaves(
            build_merkle_levels(ranges, replica_dirs, materializer, fan_out), fan_out
        )
        mismatched_ranges = materialize(
            ranges.join(mismatched_leaves, _NODE_KEY, "left_semi"), "warc-suspects"
        )

    def classify_ranges(rows: Iterator[dict]) -> Iterator[tuple]:
        for row, raw_bytes in read_ranges(rows):
            yield row["file_name"], row["position"], row["replica"], _classify_range(
                row, raw_bytes
            )

    schema = "file_name string, position bigint, replica int, condition string"
    return mismatched_ranges.join(
        map_rows(
            _plan_range_reads(mismatched_ranges, replica_dirs), classify_ranges, schema
        ),
        _NODE_KEY,
    ).drop("is_tail")


def summarise_audit_by_record(catalogue: DataFrame, findings: DataFrame) -> DataFrame:
    """Aggregate audit findings into one row per record or surplus range, with ``agree`` and ``faults`` columns.

    ``agree`` is true if the replicas match. ``faults`` holds comma-separated 'replica:condition' entries.
    """
    fault = F.when(
        F.col("condition") != "sound", F.concat_ws(":", "replica", "condition")
    )
    range_key = [*_NODE_KEY, "offset", "length"]
    faults = findings.groupBy(*range_key).agg(
        F.array_join(F.sort_array(F.collect_list(fault)), ",").alias("faults")
    )
    summary = catalogue.select(*range_key, "record_id", "url").join(
        faults, range_key, "full"
    )
    return summary.withColumn("agree", F.col("faults").isNull()).fillna({"faults": ""})


def build_merkle_levels(
    ranges: DataFrame,
    replica_dirs: Sequence[str],
    materializer: Materializer,
    fan_out: int = FAN_OUT,
) -> list[DataFrame]:
    """Return a DataFrame of nodes (replica, file_name, position, offset, end, digest) per level, leaves to roots."""

    def hash_records(rows: Iterator[dict]) -> Iterator[tuple]:
        for row, raw_bytes in read_ranges(rows):
            end = row["offset"] + row["length"]
            yield row["replica"], row["file_name"], row["position"], row[
                "offset"
            ], end, _leaf_digest(row, raw_bytes)

    schema = "replica int, file_name string, position bigint, offset bigint, end bigint, digest binary"
    leaves = map_rows(
        _plan_range_reads(ranges.select(*_NODE_KEY, "offset", "length"), replica_dirs),
        hash_records,
        schema,
    )
    levels = [materializer(leaves)]
    last_position = ranges.agg(F.zeroifnull(F.max("position"))).first()[0]
    while last_position:
        levels.append(materializer(_build_parent_level(levels[-1], fan_out)))
        last_position //= fan_out
    return levels


def find_mismatched_leaves(
    levels: Sequence[DataFrame], fan_out: int = FAN_OUT
) -> DataFrame:
    """Return (file_name, position) for leaves that differ across replicas, descending only into mismatched nodes."""

    def find_mismatches(nodes: DataFrame) -> DataFrame:
        compared = nodes.groupBy(*_NODE_KEY).agg(
            (F.min("digest") != F.max("digest")).alias("differs")
        )
        return compared.filter("differs").select(*_NODE_KEY)

    frontier = find_mismatches(levels[-1])
    for nodes in reversed(levels[:-1]):
        parents = frontier.withColumnRenamed("position", "parent")
        frontier = find_mismatches(
            nodes.withColumn("parent", _parent_position(fan_out)).join(
                parents, parents.columns, "left_semi"
            )
        )
    return frontier


def _leaf_digest(row: dict, raw_bytes: bytes | None) -> bytes:
    """Hash a byte range. Incomplete ranges hash the replica index instead, so identical data loss never matches."""
    is_complete = raw_bytes is not None and len(raw_bytes) == row["length"]
    return hashlib.sha256(
        b"\x00" + raw_bytes if is_complete else b"\x02%d" % row["replica"]
    ).digest()


def _parent_position(fan_out: int) -> Column:
    return F.call_function("div", F.col("position"), F.lit(fan_out))


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    children = F.sort_array(
        F.collect_list(F.struct("position", "offset", "end", "digest"))
    )
    child_entries = F.transform(
        children,
        lambda node: F.concat_ws(
            ":", node["offset"], node["end"], F.hex(node["digest"])
        ),
    )
    digest = F.unhex(
        F.sha2(F.concat(F.lit("\x01"), F.array_join(child_entries, ",")), 256)
    )
    return (
        nodes.groupBy("replica", "file_name", _parent_position(fan_out).alias("parent"))
        .agg(
            F.min("offset").alias("offset"),
            F.max("end").alias("end"),
            digest.alias("digest"),
        )
        .withColumnRenamed("parent", "position")
    )


def _add_trailing_ranges(
    catalogue: DataFrame, replica_dirs: Sequence[str]
) -> DataFrame:
    """Extend the catalogue with one range per file that has uncatalogued trailing bytes in any replica."""
    catalogue = catalogue.select(
        *_NODE_KEY, "offset", "length", "record_id", "url"
    ).dropDuplicates(_NODE_KEY)
    replica_files = reduce(
        DataFrame.union,
        (list_warc_files(catalogue.sparkSession, path) for path in replica_dirs),
    )
    catalogued_ends = catalogue.groupBy("file_name").agg(
        (F.max("position") + 1).alias("position"),
        F.max(F.col("offset") + F.col("length")).alias("offset"),
    )
    files = (
        replica_files.groupBy("file_name")
        .agg(F.max("size").alias("size"))
        .join(catalogued_ends, "file_name", "left")
        .fillna(0)
    )
    trailing_ranges = files.select(
        *_NODE_KEY, "offset", (F.col("size") - F.col("offset")).alias("length")
    ).filter("length > 0")
    return catalogue.unionByName(
        trailing_ranges.withColumn("is_tail", F.lit(True)), allowMissingColumns=True
    )


def _plan_range_reads(ranges: DataFrame, replica_dirs: Sequence[str]) -> DataFrame:
    """Return one row per range and replica, partitioned by file split so that large files are read in parallel."""
    reads = ranges.select(
        "*", F.posexplode(F.lit(list(replica_dirs))).alias("replica", "folder")
    )
    split_index = F.floor(F.col("offset") / _READ_SPLIT_BYTES)
    partitioned = reads.repartition(
        get_shuffle_partitions(ranges.sparkSession), "replica", "file_name", split_index
    )
    return partitioned.sortWithinPartitions("replica", "file_name", "offset")


def _classify_range(row: dict, raw_bytes: bytes | None) -> str:
    if row["is_tail"]:
        return "surplus" if raw_bytes else "sound"
    if not raw_bytes:
        return "missing"
    if len(raw_bytes) < row["length"]:
        return "truncated"
    if (record := decode(raw_bytes)) is None:
        return "corrupt"
    return (
        "sound"
        if get_record_key(record.headers) == (row["record_id"], row["url"])
        else "foreign"
    )
