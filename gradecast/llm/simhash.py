"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gradecast.llm.components import connected_components
from gradecast.llm.corpus import (
    materialize,
    make_unique_column_name,
    text_or_empty,
    working_tables,
)
from gradecast.llm.covering import BITS, find_hamming_pairs

HASH_SEED = 42


def fingerprint(text: Column, width: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a signed bigint.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``width`` consecutive words is joined
    with spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes, so a tie gives 0.
    A text with fewer than ``width`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _fingerprint(value.as_py(), width)
                for value in texts.cast(pa.large_binary())
            ),
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest doc_id in the connected component. Rows with null ids are connected like any others, but ``component_id``
    is null only if every id in the component is null. All texts with no words share one group. Fingerprints are
    deduplicated before the search.
    """
    members, representatives = _find_members_and_representatives(
        docs, width, max_distance
    )
    return members.join(_hint_shuffle_join(representatives), "fingerprint").select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing the smallest doc_id (nulls last)."""
    _, representatives = _find_members_and_representatives(docs, width, max_distance)
    keys = [
        make_unique_column_name(docs, "_row_id"),
        make_unique_column_name(docs, "_row_hash"),
    ]
    keyed_docs = docs.withColumns(
        dict(
            zip(keys, (F.zeroifnull("doc_id").cast("bigint"), _row_hash()), strict=True)
        )
    )
    representative_keys = representatives.select(
        F.zeroifnull("leader.doc_id"), "leader.row_hash"
    ).toDF(*keys)
    # Duplicate rows are partially removed before the shuffle, and the join reuses that shuffle's partitioning.
    distinct_rows = keyed_docs.dropDuplicates(keys)
    return distinct_rows.join(
        _hint_shuffle_join(representative_keys), keys, "left_semi"
    ).drop(*keys)


def _row_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty())


def _find_members_and_representatives(
    docs: DataFrame, width: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, row_hash, fingerprint) per row and (fingerprint, leader), where leader is the group's first row."""
    hashed = docs.select(
        F.col("doc_id").cast("bigint"), _row_hash(), fingerprint(text_or_empty(), width)
    )
    members = materialize(
        hashed.toDF("doc_id", "row_hash", "fingerprint"), "fingerprints"
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_hash"
    )
    with working_tables(docs.sparkSession, "anchor-search") as store:
        first_rows = store(
            members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            find_hamming_pairs(first_rows, max_distance), store
        ).toDF("fingerprint", "root")
        connected_rows = first_rows.join(_hint_shuffle_join(roots), "fingerprint")
        first_by_root = store(
            connected_rows.groupBy("root").agg(F.min("first").alias("leader"))
        )
        representatives = first_rows.join(
            _hint_shuffle_join(roots.join(_hint_shuffle_join(first_by_root), "root")),
            "fingerprint",
            "left",
        )
        return members, materialize(
            representatives.select(
                "fingerprint", F.coalesce("leader", "first").alias("leader")
            ),
            "groups",
        )


def _hint_shuffle_join(unique_rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the side with one row per key. It grows with the corpus and must not be broadcast."""
    return unique_rows.hint("shuffle_hash")


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, i, None) for i in range(min(width, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
