"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradecast.llm.batches import from_byte_buffer, split_batches
from gradecast.llm.corpus import valid_utf8_text
from gradecast.llm.packing_plan import PackingPattern, plan_patterns
from gradecast.llm.tokenizing import ENCODING_BYTES, ID_TYPE, broadcast_encoder
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.storage import checkpoint

# Approximate upper bound on the salt buckets used to rank chunks, regardless of the length distribution.
_MAX_SALT_BUCKETS = 1 << 16
_MIN_ROWS_PER_BUCKET = 64
# A bucket only reaches this multiple of its target size through duplicate or null ids, never by chance.
_SKEW_FACTOR = 4


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), where ``piece`` is the chunk index and ``ids`` holds little-endian
    unsigned 32-bit integers. Only a document's first chunk can be short; all later ones are full. Every row is treated
    as a document, even if its id is null or duplicated. An empty text yields only the end id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODING_BYTES):
            ids, offsets = encoder.get().encode(batch["text"])
            doc_lengths = np.diff(offsets)
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_index = (
                np.arange(len(doc_index)) - (np.cumsum(n_chunks) - n_chunks)[doc_index]
            )
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            byte_offsets = np.append(0, offsets[doc_index] + end) * ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": from_byte_buffer(ids, byte_offsets, pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, aiming for the fewest sequences.

    ``chunks`` needs ``doc_id``, ``piece`` and ``length`` columns; a length outside 1 to ``capacity`` raises ValueError.
    The whole corpus is planned at once from its length histogram (see ``packing_plan``), and each chunk is placed by
    its rank among chunks of the same length. Duplicate rows are placed separately.
    """
    spark = chunks.sparkSession
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = create_local_dataframe(
        spark,
        _iter_placements(plan_patterns(histogram, capacity)),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint",
    )
    # Each pattern nearly exhausts one length, so the broadcast table is bounded by the capacity, not the corpus size.
    joined = _rank_within_length(chunks, histogram).join(
        F.broadcast(placements), "length"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return joined.filter(
        (relative_rank >= 0) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("each"))
        ).alias("sequence_id"),
        (F.col("first_offset") + relative_rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, ids, doc_ids, offsets), keeping boundaries for an attention mask."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence, chunks per sequence and first offset for each length in each pattern."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, chunks_per_sequence in sorted(lengths.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + chunks_per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ], sequence_id, chunks_per_sequence, offset
            offset += chunks_per_sequence * length
        sequence_id += repeats


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return (piece, length, rank): each input row as a struct, with its zero-based rank among rows of that length."""
    salted = _salt_by_length(chunks, histogram)
    bucket_keys = ["length", "stripe", "share"]
    preceding = (
        Window.partitionBy("length")
        .orderBy("stripe", "share")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base_ranks = (
        salted.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys, F.zeroifnull(F.sum("count").over(preceding)).alias("base")
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        "piece.doc_id", "piece.piece"
    )
    ranked = salted.withColumn("number", F.row_number().over(bucket_window)).join(
        F.broadcast(base_ranks), bucket_keys
    )
    return ranked.select(
        "piece", "length", (F.col("base") + F.col("number") - 1).alias("rank")
    )


def _salt_by_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Salt chunks into groups small enough for one task to rank, returning (piece, length, stripe, share).

    Each length gets salt buckets (``stripe``) in proportion to its row count, so that full chunks do not all land in
    one task. A bucket skewed by a single id is split into sub-buckets (``share``) by source partition.
    """
    rows_per_bucket = max(
        _MIN_ROWS_PER_BUCKET, math.ceil(sum(histogram.values()) / _MAX_SALT_BUCKETS)
    )
    bucket_counts = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in histogram.items()
    ]
    salted = (
        chunks.select(
            F.struct("*").alias("piece"),
            "length",
            F.spark_partition_id().alias("origin"),
        )
        .join(
            F.broadcast(
                create_local_dataframe(
                    chunks.sparkSession,
                    bucket_counts,
                    "length bigint, n_stripes bigint",
                )
            ),
            "length",
        )
        .withColumn(
            "stripe", F.pmod(F.xxhash64("piece.doc_id", "piece.piece"), "n_stripes")
        )
    )
    n_sub_buckets = F.ceil(F.count("*") / (_SKEW_FACTOR * rows_per_bucket)).alias(
        "n_shares"
    )
    joined = salted.join(
        F.broadcast(salted.groupBy("length", "stripe").agg(n_sub_buckets)),
        ["length", "stripe"],
    )
    return joined.select(
        "piece",
        "length",
        "stripe",
        (F.col("origin") % F.col("n_shares")).alias("share"),
    )
