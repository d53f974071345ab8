"""Store a corpus as flat files of token ids that a trainer can memory-map.

A folder contains shards in ascending doc_id order. Each shard consists of three headerless little-endian files:

- ``<shard>.tokens``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<shard>.offsets``: n + 1 uint64 document offsets into the shard's token ids;
- ``<shard>.docs``: the n int64 doc_ids.

The ``manifest`` Parquet table is written last. It lists each shard with its ``base``, the total token count of all
preceding shards, so a document's global offset is its shard's base plus its offset within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradecast.llm.batches import iter_bounded_slices, from_byte_buffer, split_batches
from gradecast.llm.corpus import valid_utf8_text, get_shuffle_partitions
from gradecast.llm.task_files import (
    create_output_folder,
    open_random_access,
    published,
    qualify_path,
    read_integers,
)
from gradecast.llm.tokenizing import (
    ENCODING_BYTES,
    ID_TYPE,
    DocumentEncoder,
    broadcast_encoder,
)

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

_SHARD_SCHEMA = "shard string, id_bytes bigint, n_documents bigint, n_without_id bigint, n_tokens bigint"
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the shards to a new ``folder``, and return the manifest.

    Documents are range-partitioned by doc_id and each task streams its partition to one shard; only the shard sizes
    are shuffled for the prefix sum. Every row is a document: null ids sort first, and rows with the same id are
    ordered by text hash. An empty text produces only the EOS token.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path, eos_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches(batches, ENCODING_BYTES)
        if (first := next(slices, None)) is not None:
            shard = f"shard-{TaskContext.get().partitionId():08d}"
            yield pa.RecordBatch.from_pylist(
                [_write_shard(chain([first], slices), folder, shard, encoder.get())]
            )

    # Duplicate rows can appear in any order, so the source partition id acts as a salt to spread them across shards.
    sort_keys = [F.col("doc_id"), F.xxhash64("text"), F.col("origin")]
    source_partition = F.spark_partition_id().alias("origin")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        valid_utf8_text().alias("text"),
        source_partition,
    )
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards.withColumn(
        "base", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for every document, with ``ids`` packed as little-endian 32-bit integers."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(folder, entry)

    shards = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, shard: str, encoder: DocumentEncoder
) -> dict:
    storage_dtype = np.dtype("<u2") if encoder.largest_id < 1 << 16 else ID_TYPE
    entry = {
        "shard": shard,
        "id_bytes": storage_dtype.itemsize,
        "n_documents": 0,
        "n_without_id": 0,
        "n_tokens": 0,
    }
    with (
        published(f"{folder}/{shard}.tokens") as token_file,
        published(f"{folder}/{shard}.offsets") as offset_file,
        published(f"{folder}/{shard}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            token_file.write(token_ids.astype(storage_dtype))
            offset_file.write((entry["n_tokens"] + offsets[1:]).astype(OFFSET_TYPE))
            doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype(DOC_ID_TYPE))
            entry["n_documents"] += len(batch)
            entry["n_without_id"] += batch["doc_id"].null_count
            entry["n_tokens"] += len(token_ids)
    return entry


def _read_shard(folder: str, entry: dict) -> Iterator[pa.RecordBatch]:
    path_prefix = f"{folder}/{entry['shard']}"
    storage_dtype = np.dtype(f"<u{entry['id_bytes']}")
    with (
        open_random_access(f"{path_prefix}.tokens") as token_file,
        open_random_access(f"{path_prefix}.offsets") as offset_file,
        open_random_access(f"{path_prefix}.docs") as doc_file,
    ):
        all_offsets = read_integers(
            offset_file, OFFSET_TYPE, 0, entry["n_documents"] + 1
        ).astype(np.int64)
        for doc_slice in iter_bounded_slices(all_offsets, _IDS_PER_BATCH):
            offsets = all_offsets[doc_slice.start : doc_slice.stop + 1]
            token_ids = read_integers(
                token_file, storage_dtype, offsets[0], offsets[-1]
            ).astype(ID_TYPE)
            doc_ids = read_integers(
                doc_file, DOC_ID_TYPE, doc_slice.start, doc_slice.stop
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids,
                        mask=np.arange(doc_slice.start, doc_slice.stop)
                        < entry["n_without_id"],
                    ),
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": from_byte_buffer(
                        token_ids,
                        (offsets - offsets[0]) * ID_TYPE.itemsize,
                        pa.binary(),
                    ),
                }
            )
