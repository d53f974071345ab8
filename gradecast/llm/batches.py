"""Helpers for processing Arrow batches of text in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are several times larger than the input text, so process batches in slices of about this size.
SLICE_BYTES = 2 << 20
MAX_CACHED_WORDS = 1_500_000


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless the session already sets a limit.

    Spark's default suits short rows. With full documents, its batch buffers use several hundred megabytes of off-heap
    executor memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(*worker_state["arguments"])
        return worker_state["built"]


class WordCache:
    """Cache of an expensive function's result for each distinct word. It is cleared once it exceeds its capacity."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            self._words, self._results = self._words[:0], self._results[:0]
        encoded = words.dictionary_encode()
        # Building the hash table on the few input words and probing with the large cache is cheaper than the reverse.
        match_indices = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        new_results = pa.array(self._compute(new_words.to_pylist()), self._results.type)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, new_results])
        return self._results.take(cache_indices).take(encoded.indices)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and n + 1 offsets of a string or binary array with no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_array = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def iter_bounded_slices(
    offsets: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split values by offset into contiguous slices, each exceeding ``target_size`` by at most its last value."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def iter_text_slices(
    texts: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield ``iter_bounded_slices`` for a text array, releasing unused memory to the OS after each slice.

    Otherwise Arrow's allocator would retain it, and a worker would hold over 100 MB through every later stage.
    """
    for text_slice in iter_bounded_slices(to_byte_buffer(texts)[1], target_size):
        yield text_slice
        pa.default_memory_pool().release_unused()


def map_text_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one value per text, to each size-bounded slice and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into slices bounded by the byte size of their ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], target_size)
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    schema_ddl: str,
    batch_size: int = 256,
) -> DataFrame:
    """Apply a generator that maps row dicts to tuples to each partition, holding only a few rows in memory at a time."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        )
        for output_rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), batch_size
        ):
            yield pa.record_batch(
                list(map(list, zip(*output_rows, strict=True))), schema=schema
            )

    return df.mapInArrow(map_partition, schema_ddl)
