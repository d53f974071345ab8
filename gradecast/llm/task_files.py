"""Direct file I/O from Spark tasks on any filesystem that Arrow supports (a shared mount, HDFS, S3, GCS)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from gradecast.sources.storage import resolve_hadoop_path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI as Spark resolves it, so that every task refers to the same location."""
    return resolve_hadoop_path(spark, location)[1].toString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder that must not exist yet, and return its qualified path."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    return path.toString()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlparse(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location)


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local paths and range requests otherwise."""
    filesystem, path = resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def read_integers(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    """Read elements ``[start, end)`` from a flat integer file. The read is zero-copy for memory-mapped files."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((end - start) * dtype.itemsize), dtype, end - start
    )
