"""Scratch and checkpoint storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradecast-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/gradecast/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch directory path in shared storage and delete the directory on exit."""
    scratch_dir = generate_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        filesystem, path = resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared root unless one is already set."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written files. ``path`` must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and qualified Path for a local, HDFS or object store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)
