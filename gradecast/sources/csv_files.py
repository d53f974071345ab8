"""Measure, read and write CSV exports that have a header row.

An export is a single UTF-8 file or, if very large, a directory of chunks ``<export>/from_line=<n>/<any file>``, each
starting at line n. Only the first line of an export is treated as its header, regardless of what later lines contain.
A path written by ``write_export`` resolves to its current version.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradecast.functions.csv_fields import QUOTE_ESCAPE_OPTIONS
from gradecast.sources.storage import checkpoint, resolve_hadoop_path
from gradecast.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

MIB = 1024 * 1024
BUDGET_MIB = 40.0
ASSUMED_SIZE_MIB = 160

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# A line is identified by its export and its 1-based line number.
LINE_POSITION_COLUMNS = ("file_name", "line_no")
LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}
# A stream cannot count lines in advance, so it records the chunk, the block (input split) and the row within that block.
STREAMING_LINE_COLUMNS = {
    "file_name": "string",
    **dict.fromkeys(("from_line", "block_start", "block_row"), "bigint"),
    "raw_line": "string",
}

_MAX_BROADCAST_BLOCKS = 1_000_000
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
_CHUNK_PATH_PATTERN = r"/from_line=([0-9]+)/[^/]+$"
_LOSSLESS_CSV_OPTIONS = {
    **QUOTE_ESCAPE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class InputSize:
    """Export count and total size of an input. ``n_files`` is None when the size is assumed rather than measured."""

    n_files: int | None
    total_bytes: int

    @property
    def mib(self) -> float:
        return self.total_bytes / MIB

    def sample_fraction(self, budget_mib: float = BUDGET_MIB) -> float:
        """Return the fraction of lines that fits within the size budget."""
        return min(1.0, budget_mib / self.mib) if self.total_bytes else 1.0


def measure_exports(spark: SparkSession, path: str) -> InputSize:
    """Count the exports and their bytes from the file listing. Fall back to an assumed size if listing fails."""
    try:
        files = spark.read.load(
            _resolve_current_version_path(spark, path),
            format="binaryFile",
            recursiveFileLookup=True,
        )
    except AnalysisException as error:
        logger.warning(
            "cannot measure %s, assuming %d MiB: %s", path, ASSUMED_SIZE_MIB, error
        )
        return InputSize(None, ASSUMED_SIZE_MIB * MIB)
    export_path = F.regexp_replace("path", _CHUNK_PATH_PATTERN, "")
    return InputSize(
        *files.agg(F.count_distinct(export_path), F.zeroifnull(F.sum("length"))).first()
    )


def _resolve_current_version_path(spark: SparkSession, path: str) -> str:
    versions = VersionedFolder(spark, path).current()
    return versions[-1] if versions else path


class ExportScan:
    """Reads the exports at a path with their original line numbers, regardless of how files are split across tasks.

    Text scans have no row numbers, so a first pass counts the lines in each block and captures the headers, and
    ``lines`` adds each task's row counter to its block's offset. Both passes stay in the JVM and shuffle no lines. With
    ``any_line_end``, CRLF is also treated as a line ending; otherwise the carriage return is kept as data.
    """

    def __init__(self, spark: SparkSession, path: str, any_line_end: bool = False):
        path = _resolve_current_version_path(spark, path)
        line = F.col("value")
        if any_line_end:
            line = F.when(
                line.endswith("\r"), F.left(line, F.length(line) - 1)
            ).otherwise(line)
        self._rows = (
            _create_fixed_split_session(spark)
            .read.options(**TEXT_OPTIONS)
            .text(path)
            .select(
                "_metadata.file_path",
                "_metadata.file_block_start",
                F.monotonically_increasing_id(),
                line,
            )
            .toDF("file_path", "block_start", "row", "raw_line")
        )
        first_line = F.min_by(
            F.when(F.col("block_start") == 0, F.col("raw_line")), "row"
        )
        block_stats = self._rows.groupBy("file_path", "block_start").agg(
            F.count("*").alias("n_lines"),
            F.min("row").alias("first_row"),
            first_line.alias("first_line"),
        )
        preceding_blocks = (
            Window.partitionBy("file_path")
            .orderBy("block_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = (
            F.col("from_line")
            + F.zeroifnull(F.sum("n_lines").over(preceding_blocks))
            - F.col("first_row")
        )
        header = F.max(F.when(F.col("from_line") == 1, F.col("first_line"))).over(
            Window.partitionBy("file_name")
        )
        blocks_with_source = block_stats.withColumns(
            _build_source_file_columns(spark, F.col("file_path"), path)
        )
        blocks = blocks_with_source.select(
            "file_path",
            "block_start",
            "file_name",
            offset.alias("offset"),
            header.alias("header"),
        )
        self._blocks = checkpoint(blocks)

    def headers(self) -> DataFrame:
        """Return (file_name, header) for each non-empty export."""
        return self._blocks.select("file_name", "header").distinct()

    def lines(self, **header_exprs: Column) -> DataFrame:
        """Return ``LINE_COLUMNS``, ``is_header`` and the given expressions over ``header``, evaluated once per block."""
        blocks = self._blocks.withColumns(header_exprs).drop("header")
        blocks = (
            F.broadcast(blocks)
            if self._blocks.count() <= _MAX_BROADCAST_BLOCKS
            else blocks
        )
        offset = F.coalesce(
            "offset",
            F.raise_error("the exports changed while they were being read").cast(
                "bigint"
            ),
        )
        numbered = self._rows.join(blocks, ["file_path", "block_start"], "left")
        numbered = numbered.withColumn("line_no", F.col("row") + offset)
        return numbered.select(
            *LINE_COLUMNS, (F.col("line_no") == 1).alias("is_header"), *header_exprs
        )


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config whose input splits stay stable as executors are added or removed."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    n_splits = (
        spark.conf.get(_SPLIT_COUNT_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    session.conf.set(_SPLIT_COUNT_SETTING, n_splits)
    return session


def _build_source_file_columns(
    spark: SparkSession, uri: Column, root: str
) -> dict[str, Column]:
    """Derive ``file_name`` (the export path relative to ``root``) and ``from_line`` (the starting line) from a URI."""
    prefix = resolve_hadoop_path(spark, root)[1].toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    export_path = F.regexp_replace(path, _CHUNK_PATH_PATTERN, "")
    relative_path = F.when(
        export_path.startswith(prefix), F.substr(export_path, F.lit(len(prefix) + 1))
    )
    return {
        "file_name": relative_path.otherwise(F.substring_index(export_path, "/", -1)),
        "from_line": F.coalesce(
            F.regexp_extract(path, _CHUNK_PATH_PATTERN, 1).try_cast("bigint"), F.lit(1)
        ),
    }


def add_streaming_line_positions(text_rows: DataFrame, root: str) -> DataFrame:
    """Convert a streaming text scan of ``root`` to ``STREAMING_LINE_COLUMNS`` and ``is_header``.

    Streams have no row counter in the JVM, so an Arrow UDF numbers the rows. It receives only a block hash per line,
    never the line's text.
    """

    @F.arrow_udf("bigint")
    def row_index_in_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_block_id, next_index = None, 0
        for batch in batches:
            block_ids = batch.to_numpy()
            run_lengths = np.diff(
                [
                    0,
                    *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1),
                    len(block_ids),
                ]
            )
            row_indices = np.concatenate([np.arange(length) for length in run_lengths])
            row_indices[: run_lengths[0]] += (
                next_index if block_ids[0] == last_block_id else 0
            )
            last_block_id = block_ids[-1]
            next_index = row_indices[-1] + 1
            yield pa.array(row_indices)

    uri = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    block_row = row_index_in_block.asNondeterministic()(F.xxhash64(uri, block_start))
    position_columns = {
        **_build_source_file_columns(text_rows.sparkSession, uri, root),
        "block_start": block_start,
        "block_row": block_row,
    }
    lines = text_rows.withColumns(
        {**position_columns, "raw_line": F.col("value")}
    ).select(*STREAMING_LINE_COLUMNS)
    is_header = (
        (F.col("from_line") == 1)
        & (F.col("block_start") == 0)
        & (F.col("block_row") == 0)
    )
    return lines.withColumn("is_header", is_header)


def write_export(df: DataFrame, path: str) -> str:
    """Write ``df`` as the current version of a CSV export and return the version directory."""
    with VersionedFolder(df.sparkSession, path).new_version() as version_dir:
        df.write.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
            version_dir
        )
    return version_dir


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current version of an export written by ``write_export``, preserving all values exactly."""
    version_dirs = VersionedFolder(spark, path).current()
    if not version_dirs:
        raise FileNotFoundError(f"no export has been written to {path}")
    # A nullValue sentinel that matches no real value stops the reader from parsing quoted empty strings as null.
    options = {
        **_LOSSLESS_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.options(**options).schema(schema).csv(version_dirs)
