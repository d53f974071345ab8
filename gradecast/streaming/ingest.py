"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradecast.functions.sql import ddl
from gradecast.operators.csv_lines import (
    LOADED,
    REJECTED,
    SKIPPED,
    prepare_for_storage,
    has_status,
    parse_lines,
    get_storage_schema,
)
from gradecast.sources.csv_files import STREAMING_LINE_COLUMNS
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.storage import resolve_hadoop_path
from gradecast.sources.tables import STUDENT_COLUMNS
from gradecast.streaming.runtime import StreamJob

_LINES_OUTPUT = "lines"


def start_csv_ingest(job: StreamJob, lines_df: DataFrame) -> StreamingQuery:
    """Append valid lines to the typed table (status=loaded) and invalid lines to the quarantine (status=rejected).

    Both are partitions of one file sink, so each batch is parsed once and committed to both atomically.
    """
    output_df = prepare_for_storage(parse_lines(lines_df, STUDENT_COLUMNS))
    return job.start(
        output_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", job.path(_LINES_OUTPUT))
    )


def read_ingested_lines(job: StreamJob) -> DataFrame:
    """Read all committed lines. Use ``operators.csv_lines`` to select the typed or quarantined rows."""
    schema = ddl(get_storage_schema(STREAMING_LINE_COLUMNS | STUDENT_COLUMNS))
    filesystem, output_path = resolve_hadoop_path(job.spark, job.path(_LINES_OUTPUT))
    if not filesystem.exists(output_path):
        return create_local_dataframe(job.spark, [], schema)
    return job.spark.read.schema(schema).parquet(job.path(_LINES_OUTPUT))


def ingest_tally(job: StreamJob) -> DataFrame:
    """Return the loaded and rejected line counts and the mean loaded GPA for each export that has data lines."""
    data_lines_df = read_ingested_lines(job).filter(~has_status(SKIPPED))
    return data_lines_df.groupBy("file_name").agg(
        F.count_if(has_status(LOADED)).alias("n_loaded"),
        F.count_if(has_status(REJECTED)).alias("n_rejected"),
        F.avg("gpa").alias("mean_gpa"),
    )
