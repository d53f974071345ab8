"""Jobs that measure, profile, load and validate CSV exports from schools, and write a clean export.

Jobs that take a ``dataset`` read files. The two audit jobs read ``student_csv_lines``, the archive of received lines.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import is_sampled
from gradecast.functions.sql import ddl
from gradecast.operators.csv_headers import read_first_header, align_lines_by_header
from gradecast.operators.csv_lines import (
    LOADED,
    REJECTED,
    prepare_for_storage,
    has_status,
    infer_types_by_file,
    parse_with_inferred_schema,
    get_loaded_rows,
    parse_lines,
    profile_sample,
    get_rejected_lines,
    get_storage_schema,
)
from gradecast.sources.csv_files import (
    BUDGET_MIB,
    LINE_COLUMNS,
    LINE_POSITION_COLUMNS,
    ExportScan,
    InputSize,
    measure_exports,
    read_export,
    write_export,
)
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.tables import ANSWER_COLUMNS, STUDENT_COLUMNS, read_table
from gradecast.sources.versions import VersionedTable, resolve_output_path, publish
from gradecast.spec import DEFAULT_SEED

logger = logging.getLogger(__name__)

LOADED_EXPORTS = "loaded_exports"


class ExportLayout(NamedTuple):
    """The schema to load, and whether columns are matched by header or by position.

    Header matching allows any column order, extra columns and either line ending. Positional matching requires
    exactly these columns and LF line endings, and ignores the contents of the header.
    """

    columns: Mapping[str, str]
    by_header: bool

    def read_lines(self, spark: SparkSession, dataset: str) -> DataFrame:
        scan = ExportScan(spark, dataset, any_line_end=self.by_header)
        return (
            align_lines_by_header(scan, list(self.columns))
            if self.by_header
            else scan.lines()
        )


HEADER_LAYOUT = ExportLayout({**ANSWER_COLUMNS, "gpa": "double"}, by_header=True)
POSITIONAL_LAYOUT = ExportLayout(STUDENT_COLUMNS, by_header=False)


def count_loaded_and_rejected(parsed_df: DataFrame) -> tuple[int, int]:
    """Log and return the counts of loaded and rejected data lines."""
    n_loaded, n_rejected = parsed_df.agg(
        F.count_if(has_status(LOADED)), F.count_if(has_status(REJECTED))
    ).first()
    logger.info("%d lines loaded, %d refused", n_loaded, n_rejected)
    return n_loaded, n_rejected


def compute_sample_fraction(size: InputSize, budget_mib: float) -> float:
    """Return the sample fraction that fits the size budget, and log it with the input size."""
    fraction = size.sample_fraction(budget_mib)
    logger.info(
        "input %.1f MiB, budget %.1f MiB, sample fraction %.4f",
        size.mib,
        budget_mib,
        fraction,
    )
    return fraction


def build_size_report(
    spark: SparkSession, size: InputSize, budget_mib: float
) -> DataFrame:
    record = (
        size.n_files,
        size.total_bytes,
        size.mib,
        size.sample_fraction(budget_mib),
    )
    return create_local_dataframe(
        spark,
        [record],
        "n_files bigint, total_bytes bigint, size_mb double, sample_fraction double",
    )


def report_export_size(
    spark: SparkSession, dataset: str, budget_mib: float = BUDGET_MIB
) -> DataFrame:
    """Report the total size of the exports and the sample fraction that fits the size budget."""
    return build_size_report(spark, measure_exports(spark, dataset), budget_mib)


def profile_exports(
    spark: SparkSession,
    dataset: str,
    budget_mib: float = BUDGET_MIB,
    seed: int = DEFAULT_SEED,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Profile any CSV files with a header row: each column's position, inferred type and nulls in a sample.

    Columns come from the header. If ``names`` is given, they are matched by position and inferred as numeric or string.
    """
    lines, resolved_names = _read_schemaless_lines(spark, dataset, names)
    fraction = compute_sample_fraction(measure_exports(spark, dataset), budget_mib)
    profile = profile_sample(
        lines,
        resolved_names,
        is_sampled(LINE_POSITION_COLUMNS, fraction, seed),
        timestamps=not names,
    )
    return profile.withColumn("sample_fraction", F.lit(fraction))


def load_exports(
    spark: SparkSession,
    dataset: str,
    output_dir: str | None = None,
    layout: ExportLayout = HEADER_LAYOUT,
) -> DataFrame:
    """Load the exports using the layout's schema, and return the typed rows as stored.

    The status=loaded partition holds the typed rows, and status=rejected quarantines bad lines with their raw text.
    """
    parsed_df = parse_lines(layout.read_lines(spark, dataset), layout.columns)
    stored_df = publish(
        prepare_for_storage(parsed_df),
        output_dir,
        LOADED_EXPORTS,
        partition_by=("status",),
    )
    count_loaded_and_rejected(stored_df)
    return get_loaded_rows(stored_df, layout.columns)


def load_exports_with_inferred_schema(
    spark: SparkSession,
    dataset: str,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Load all well-formed lines from exports of any layout, inferring the narrowest type that fits each column.

    Columns come from the header. If ``names`` is given, they are matched by position.
    """
    return publish(
        parse_with_inferred_schema(*_read_schemaless_lines(spark, dataset, names)),
        output_dir,
        "inferred_exports",
    )


def _read_schemaless_lines(
    spark: SparkSession, dataset: str, names: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    scan = ExportScan(spark, dataset, any_line_end=not names)
    if names:
        return scan.lines(), list(names)
    names = read_first_header(scan)
    return align_lines_by_header(scan, names), [
        name or f"_c{position}" for position, name in enumerate(names)
    ]


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines rejected by the latest ``load_exports`` run into ``output_dir``, with line numbers and reasons."""
    schema = ddl(get_storage_schema(LINE_COLUMNS))
    return get_rejected_lines(
        VersionedTable(
            spark, resolve_output_path(spark, output_dir, LOADED_EXPORTS), schema
        ).read()
    )


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_csv_lines").withColumn(
        "is_header", F.col("line_no") <= 1
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every archived line that cannot be loaded, with the rejection reason, so the sender can fix it."""
    return get_rejected_lines(
        parse_lines(_read_archived_lines(spark, data_dir), STUDENT_COLUMNS)
    )


def csv_types_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to identify exports that would widen a numeric column to string."""
    return infer_types_by_file(_read_archived_lines(spark, data_dir), STUDENT_COLUMNS)


def clean_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write student rows without nulls or NaN as CSV with a header, replacing the previous export, and read it back."""
    clean_df = read_table(spark, data_dir, "students").dropna()
    path = resolve_output_path(spark, output_dir, "clean_students_csv")
    logger.info("exported to %s", write_export(clean_df, path))
    return read_export(spark, path, clean_df.schema)
