"""Schemas and column roles of the school record tables, and a reader that applies those schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradecast.functions.sql import ddl
from gradecast.spec import FeatureSpec

# Student intake form columns, grouped by role and listed in schema order.
CATEGORIES = ("gender", "race", "parental_education", "school_type", "locale")
FLAGS = (
    "internet_access",
    "extracurricular",
    "part_time_job",
    "parent_support",
    "romantic",
)
STORED_NUMERICS = {
    "age": "int",
    "grade": "int",
    "ses_quartile": "int",
    "test_score_math": "double",
    "test_score_reading": "double",
    "test_score_science": "double",
    "attendance_rate": "double",
    "study_hours": "double",
    "free_time": "int",
    "go_out": "int",
}
DERIVED_NUMERICS = ("stem_ratio", "test_score_avg")

FEATURES = FeatureSpec(
    CATEGORIES, FLAGS, (*STORED_NUMERICS, *DERIVED_NUMERICS), label="gpa"
)

ANSWER_COLUMNS = {
    **dict.fromkeys(CATEGORIES, "string"),
    **dict.fromkeys(FLAGS, "int"),
    **STORED_NUMERICS,
}
STUDENT_COLUMNS = {
    "student_id": "bigint",
    "school_id": "bigint",
    **ANSWER_COLUMNS,
    "gpa": "double",
}

TABLE_COLUMNS = {
    "students": STUDENT_COLUMNS,
    "student_intake": {
        "submission_id": "bigint",
        "student_id": "bigint",
        "school_id": "bigint",
        **ANSWER_COLUMNS,
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "gpa_reports": {
        "report_id": "bigint",
        "student_id": "bigint",
        "gpa": "double",
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "student_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a single file or a directory, with its declared schema."""
    return spark.read.schema(ddl(TABLE_COLUMNS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
