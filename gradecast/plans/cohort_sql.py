"""DuckDB queries for the shared report inputs."""

from gradecast.sources.tables import FEATURES

ALL_STUDENTS = """
    SELECT *,
           ((test_score_math + test_score_science) / 2) / nullif(test_score_reading, 0) AS stem_ratio,
           (test_score_math + test_score_science + test_score_reading) / 3 AS test_score_avg
    FROM students
"""

DISTINCT_FORMS = ALL_STUDENTS.replace(
    "FROM students", "FROM (SELECT DISTINCT * FROM student_intake)"
)

USABLE_STUDENTS = f"""
    SELECT *, CASE WHEN student_id % 5 = 0 THEN 'test' ELSE 'train' END AS side
    FROM ({ALL_STUDENTS})
    WHERE {" AND ".join(f"isfinite({column}::DOUBLE)" for column in FEATURES.measures)}
"""

TRAINING_STUDENTS = f"SELECT * FROM ({USABLE_STUDENTS}) WHERE side = 'train'"


def build_melt_sql(relation: str, columns, data_type: str = "DOUBLE") -> str:
    """Build SQL that unpivots ``columns`` to ``column_no``, ``column_name`` and ``value``, keeping all input columns."""
    return " UNION ALL ".join(
        f"SELECT *, {index} AS column_no, '{column}' AS column_name, {column}::{data_type} AS value FROM {relation}"
        for index, column in enumerate(columns)
    )


def build_bin_ranges_sql(melted_relation: str) -> str:
    """Build SQL that computes (column_name, lo, hi) over the finite values of a melted relation."""
    return f"""
        SELECT column_name,
               min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS lo,
               max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS hi
        FROM {melted_relation} WHERE isfinite(value) GROUP BY column_name
    """


BIN_NUMBER = "greatest(0, least(29, floor((value - lo) / (hi - lo) * 30)))::INTEGER"
