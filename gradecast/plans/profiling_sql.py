"""DuckDB queries for the profiling reports."""

from gradecast.plans.cohort_sql import ALL_STUDENTS, USABLE_STUDENTS, build_melt_sql
from gradecast.sources.tables import FEATURES, STUDENT_COLUMNS

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{data_type}' AS data_type,
               count(*) FILTER ({column} IS NULL) AS null_count, count(*) AS total_rows
        FROM students""" for column, data_type in STUDENT_COLUMNS.items()
)

_INVALID_VALUE_CASES = " ".join(
    f"WHEN NOT coalesce(isfinite({name}::DOUBLE), false) THEN '{name}'"
    for name in FEATURES.measures
)

TRAINING_READINESS = f"""
    SELECT CASE {_INVALID_VALUE_CASES} ELSE 'ready' END AS status,
           count(*) AS n_rows,
           count(*) / (SELECT count(*) FROM students) AS share
    FROM ({ALL_STUDENTS})
    GROUP BY status
"""

SUMMARY_STATISTICS = f"""
    WITH records AS ({ALL_STUDENTS}),
    finite AS (
        SELECT column_name, CASE WHEN isfinite(value) THEN value END AS x FROM ({build_melt_sql("records", FEATURES.measures)})
    ),
    centred AS (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM finite)
    SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
           min(x) AS min_value, max(x) AS max_value,
           CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
           CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis
    FROM centred
    GROUP BY column_name
"""

CORRELATIONS = f"""
    WITH records AS MATERIALIZED (SELECT *, row_number() OVER () AS record FROM ({USABLE_STUDENTS})),
    cells AS (SELECT record, column_name, value FROM ({build_melt_sql("records", FEATURES.measures)}))
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.record = b.record AND a.column_name < b.column_name
    GROUP BY column_a, column_b
"""
