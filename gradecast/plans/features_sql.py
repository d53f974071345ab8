"""DuckDB queries for the feature reports."""

from gradecast.plans.cohort_sql import ALL_STUDENTS, USABLE_STUDENTS, build_melt_sql
from gradecast.sources.tables import CATEGORIES, FEATURES

DERIVED_FEATURES = (
    f"SELECT student_id, stem_ratio, test_score_avg FROM ({ALL_STUDENTS})"
)

CATEGORY_INDEX = f"""
    WITH answers AS ({build_melt_sql("students", CATEGORIES, "VARCHAR")}),
    counts AS (
        SELECT column_name, value, count(*) AS n_rows FROM answers WHERE value IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT column_name, NULL, count(*) FILTER (value IS NULL) FROM answers GROUP BY column_name
    )
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, n_rows DESC, value)::INTEGER - 1
               AS value_index,
           value AS category_value, n_rows
    FROM counts
"""

_KNOWN_VALUES = ", ".join(
    f"list(category_value ORDER BY value_index) FILTER (column_name = '{name}') AS known_{name}"
    for name in CATEGORIES
)
_INDICES = ", ".join(
    f"coalesce(list_position(known_{name}, {name}) - 1, len(known_{name}))::INTEGER AS {name}_index"
    for name in CATEGORIES
)
_INDICATORS = ", ".join(
    f"[(known IS NOT DISTINCT FROM {name})::DOUBLE FOR known IN known_{name}] AS {name}_vec"
    for name in CATEGORIES
)

ONE_HOT_FORMS = f"""
    SELECT submission_id, {_INDICES}, {_INDICATORS}
    FROM (SELECT DISTINCT * FROM student_intake),
         (SELECT {_KNOWN_VALUES} FROM ({CATEGORY_INDEX}) WHERE category_value IS NOT NULL)
"""

# Shared CTEs: ``cells`` has one row per valid record and feature slot, and ``fitted`` has one row per slot.
_SLOT_VALUES = f"""
    WITH records AS MATERIALIZED (SELECT *, row_number() OVER () AS record FROM ({USABLE_STUDENTS})),
    answers AS ({build_melt_sql("records", CATEGORIES, "VARCHAR")}),
    known AS (
        SELECT column_no, value AS answer, count(*) AS n
        FROM answers WHERE side = 'train' AND value IS NOT NULL GROUP BY ALL
    ),
    unnumbered AS (
        SELECT record, student_id, side, gpa, false AS is_number, column_no, column_name, n, answer,
               (value IS NOT DISTINCT FROM answer)::DOUBLE AS x
        FROM answers JOIN known USING (column_no)
        UNION ALL
        SELECT record, student_id, side, gpa, true, column_no, column_name, 0, NULL, value
        FROM ({build_melt_sql("records", FEATURES.numbers)})
    ),
    cells AS (
        SELECT *, dense_rank() OVER (ORDER BY is_number, column_no, n DESC, answer)::INTEGER - 1 AS slot FROM unnumbered
    ),
    fitted AS (
        SELECT slot, column_name, answer, avg(x) AS mean_value, coalesce(stddev_samp(x), 0) AS std_dev,
               min(x) AS lo, max(x) AS hi
        FROM cells WHERE side = 'train' GROUP BY ALL
    )
"""

FEATURE_LAYOUT = f"""
    {_SLOT_VALUES}
    SELECT slot, column_name || coalesce('_' || answer, '') AS feature_name, column_name AS source_column,
           CASE WHEN answer IS NOT NULL THEN 'category'
                WHEN column_name IN {FEATURES.flags} THEN 'flag' ELSE 'numeric' END AS kind,
           mean_value, std_dev
    FROM fitted
"""

FEATURE_VECTORS = f"""
    {_SLOT_VALUES}
    SELECT student_id, side, gpa, list(x ORDER BY slot) AS features FROM cells GROUP BY record, student_id, side, gpa
"""

STANDARD_SCALED_VECTORS = f"""
    {_SLOT_VALUES}
    SELECT student_id, side, list(CASE WHEN lo = hi THEN 0 ELSE x / std_dev END ORDER BY slot) AS scaled_features
    FROM cells JOIN fitted USING (slot)
    GROUP BY record, student_id, side
"""

MIN_MAX_SCALED_VECTORS = f"""
    {_SLOT_VALUES}
    SELECT student_id, side,
           list(CASE WHEN lo = hi THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY slot) AS scaled_features
    FROM cells JOIN fitted USING (slot)
    GROUP BY record, student_id, side
"""
