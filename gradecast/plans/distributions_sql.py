"""DuckDB queries for the distribution reports."""

from gradecast.plans.cohort_sql import (
    ALL_STUDENTS,
    BIN_NUMBER,
    DISTINCT_FORMS,
    TRAINING_STUDENTS,
    USABLE_STUDENTS,
    build_bin_ranges_sql,
    build_melt_sql,
)
from gradecast.sources.tables import DERIVED_NUMERICS, FEATURES

FEATURE_HISTOGRAMS = f"""
    WITH train AS ({TRAINING_STUDENTS}),
    cells AS ({build_melt_sql("train", FEATURES.measures)}),
    ranges AS ({build_bin_ranges_sql("cells")}),
    counts AS (
        SELECT column_name, {BIN_NUMBER} AS bin, count(*) AS n FROM cells JOIN ranges USING (column_name) GROUP BY ALL
    )
    SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
           coalesce(n, 0) AS n_rows
    FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
"""

GPA_BY_DERIVED_FEATURE = f"""
    WITH records AS ({USABLE_STUDENTS}),
    cells AS ({build_melt_sql("records", DERIVED_NUMERICS)})
    SELECT column_name AS feature_name, {BIN_NUMBER} AS bin, count(*) AS n_rows,
           avg(value) AS mean_value, avg(gpa) AS mean_gpa, stddev_samp(gpa) AS std_gpa
    FROM cells JOIN ({build_bin_ranges_sql("cells")}) USING (column_name)
    GROUP BY ALL
"""

INTAKE_DRIFT = f"""
    WITH records AS (
        SELECT *, false AS is_form FROM ({ALL_STUDENTS})
        UNION ALL BY NAME
        SELECT *, true AS is_form FROM ({DISTINCT_FORMS})
    ),
    numbers AS ({build_melt_sql("records", FEATURES.numbers)}),
    ranges AS ({build_bin_ranges_sql("(FROM numbers WHERE NOT is_form)")}),
    grouped AS (
        SELECT column_name, is_form, value FROM ({build_melt_sql("records", FEATURES.categories, "VARCHAR")})
        UNION ALL
        SELECT column_name, is_form, {BIN_NUMBER}::VARCHAR
        FROM numbers LEFT JOIN ranges USING (column_name) WHERE isfinite(value)
    ),
    counts AS (
        SELECT column_name, count(*) FILTER (NOT is_form) AS a, count(*) FILTER (is_form) AS b
        FROM grouped GROUP BY column_name, value
    ),
    gaps AS (
        SELECT *, abs(a / nullif(sum(a) OVER w, 0) - b / nullif(sum(b) OVER w, 0)) AS gap
        FROM counts WINDOW w AS (PARTITION BY column_name)
    )
    SELECT column_name, sum(a)::BIGINT AS n_students, sum(b)::BIGINT AS n_intake, sum(gap) / 2 AS distance
    FROM gaps
    GROUP BY column_name
"""
