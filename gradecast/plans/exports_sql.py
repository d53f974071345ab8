"""DuckDB queries for the CSV reports."""

from gradecast.sources.tables import STUDENT_COLUMNS

COMPLETE_STUDENTS = "SELECT * FROM students WHERE " + " AND ".join(
    f"NOT isnan({column})" if data_type == "double" else f"{column} IS NOT NULL"
    for column, data_type in STUDENT_COLUMNS.items()
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Shared CTEs: ``data_lines`` holds the non-empty data lines, and ``cells`` one row per field of each well-formed line.
CSV_CELLS = f"""
    WITH data_lines AS (
        SELECT *, regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{{len(STUDENT_COLUMNS) - 1}}}') AS is_well_formed
        FROM student_csv_lines WHERE line_no > 1 AND raw_line <> ''
    ),
    tokens AS (
        SELECT file_name, line_no,
               unnest(range({len(STUDENT_COLUMNS)})) AS column_no,
               unnest({list(STUDENT_COLUMNS)}) AS column_name,
               unnest({list(STUDENT_COLUMNS.values())}) AS declared,
               unnest(regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1)) AS token
        FROM data_lines WHERE is_well_formed
    ),
    cells AS (
        SELECT *,
               nullif(CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"') ELSE token END, '') AS field,
               regexp_full_match(field, '[+-]?[0-9]+') AS is_integer,
               CASE WHEN is_integer AND try_cast(field AS INTEGER) IS NOT NULL THEN 1
                    WHEN is_integer AND try_cast(field AS BIGINT) IS NOT NULL THEN 2
                    WHEN regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 3
                    WHEN field IS NOT NULL THEN 4 END AS width,
               width > list_position(['int', 'bigint', 'double', 'string'], declared)
                   OR (declared = 'double' AND width = 3 AND NOT coalesce(isfinite(try_cast(field AS DOUBLE)), false))
                   AS is_misfit
        FROM tokens
    )
"""

INFERRED_TYPE = "['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)]"

REJECTED_LINES = f"""
    {CSV_CELLS}
    SELECT file_name, line_no, CASE WHEN is_well_formed THEN 'bad_number' ELSE 'malformed' END AS reason,
           bad_column, raw_line
    FROM data_lines LEFT JOIN (
        SELECT file_name, line_no, arg_min(column_name, column_no) AS bad_column FROM cells WHERE is_misfit GROUP BY ALL
    ) USING (file_name, line_no)
    WHERE NOT is_well_formed OR bad_column IS NOT NULL
"""

TYPES_BY_FILE = f"""
    {CSV_CELLS}
    SELECT file_name, column_name, {INFERRED_TYPE} AS data_type,
           count(field) AS n_values, count(*) FILTER (is_misfit) AS n_misfits
    FROM (SELECT file_name, unnest({list(STUDENT_COLUMNS)}) AS column_name
          FROM (SELECT DISTINCT file_name FROM student_csv_lines))
    LEFT JOIN cells USING (file_name, column_name)
    GROUP BY file_name, column_name
"""
