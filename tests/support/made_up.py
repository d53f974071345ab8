"""Generators for small test tables covering edge cases. All students, forms and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradecast.sources.tables import (
    ANSWER_COLUMNS,
    FLAGS,
    STUDENT_COLUMNS,
    TABLE_COLUMNS,
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "N/A",
    "null",
    'say "hi", twice',
    "it's ${env:HOME} \\",
    "é",
    "é",
    "～",
    "😀",
]
HEADER = ",".join(STUDENT_COLUMNS)
SUBJECTS = ("math", "reading", "science")
TERM_START = datetime(2025, 1, 6)


def make_student(student_id: int, rng: random.Random, **overrides) -> dict:
    """Build a complete student record whose GPA depends on its answers and school, plus noise."""
    ability = rng.gauss(0, 1)
    school = rng.choice([1, 1, 1, 2, 3, 4, rng.randrange(5, 60)])
    record = {
        "student_id": student_id,
        "school_id": 7_000_000_000 + school,
        "gender": rng.choice(["Female", "Male"]),
        "race": rng.choice(["Group A", "Group A", "Group B", "Mixed, several groups"]),
        "parental_education": rng.choice(
            ["Diploma", "Degree", rng.choice(EDGE_CASE_STRINGS)]
        ),
        "school_type": "State",
        "locale": rng.choice(["Town", "City", "Countryside"]),
        **{flag: rng.randrange(2) for flag in FLAGS if flag != "romantic"},
        "romantic": 1,
        "age": rng.randrange(14, 19),
        "grade": rng.randrange(9, 13),
        "ses_quartile": rng.randrange(1, 5),
        **{
            f"test_score_{subject}": round(65 + 9 * ability + rng.gauss(0, 7), 1)
            for subject in SUBJECTS
        },
        "attendance_rate": round(rng.uniform(0.6, 1), 3),
        "study_hours": round(rng.expovariate(0.8), 2),
        "free_time": rng.randrange(1, 6),
        "go_out": rng.randrange(1, 6),
    }
    signal = (
        0.3 * ability
        + 0.1 * record["study_hours"]
        + 0.4 * (record["gender"] == "Female")
        + 0.1 * (school % 3)
    )
    return {**record, "gpa": round(2.3 + signal + rng.gauss(0, 0.25), 2), **overrides}


def make_students(count: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [make_student(student_id, rng) for student_id in range(1, count + 1)]


def make_form(
    submission_id: int, record: dict, submitted_at: datetime, **overrides
) -> dict:
    answers = {name: value for name, value in record.items() if name != "gpa"}
    timestamps = {"submitted_at": submitted_at, "received_at": submitted_at}
    return {"submission_id": submission_id, **answers, **timestamps, **overrides}


def make_report(
    report_id: int, student_id: int, gpa: float | None, reported_at: datetime
) -> dict:
    timestamps = {"reported_at": reported_at, "received_at": reported_at}
    return {"report_id": report_id, "student_id": student_id, "gpa": gpa, **timestamps}


def csv_line(record: dict, **raw_fields: str) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(
        raw_fields.get(name, format_field(record[name])) for name in STUDENT_COLUMNS
    )


def _maybe_corrupt(record: dict, rng: random.Random) -> dict:
    """Occasionally inject a null or invalid value. Gender is never nulled, so its indicators stay collinear."""
    corruptions = [
        {name: None}
        for name in ("school_id", *ANSWER_COLUMNS, "gpa")
        if name != "gender"
    ]
    corruptions += [
        {"attendance_rate": value} for value in (math.nan, math.inf, -math.inf)
    ]
    corruptions += [
        {"gpa": math.nan},
        {"test_score_reading": 0.0},
        {"study_hours": -0.0},
        {"test_score_math": math.inf},
    ]
    return {**record, **rng.choice(corruptions)} if rng.random() < 0.15 else record


def _make_edge_case_students(rng: random.Random) -> list[dict]:
    ids = [*range(-150, 550), 2**53 + 1, 2**63 - 1, -(2**63)]
    records = [_maybe_corrupt(make_student(student_id, rng), rng) for student_id in ids]
    records += [
        make_student(1000, rng, locale="only in test", school_id=-1),
        make_student(1001, rng, locale="line\nbreak\r\nand\rmore", school_id=-2),
        make_student(1002, rng, test_score_reading=0.5),
    ]
    return records + rng.choices(records, k=30) + [make_student(1003, rng)] * 360


def _make_edge_case_forms_and_reports(
    rng: random.Random,
) -> tuple[list[dict], list[dict]]:
    def pick_timestamp() -> datetime:
        """Pick a time around midnight in a short date range, so that ties and week boundaries are common."""
        return TERM_START + timedelta(
            days=rng.randrange(30), microseconds=rng.choice([-1, 0, 0, 1])
        )

    def pick_student_id() -> int:
        return rng.choice([540, rng.randrange(500, 620), rng.randrange(500, 620)])

    forms = [
        make_form(
            i,
            _maybe_corrupt(make_student(pick_student_id(), rng), rng),
            pick_timestamp(),
        )
        for i in range(-20, 260)
    ]
    forms += [
        make_form(
            300,
            make_student(700, rng, gender="female", race="", age=99),
            pick_timestamp(),
        ),
        make_form(
            301,
            make_student(701, rng, gender="female", locale="Diploma", romantic=0),
            pick_timestamp(),
        ),
    ]
    gpas = [None, math.nan, math.inf, *(round(rng.uniform(1, 4), 2) for _ in range(25))]
    reports = [
        make_report(i, pick_student_id(), rng.choice(gpas), pick_timestamp())
        for i in range(-20, 220)
    ]
    reports.append(make_report(300, 999_999, 3.0, TERM_START + timedelta(days=100)))
    return forms + rng.choices(forms, k=20) + forms[-1:] * 150, reports + rng.choices(
        reports, k=60
    )


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    record = make_student(1, rng)
    raw_numbers = [
        "+7",
        "007",
        "-0",
        "16.5",
        "16.",
        ".5",
        "1e2",
        "1E+400",
        " 7",
        "7 ",
        "NaN",
        "Infinity",
        "93%",
    ]
    raw_numbers += [
        "1d",
        "0x1F",
        "٧",
        '"7"',
        '""',
        "-",
        ".",
        "2147483647",
        "2147483648",
        "9223372036854775808",
        "7\r",
    ]
    raw_strings = [
        'a"b',
        '"a"b',
        '"a',
        ' "a"',
        '"a""',
        '""""',
        '""',
        '"a,""b"",c"',
        "\\",
    ]
    raw_strings.append('"' + 'long, ""text"" ' * 3000 + '"')
    corrupted = [
        csv_line(record, **{column: raw})
        for column in ("student_id", "age", "gpa")
        for raw in raw_numbers
    ]
    corrupted += [csv_line(record, race=raw) for raw in raw_strings]
    corrupted += [
        "",
        "  ",
        "," * 22,
        HEADER,
        csv_line(record)[:40],
        csv_line(record) + ",extra",
        "# end of export",
    ]
    lines_by_file = {
        "export.csv": [
            HEADER,
            *(csv_line(make_student(n, rng)) for n in range(300)),
            *[csv_line(record)] * 200,
        ],
        "EXPORT.csv": [HEADER, *corrupted],
        "école 1/ä=b%20.csv": [
            csv_line(record),
            csv_line(make_student(2, rng, gpa=None)),
        ],
        "_blank_header.csv": ["", csv_line(record), ""],
        "header_only.csv": [HEADER],
        "": [HEADER, "nothing but this"],
    }
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all four tables in random order, with extreme IDs, constant columns, ties and heavily duplicated rows."""
    rng = random.Random(11)
    students, (forms, reports), lines = (
        _make_edge_case_students(rng),
        _make_edge_case_forms_and_reports(rng),
        _make_edge_case_lines(rng),
    )
    rows_by_table = {
        "students": students,
        "student_intake": forms,
        "gpa_reports": reports,
        "student_csv_lines": lines,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in TABLE_COLUMNS[table].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, n_files: int = 3, **rows_by_table: list[dict]) -> Path:
    """Write all four tables as directories of Parquet part files. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        for part in range(n_files):
            write_rows(
                folder / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows_by_table.get(table, [])[part::n_files],
            )
    return folder
