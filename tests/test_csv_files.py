"""Tests for jobs that read and write CSV files on disk. The corrupted lines are synthetic."""

import math
import re
from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest

from gradecast.plans import exports, exports_sql
from gradecast.plans.exports import HEADER_LAYOUT, POSITIONAL_LAYOUT
from gradecast.plans.study import draw_sample
from gradecast.sources.csv_files import MIB, read_export, write_export
from gradecast.sources.tables import STUDENT_COLUMNS
from tests.support import made_up
from tests.support.made_up import HEADER, csv_line
from tests.support.tables import Tables, assert_rows_equal


def write_file(path: Path, lines: list[str], line_sep: str = "\n") -> int:
    path.parent.mkdir(parents=True, exist_ok=True)
    return path.write_bytes("".join(line + line_sep for line in lines).encode())


@pytest.fixture(scope="module")
def splitting_session(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_load_preserves_values_and_skips_only_first_line(splitting_session, tmp_path):
    records = [
        {**row, "parental_education": row["parental_education"] or None}
        for row in made_up.make_students(400)
    ]
    lines = list(map(csv_line, records))
    write_file(tmp_path / "in" / "term 1" / "100%+.csv", [HEADER, *lines[:300]])
    write_file(
        tmp_path / "in" / "big" / "from_line=1" / "a", [lines[0], *lines[300:350]]
    )
    write_file(
        tmp_path / "in" / "big" / "from_line=52" / "b", [*lines[350:], "", HEADER]
    )

    loaded_df = exports.load_exports(
        splitting_session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        POSITIONAL_LAYOUT,
    )
    file_names = ["term 1/100%+.csv"] * 300 + ["big"] * 100
    assert_rows_equal(
        loaded_df,
        [
            {"file_name": name, **row}
            for name, row in zip(file_names, records, strict=True)
        ],
    )
    quarantine_df = exports.read_quarantined_lines(
        splitting_session, str(tmp_path / "out")
    )
    assert quarantine_df.collect() == [("big", 103, "bad_number", "student_id", HEADER)]


def test_quarantine_preserves_line_numbers_across_partitions(
    splitting_session, odd_tables, tmp_path
):
    lines = [
        row
        for row in odd_tables.rows("student_csv_lines")
        if row["file_name"].lower() == "export.csv"
    ]
    lines_by_file = defaultdict(list)
    for row in sorted(lines, key=lambda row: row["line_no"]):
        lines_by_file[row["file_name"]].append(row["raw_line"])
    for name, content in lines_by_file.items():
        write_file(tmp_path / "in" / name, content)

    exports.load_exports(
        splitting_session,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        POSITIONAL_LAYOUT,
    )
    archive = Tables(
        made_up.write_tables(tmp_path / "archive", student_csv_lines=lines)
    )
    expected = archive.query(exports_sql.REJECTED_LINES)
    assert_rows_equal(
        exports.read_quarantined_lines(splitting_session, str(tmp_path / "out")),
        expected,
    )


def test_reports_export_size_and_sample_fraction(spark, tmp_path):
    file_names = ["a.csv", "b/from_line=1/x", "b/from_line=3/x"]
    n_bytes = sum(write_file(tmp_path / name, ["é" * 500, ""]) for name in file_names)
    assert exports.report_export_size(spark, str(tmp_path)).collect() == [
        (2, n_bytes, n_bytes / MIB, 1.0)
    ]
    assert (
        exports.report_export_size(spark, str(tmp_path), budget_mib=n_bytes / MIB / 2)
        .first()
        .sample_fraction
        == 0.5
    )
    assert exports.report_export_size(spark, str(tmp_path / "missing")).collect() == [
        (None, 160 * MIB, 160.0, 0.25)
    ]


def test_profile_infers_types_from_all_lines_and_counts_from_sample(
    splitting_session, tmp_path
):
    record = made_up.make_students(1)[0]
    lines = [csv_line(record, locale="")] * 3000 + [
        csv_line(record, locale="", gpa="")
    ] * 1000
    lines += [csv_line(record, locale="", age="16.5", grade="NA"), "cut,off"]
    n_bytes = write_file(tmp_path / "export.csv", [HEADER, *lines])

    def collect_profile() -> dict:
        profile_df = exports.profile_exports(
            splitting_session,
            str(tmp_path / "export.csv"),
            budget_mib=n_bytes / MIB / 4,
        )
        return {row.column_name: row for row in profile_df.collect()}

    profile = collect_profile()
    assert profile == collect_profile()
    assert list(profile) == list(STUDENT_COLUMNS)
    assert {name: row.data_type for name, row in profile.items()} == {
        **STUDENT_COLUMNS,
        "student_id": "int",
        "age": "double",
        "grade": "string",
    }
    assert profile["gpa"].sample_fraction == 0.25
    assert (
        profile["locale"].null_count
        == profile["gpa"].total_rows
        == pytest.approx(1000, abs=5 * math.sqrt(750))
    )
    assert profile["gpa"].null_count == pytest.approx(250, abs=5 * math.sqrt(188))


def test_export_round_trips_values_and_overwrites_on_rerun(spark, tmp_path):
    texts = [
        *made_up.EDGE_CASE_STRINGS,
        None,
        " ",
        "\t",
        '"',
        '""',
        '"a"',
        '\\"',
        "a\\",
        "\\N",
        "#",
        "\ufeffa",
    ]
    texts += [
        "a\0b",
        "\0",
        "\n",
        "\r",
        "a\r\nb",
        "a\n\n",
        '",\n"',
        "\u2028",
        "x" * 100_000,
    ]
    texts += map("".join, product('",\0\n a', repeat=3))
    numbers = [math.inf, -math.inf, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, None]
    records = [
        {"first": text, "number": numbers[n % len(numbers)], "last": text}
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(records, "first string, number double, last string")
    write_export(df.limit(2), str(tmp_path))
    export_dir = write_export(df.coalesce(2), str(tmp_path))
    assert all(
        file.read_text().startswith("first,number,last\n")
        for file in Path(export_dir).glob("*.csv")
    )
    assert_rows_equal(
        read_export(spark, str(tmp_path), df.schema), records, tolerance=0
    )


def test_latest_clean_export_can_be_reloaded(spark, tmp_path):
    records = [
        {**row, "parental_education": "Degree"} for row in made_up.make_students(60)
    ]
    for name, rows in {"earlier": records[:10], "later": records}.items():
        exports.clean_csv_export(
            spark,
            str(made_up.write_tables(tmp_path / name, students=rows)),
            str(tmp_path),
        )
    loaded_df = exports.load_exports(
        spark, f"{tmp_path}/clean_students_csv", layout=POSITIONAL_LAYOUT
    )
    assert_rows_equal(loaded_df.drop("file_name"), records)


def test_loads_arbitrary_csv_with_inferred_schema(spark, tmp_path):
    lines = [
        "Id,Big.Id,Score,Grade,Unused",
        '1,7,"2",9,',
        "+2,3000000000,.5,NA,",
        "3,cut off",
        ",,1e2,,",
    ]
    write_file(tmp_path / "any.csv", lines)
    loaded_df = exports.load_exports_with_inferred_schema(
        spark, str(tmp_path / "any.csv")
    )
    expected_types = ["int", "bigint", "double", "string", "string"]
    assert loaded_df.dtypes == list(
        zip(lines[0].split(","), expected_types, strict=True)
    )
    expected = {
        (1, 7, 2.0, "9", None),
        (2, 3_000_000_000, 0.5, "NA", None),
        (None, None, 100.0, None, None),
    }
    assert set(loaded_df.collect()) == expected


def test_sample_splits_and_folds_are_independent_of_partitioning(
    spark, tmp_path, capsys
):
    write_file(
        tmp_path / "all.csv", [HEADER, *map(csv_line, made_up.make_students(1500))]
    )
    samples, partition_counts = [], set()
    for max_partition_bytes in (7_001, 40_000, 10**9):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        lines_df = POSITIONAL_LAYOUT.read_lines(session, str(tmp_path))
        assert lines_df.filter(
            "line_no > 1 AND NOT startswith(raw_line, concat(line_no - 1, ','))"
        ).isEmpty()
        partition_counts.add(lines_df.rdd.getNumPartitions())
        samples.append(
            set(draw_sample(lines_df, POSITIONAL_LAYOUT, 0.5, seed=7).collect())
        )
    assert len(partition_counts) == 3 and samples[0] == samples[1] == samples[2]

    draw_sample(
        HEADER_LAYOUT.read_lines(spark, str(tmp_path)), HEADER_LAYOUT, 1.0, seed=7
    ).explain()
    assert not re.search("Python|Arrow|Exchange hash", capsys.readouterr().out)


def test_resolves_columns_from_each_file_header(splitting_session, tmp_path, caplog):
    records = [
        {**row, "race": "A", "parental_education": "B"}
        for row in made_up.make_students(300)
    ]
    study_columns = list(HEADER_LAYOUT.columns)
    layouts = {"a": (study_columns, "\r\n"), "b": ([*reversed(STUDENT_COLUMNS)], "\n")}
    layouts["c"] = (["note", *sorted(study_columns)], "\r\n")
    for name, (columns, line_sep) in layouts.items():
        rows = [
            {**row, "note": '"x, y"', "school_id": "none"}
            for row in (*records, records[0] | {"age": 16.5})
        ]
        lines = [",".join(str(row[column]) for column in columns) for row in rows]
        write_file(
            tmp_path / "in" / name,
            [",".join(columns).replace("gpa", '"GPA"'), *lines, "", "cut,off"],
            line_sep,
        )

    with caplog.at_level("INFO", "gradecast"):
        loaded_df = exports.load_exports(
            splitting_session, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_rows_equal(
        loaded_df.drop("file_name"),
        [{column: row[column] for column in study_columns} for row in records] * 3,
    )
    assert "900 lines loaded, 6 refused" in caplog.text
    quarantined_rows = exports.read_quarantined_lines(
        splitting_session, f"{tmp_path}/out"
    ).collect()
    assert {row[1:4] for row in quarantined_rows} == {
        (302, "bad_number", "age"),
        (304, "malformed", None),
    }

    write_file(tmp_path / "in" / "d", [HEADER.replace("race,", "")])
    with pytest.raises(ValueError, match="the header of d lacks race"):
        exports.load_exports(splitting_session, f"{tmp_path}/in")


def test_profiles_arbitrary_dataset_by_header(spark, tmp_path):
    timestamp = "2024-01-31 23:59:59.000000"
    write_file(
        tmp_path / "a",
        [
            'at,"a,b",n,odd',
            f"{timestamp},1.5,,{timestamp}",
            ",2,7,2024-02-31 00:00:00.000000",
        ],
        "\r\n",
    )
    write_file(tmp_path / "b", ['n,odd,"a,b",at', f"3000000000,,,{timestamp}"])
    assert exports.profile_exports(spark, str(tmp_path)).drop(
        "sample_fraction"
    ).collect() == [
        ("at", 1, "timestamp", 1, 3),
        ("a,b", 2, "double", 1, 3),
        ("n", 3, "bigint", 1, 3),
        ("odd", 4, "string", 1, 3),
    ]
