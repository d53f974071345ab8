"""Tests for the CSV line parser against a character-by-character reference. The corrupted lines are synthetic."""

import math
import random

import pytest

from gradecast.functions.csv_fields import parse_header
from gradecast.operators.csv_lines import infer_types_by_file, parse_lines
from tests.support.tables import assert_rows_equal

LINE_DDL = "raw_line string, is_header boolean"
COLUMNS = {
    "first": "string",
    "small": "int",
    "large": "bigint",
    "real": "double",
    "last": "string",
}
CHARACTERS = [
    '"',
    '"',
    ",",
    " ",
    "\t",
    "\r",
    "\\",
    "#",
    "'",
    "\0",
    "\ufeff",
    "\u2028",
    "\uffff",
    "a",
    "é",
    "😀",
    "7",
]
NUMBER_PARTS = [
    "+",
    "-",
    ".",
    "e",
    "E+",
    "0",
    "12",
    "400",
    "2147483647",
    "2147483648",
    "9223372036854775808",
    "d",
    " ",
]


def split(line: str) -> list[str] | None:
    """Split a CSV line into unquoted fields, or return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def parse_field(field: str, data_type: str) -> str | int | float | None:
    """Cast a field to ``data_type``, raising ValueError if it is invalid for that type."""
    if not field or data_type == "string":
        return field or None
    value = float(field) if data_type == "double" else int(field)
    limit = {"int": 2**31, "bigint": 2**63, "double": math.inf}[data_type]
    if set(field) - set("+-.eE0123456789") or not -limit - 1 < value < limit:
        raise ValueError(field)
    return value


def expected_parse_result(line: str) -> dict:
    rejected = {
        **dict.fromkeys(COLUMNS),
        "bad_column": None,
        "reason": "malformed",
        "status": "rejected",
    }
    fields, values = split(line), {}
    if fields is None or len(fields) != len(COLUMNS):
        return rejected
    for (name, data_type), field in zip(COLUMNS.items(), fields, strict=True):
        try:
            values[name] = parse_field(field, data_type)
        except ValueError:
            return rejected | {"bad_column": name, "reason": "bad_number"}
    return values | {"bad_column": None, "reason": None, "status": "loaded"}


def make_random_line(rng: random.Random) -> str:
    def make_field(data_type: str) -> str:
        tokens = (
            CHARACTERS
            if data_type == "string"
            else rng.choice([NUMBER_PARTS, "0123456789", "0123456789"])
        )
        text = "".join(rng.choices(tokens, k=rng.randrange(5)))
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.5 else text

    return ",".join(map(make_field, COLUMNS.values()))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    return sorted({make_random_line(rng) for _ in range(20_000)})


@pytest.fixture(scope="module")
def lines(spark, texts):
    return spark.createDataFrame([(text, False) for text in texts], LINE_DDL)


def test_parse_lines_matches_reference_parser(lines, texts):
    expected = [{"raw_line": text, **expected_parse_result(text)} for text in texts]
    assert {row["bad_column"] for row in expected} == {None, "small", "large", "real"}
    assert_rows_equal(parse_lines(lines, COLUMNS), expected, tolerance=0)


def test_parse_header_matches_reference_parser(lines, texts):
    assert dict(lines.select("raw_line", parse_header(lines.raw_line)).collect()) == {
        text: split(text) for text in texts
    }


def test_type_mismatches_correspond_to_bad_number_rejections(lines, texts):
    line_types_df = infer_types_by_file(
        lines.selectExpr("*", "raw_line AS file_name"), COLUMNS
    )
    mismatched_lines = {
        row.file_name for row in line_types_df.filter("n_misfits > 0").collect()
    }
    assert mismatched_lines == {
        text for text in texts if expected_parse_result(text)["reason"] == "bad_number"
    }


def test_internal_line_separator_does_not_truncate_records(spark):
    lines_df = spark.createDataFrame(
        [("a\uffffb,1,2,3,z", False), ('"a\uffffb",1,2,3,z', False)], LINE_DDL
    )
    actual = parse_lines(lines_df, COLUMNS).select("status", "first", "last").collect()
    assert actual == [("loaded", "a\uffffb", "z")] * 2
