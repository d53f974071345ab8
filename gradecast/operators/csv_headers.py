"""Resolve columns from each export's header, so that exports with different layouts can be read together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import string_array_literal
from gradecast.functions.csv_fields import parse_header, split_raw_fields
from gradecast.sources.csv_files import ExportScan


def read_first_header(scan: ExportScan) -> list[str]:
    """Return the column names of the first export in file name order."""
    first_row = (
        scan.headers()
        .orderBy("file_name")
        .select(parse_header(F.col("header")))
        .first()
    )
    if not first_row or not first_row[0]:
        raise ValueError("the exports have no readable header")
    return first_row[0]


def align_lines_by_header(scan: ExportScan, names: Sequence[str]) -> DataFrame:
    """Return the lines with ``ordered_line``, which holds only the raw fields for ``names``, in that order.

    It is null for a line that does not match its header. Names with no exact match are matched ignoring case and
    punctuation, so TestScore_Math matches test_score_math. Raises ValueError if a header is missing a column.
    """
    header_names = parse_header(F.col("header"))
    positions = _header_positions(names, header_names)
    missing_columns = F.filter(
        string_array_literal(names), lambda _, i: positions[i].isNull()
    )
    if (
        invalid_header := scan.headers()
        .select("file_name", missing_columns.alias("lacking"))
        .filter(F.size("lacking") > 0)
        .first()
    ):
        raise ValueError(
            f"the header of {invalid_header.file_name} lacks {', '.join(invalid_header.lacking)}"
        )

    lines = scan.lines(
        n_fields=F.size(header_names),
        positions=F.when(header_names != string_array_literal(names), positions),
    )
    is_in_order = F.isnull("positions")
    projected_line = F.concat_ws(
        ",", *(F.col("fields")[F.col("positions")[i]] for i in range(len(names)))
    )
    ordered_line = F.when(is_in_order, F.col("raw_line")).when(
        F.size("fields") == F.col("n_fields"), projected_line
    )
    split_lines = lines.withColumn(
        "fields", F.when(~is_in_order, split_raw_fields(F.col("raw_line")))
    )
    return split_lines.withColumn("ordered_line", ordered_line).drop(
        "n_fields", "positions", "fields"
    )


def _header_positions(names: Sequence[str], header_names: Column) -> Column:
    """Return the 0-based header position of each name, or null if it is missing."""

    def normalize(name: Column) -> Column:
        return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))

    def find_position(name: Column) -> Column:
        candidates = F.array_position(header_names, name), F.array_position(
            F.transform(header_names, normalize), normalize(name)
        )
        return (F.coalesce(*map(F.nullifzero, candidates)) - 1).cast("int")

    return F.transform(string_array_literal(names), find_position)
