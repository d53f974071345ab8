"""Parse, infer types for and profile the lines of CSV exports with headers.

The input is any DataFrame with ``raw_line`` and ``is_header``. A data line is neither a header nor empty; it is
well-formed if it has one properly quoted field per column. Fields map to columns by position and are read from
``ordered_line`` if that column exists (see ``csv_headers``), or from ``raw_line`` otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradecast.functions import csv_fields
from gradecast.functions.columns import column, alias_columns, string_array_literal
from gradecast.functions.csv_fields import MALFORMED, NO_FAULT
from gradecast.operators.reshape import (
    lookup_by_column_position,
    column_name,
    append_null_row,
)

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"


def has_status(status: str) -> Column:
    return F.col("status") == status


def _is_data_line() -> Column:
    return ~F.col("is_header") & (F.col("raw_line") != "")


def _line_column(lines: DataFrame) -> Column:
    return F.col("ordered_line" if "ordered_line" in lines.columns else "raw_line")


def parse_lines(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each line against ``schema`` (column name to type), adding its typed values and validation status.

    ``status`` is 'loaded', 'rejected', or 'skipped' for headers and empty lines. A rejected line has the ``reason``
    'malformed' or 'bad_number'; for the latter, ``bad_column`` names the first invalid column.
    """
    line = _line_column(lines)
    error_code = F.col("_fault")
    status_columns = {
        "bad_column": F.get(string_array_literal(schema), error_code - 1),
        "reason": F.when(error_code == MALFORMED, "malformed").when(
            error_code != NO_FAULT, "bad_number"
        ),
        "status": F.when(~_is_data_line(), SKIPPED)
        .when(error_code == NO_FAULT, LOADED)
        .otherwise(REJECTED),
    }
    validated = lines.withColumn(
        "_fault",
        F.when(
            _is_data_line(), csv_fields.line_error_code(line, list(schema.values()))
        ),
    )
    parsed = validated.withColumn(
        "_record",
        F.when(error_code == NO_FAULT, csv_fields.parse_typed_record(line, schema)),
    )
    return (
        _flatten_record(parsed)
        .withColumns(status_columns)
        .drop("_fault", "is_header", "ordered_line")
    )


def _flatten_record(df: DataFrame) -> DataFrame:
    return df.select("*", "_record.*").drop("_record")


def prepare_for_storage(parsed_lines: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for successfully loaded lines.

    Writing the result partitioned by status produces both the typed table and the quarantine from a single parse.
    """
    return parsed_lines.withColumn(
        "raw_line", F.when(~has_status(LOADED), F.col("raw_line"))
    )


def get_storage_schema(schema: Mapping[str, str]) -> dict[str, str]:
    """Return the output schema of ``prepare_for_storage``, given the schema of the lines and their parsed values."""
    return {**schema, "bad_column": "string", "reason": "string", "status": "string"}


def get_loaded_rows(stored_lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return ``file_name`` and the typed columns for successfully loaded lines."""
    return stored_lines.filter(has_status(LOADED)).select(
        "file_name", *map(column, schema)
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return rejected lines with the details needed to fix them. Requires ``line_no``; see ``with_line_numbers``."""
    return parsed_lines.filter(has_status(REJECTED)).select(
        "file_name", "line_no", "reason", "bad_column", "raw_line"
    )


def with_line_numbers(stored_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to stored lines from a stream, using the cumulative line count of preceding blocks."""
    segment_keys = ["file_name", "from_line"]
    block_keys = [*segment_keys, "block_start"]
    preceding_blocks = (
        Window.partitionBy(*segment_keys)
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        stored_lines.groupBy(*block_keys)
        .count()
        .select(*block_keys, F.sum("count").over(preceding_blocks).alias("_offset"))
    )
    line_no = F.col("from_line") + F.zeroifnull("_offset") + F.col("block_row")
    return (
        stored_lines.join(offsets, block_keys)
        .withColumn("line_no", line_no)
        .drop("_offset")
    )


def _explode_fields(
    lines: DataFrame, n_columns: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode lines into (``keep``..., is_well_formed, position, field, width).

    Header, empty and malformed lines produce null fields, so their groups still appear in aggregations.
    """
    line = _line_column(lines)
    record = F.when(
        _is_data_line() & csv_fields.is_well_formed(line, n_columns),
        csv_fields.parse_string_record(line, n_columns),
    )
    return (
        lines.select(*keep, record.alias("record"))
        .select(
            *keep,
            F.isnotnull("record").alias("is_well_formed"),
            F.array("record.*").alias("fields"),
        )
        .select(
            *keep,
            "is_well_formed",
            F.posexplode_outer("fields").alias("position", "field"),
        )
        .withColumn("width", csv_fields.infer_type_rank(F.col("field")))
    )


def _inferred_type() -> Column:
    """Return the widest type required by any field, defaulting to string for columns with no values."""
    return string_array_literal(csv_fields.TYPE_WIDENING_ORDER)[
        F.coalesce(F.max("width"), F.lit(csv_fields.STRING))
    ]


def infer_types(lines: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type for each named column that fits its values in all well-formed lines."""
    fields = _explode_fields(append_null_row(lines), len(names))
    types = dict(fields.groupBy("position").agg(_inferred_type()).collect())
    return {name: types[position] for position, name in enumerate(names)}


def parse_with_inferred_schema(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse all well-formed data lines into the named columns, using the types from ``infer_types``."""
    line = _line_column(lines)
    well_formed = lines.filter(
        _is_data_line() & csv_fields.is_well_formed(line, len(names))
    )
    return _flatten_record(
        well_formed.select(
            csv_fields.parse_typed_record(line, infer_types(lines, names)).alias(
                "_record"
            )
        )
    )


def infer_types_by_file(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return the inferred type, non-null count and number of declared-type mismatches per file and column."""
    declared_rank = lookup_by_column_position(csv_fields.type_ranks(schema.values()))
    aggregations = {
        "data_type": _inferred_type(),
        "n_values": F.count("field"),
        "n_misfits": F.count_if(
            csv_fields.is_type_mismatch(F.col("field"), F.col("width"), declared_rank)
        ),
    }
    fields = _explode_fields(lines, len(schema), keep=["file_name"])
    file_stats = fields.groupBy("file_name", "position").agg(
        *alias_columns(aggregations)
    )
    return file_stats.select("file_name", column_name(schema), *aggregations)


def profile_sample(
    lines: DataFrame, names: Sequence[str], in_sample: Column, timestamps: bool = False
) -> DataFrame:
    """Return each column's 1-based position, inferred type, and null and row counts for lines matching ``in_sample``.

    Types are inferred from all well-formed lines, not just the sample. Inference and profiling share a single pass.
    """
    is_valid_sample = F.col("is_well_formed") & F.col("in_sample")
    data_type = _inferred_type()
    if timestamps:
        is_timestamp = F.when(
            F.isnotnull("field"), csv_fields.is_timestamp(F.col("field"))
        )
        data_type = F.when(F.bool_and(is_timestamp), "timestamp").otherwise(data_type)
    aggregations = {
        "data_type": data_type,
        "null_count": F.count_if(is_valid_sample & F.isnull("field")),
        "total_rows": F.count_if(is_valid_sample),
    }
    flagged_lines = append_null_row(lines.withColumn("in_sample", in_sample))
    column_stats = (
        _explode_fields(flagged_lines, len(names), keep=["in_sample"])
        .groupBy("position")
        .agg(*alias_columns(aggregations))
    )
    return column_stats.orderBy("position").select(
        column_name(names), (F.col("position") + 1).alias("position"), *aggregations
    )
