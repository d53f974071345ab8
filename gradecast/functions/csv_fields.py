"""Strict validation and parsing of CSV lines, fields and numbers.

Spark's CSV parser repairs misplaced quotes and accepts padded numbers, 'NaN' and '1d'. Deciding which lines to send
back to a school requires exact format checks, so lines are validated with regexes first and only valid ones are parsed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradecast.functions.numeric import is_finite
from gradecast.functions.sql import ddl

# Column types from narrowest to widest. A type's rank is its index in this tuple.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")
INT, BIGINT, DOUBLE, STRING = range(len(TYPE_WIDENING_ORDER))

NO_FAULT, MALFORMED = 0, -1

# Make Spark's parser unescape doubled quotes. Without the second option it treats NUL characters as escapes.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers match fields of any length without backtracking.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
)

# Common number formats with too few digits to overflow their type.
_FAST_PATH_NUMBER_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
}


def is_well_formed(line: Column, n_fields: int) -> Column:
    """Check that the line has exactly ``n_fields`` fields and valid quoting."""
    return _matches_field_patterns(line, [_FIELD_PATTERN] * n_fields)


def line_error_code(line: Column, types: Sequence[str]) -> Column:
    """Return ``NO_FAULT``, ``MALFORMED``, or the 1-based index of the first field with a type mismatch.

    A single fast-path regex accepts nearly every line. Only the remaining lines are validated field by field.
    """
    return (
        F.when(
            _matches_field_patterns(line, map(_fast_path_field_pattern, types)),
            NO_FAULT,
        )
        .when(is_well_formed(line, len(types)), _find_first_type_mismatch(line, types))
        .otherwise(MALFORMED)
    )


def parse_typed_record(line: Column, column_types: Mapping[str, str]) -> Column:
    """Parse a valid line into a struct defined by ``column_types`` (name to type). Empty fields become null.

    Spark's parser treats an unquoted U+FFFF noncharacter as the end of the line, so lines containing one have all
    their fields quoted first.
    """
    quoted_line = F.regexp_replace(
        F.concat(F.lit(","), line),
        rf'\G,(?:"({_QUOTED_TEXT})"|({_PLAIN_TEXT}))',
        ',"$1$2"',
    )
    safe_line = F.when(
        line.contains("\uffff"), F.substr(quoted_line, F.lit(2))
    ).otherwise(line)
    return F.from_csv(safe_line, ddl(column_types), QUOTE_ESCAPE_OPTIONS)


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if the quoting is invalid."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"\G,({_FIELD_PATTERN})"), 1
    )
    return F.when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def parse_header(header: Column) -> Column:
    """Parse the column names from a header line. Return null if the quoting is invalid."""
    return F.transform(
        split_raw_fields(header),
        lambda field: F.regexp_replace(field, r'\A"|"\z|(")"', "$1"),
    )


def is_timestamp(field: Column) -> Column:
    """Whether a text field is a moment that is written like 2024-01-31 23:59:59.000000."""
    return field.rlike(_TIMESTAMP_PATTERN) & field.try_cast("timestamp_ntz").isNotNull()


def parse_string_record(line: Column, n_fields: int) -> Column:
    """Parse a well-formed line into a struct of unquoted string fields named by 0-based position."""
    return parse_typed_record(
        line, {str(position): "string" for position in range(n_fields)}
    )


def type_ranks(types: Iterable[str]) -> Column:
    """Return an array literal of each type's index in ``TYPE_WIDENING_ORDER``."""
    return F.lit([TYPE_WIDENING_ORDER.index(data_type) for data_type in types])


def infer_type_rank(field: Column) -> Column:
    """Return the rank of the narrowest type that can represent a string field, or null for a null field."""
    bigint_value = field.try_cast("bigint")
    integer_rank = (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), INT)
        .when(bigint_value.isNotNull(), BIGINT)
        .otherwise(DOUBLE)
    )
    return (
        F.when(field.rlike(_INTEGER_PATTERN), integer_rank)
        .when(field.rlike(_DECIMAL_PATTERN), DOUBLE)
        .when(field.isNotNull(), STRING)
    )


def is_type_mismatch(
    field: Column, inferred_rank: Column, declared_rank: Column
) -> Column:
    """Check whether a field needs a wider type than declared (e.g. 16.5 in an int column) or overflows a double."""
    overflows = (
        (inferred_rank == DOUBLE)
        & (declared_rank == DOUBLE)
        & ~is_finite(field.try_cast("double"))
    )
    return (inferred_rank > declared_rank) | overflows


def _matches_field_patterns(line: Column, field_patterns: Iterable[str]) -> Column:
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def _fast_path_field_pattern(data_type: str) -> str:
    if data_type not in TYPE_WIDENING_ORDER:
        raise ValueError(
            f"a CSV column is one of {', '.join(TYPE_WIDENING_ORDER)}, got {data_type!r}"
        )
    number_pattern = _FAST_PATH_NUMBER_PATTERNS.get(data_type)
    return (
        f'(?:{number_pattern}|"{number_pattern}"|""|)'
        if number_pattern
        else _FIELD_PATTERN
    )


def _find_first_type_mismatch(line: Column, types: Sequence[str]) -> Column:
    def flag_mismatches(record: Column) -> Column:
        fields = F.array(*(record[str(position)] for position in range(len(types))))
        return F.zip_with(
            fields,
            type_ranks(types),
            lambda field, rank: is_type_mismatch(field, infer_type_rank(field), rank),
        )

    # Bind the record to a lambda variable so it is parsed once rather than once per field.
    mismatch_flags = F.transform(
        F.array(parse_string_record(line, len(types))), flag_mismatches
    )[0]
    return F.array_position(mismatch_flags, True).cast("int")
