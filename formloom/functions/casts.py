"""Cast JSON values to column types. Invalid values return NULL instead of raising an error.

Spark's built-in casts are too permissive for form input (``1e3``, ``2024-1``, ``today``), so each
parser validates the string against a regex first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.values import bind, compact_json, text

NUMBER_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"
BOOLEAN_PATTERN = r"(?i)^ *(?:true|t|yes|y|1|false|f|no|n|0) *\z"
# A lookahead validates the time zone offset without including it in the match.
TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d"
    r"(?: *\z|[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?=(?:Z|[+-]\d\d:\d\d)? *\z))"
)


def as_number(written: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to a whole number."""
    return F.regexp_substr(written, F.lit(NUMBER_PATTERN)).try_cast("decimal(38,0)")


def as_boolean(written: Column) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0 as a boolean, ignoring case."""
    return F.regexp_substr(written, F.lit(BOOLEAN_PATTERN)).try_cast("boolean")


def as_timestamp(written: Column) -> Column:
    """Parse an ISO date with an optional time, dropping any UTC offset without converting."""
    return F.regexp_substr(written, F.lit(TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def as_date(written: Column) -> Column:
    """Parse an ISO date or timestamp as a date."""
    return as_timestamp(written).cast("date")


TEXT_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "varchar": lambda written: written,
    "number": as_number,
    "date": as_date,
    "boolean": as_boolean,
    "timestamp": as_timestamp,
}

_SCALAR_FIELD_TYPES = ("varchar", "number", "date", "boolean")


def cast_variant(value: Column, column_type: str) -> Column:
    """Cast a JSON value to the given column type."""
    return value if column_type == "variant" else TEXT_PARSERS[column_type](text(value))


def cell_text(cell: Column, column_type: str) -> Column:
    """Cast a typed cell to a string. Variant strings are returned unquoted."""
    return text(cell) if column_type == "variant" else cell.cast("string")


def show(cell: Column, column_type: str) -> Column:
    """Format a typed cell for display: variants as compact JSON, dates as YYYY-MM-DD."""
    return compact_json(cell) if column_type == "variant" else cell.cast("string")


def convert_cell(cell: Column, from_type: str, to_type: str) -> Column:
    """Convert a typed cell to another type using the JSON cast rules, treating dates as strings."""
    if from_type == to_type:
        return cell
    if to_type == "variant":
        return (cell.cast("string") if from_type == "date" else cell).cast("variant")
    return TEXT_PARSERS[to_type](cell_text(cell, from_type))


def typed_cell(answer: Column, column_type: Column) -> Column:
    """Cast an answer to a type that varies by row.

    Returns a struct with one field per field type, at most one of them non-null, plus an
    ``answered`` flag. This lets a single query plan cast the fields of all tenants.
    """

    def build_struct(written: Column) -> Column:
        return F.struct(
            *(
                F.when(column_type == name, TEXT_PARSERS[name](written)).alias(name)
                for name in _SCALAR_FIELD_TYPES
            ),
            F.when(column_type == "variant", answer).alias("variant"),
            answer.isNotNull().alias("answered"),
        )

    return bind(F.when(column_type != "variant", text(answer)), build_struct)


def _scalar_cell_text(cell: Column) -> Column:
    return F.coalesce(*(cell[name].cast("string") for name in _SCALAR_FIELD_TYPES))


def shown(cell: Column) -> Column:
    """Format the value of a :func:`typed_cell` struct the same way as :func:`show`."""
    return F.coalesce(_scalar_cell_text(cell), compact_json(cell["variant"]))


def has_value(cell: Column) -> Column:
    """Return whether a :func:`typed_cell` struct holds a non-null value."""
    return cell["variant"].isNotNull() | _scalar_cell_text(cell).isNotNull()


def is_cast_failure(cell: Column) -> Column:
    """Return whether a :func:`typed_cell` struct had an answer that failed to cast."""
    return cell["answered"] & ~has_value(cell)
