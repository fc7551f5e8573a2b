"""Column expressions for JSON values stored in variant columns.

JSON null and missing keys both map to SQL NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

# Spark stores numbers in scientific notation as doubles and serializes them as 1000.0 or 1.0E10.
_DOUBLE_NOTATION_PATTERN = r"[0-9](\.0|E-?[0-9]+)([,\]}]|\z)"
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-0-9.E]++|[^-0-9"]++'
_MAX_DOUBLE_DECIMAL_PLACES = 340


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across branches or inside lambdas. ``func``
    should not reference columns by name: inside a lambda, a name resolves to an earlier alias in
    the same select if one matches.
    """
    return F.transform(F.array(value), func)[0]


def _may_contain_double(json: Column) -> Column:
    is_candidate = json.contains(".") & (json.contains(".0") | json.contains("E"))
    return is_candidate & json.rlike(_DOUBLE_NOTATION_PATTERN)


def _to_plain_decimal(number: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    padded = F.format_number(number.cast("double") + 0.0, _MAX_DOUBLE_DECIMAL_PLACES)
    return F.regexp_replace(padded, r",|\.?0+\z", "")


def _normalize_doubles(json: Column) -> Column:
    def rewrite(token: Column) -> Column:
        plain = _to_plain_decimal(token)
        return F.when(
            token.rlike(r"^-?[0-9.]*" + _DOUBLE_NOTATION_PATTERN), plain
        ).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(json, F.lit(_JSON_TOKEN), 0), rewrite), ""
    )


def canonicalize_json(json: Column) -> Column:
    """Normalize Spark-serialized JSON: numbers become plain decimals and null becomes NULL."""
    return bind(
        json,
        lambda json_str: F.when(
            _may_contain_double(json_str), _normalize_doubles(json_str)
        ).when(json_str != "null", json_str),
    )


def compact_json(value: Column) -> Column:
    """Serialize to canonical JSON: no whitespace, sorted keys, plain decimals, minimal escapes."""
    return canonicalize_json(F.to_json(value))


def text(value: Column) -> Column:
    """Return a string value unquoted, or any other value as compact JSON."""

    def to_text(variant: Column) -> Column:
        is_string = F.to_json(variant).startswith('"')
        return bind(
            variant.cast("string"),
            lambda value_str: F.when(
                _may_contain_double(value_str) & ~is_string,
                _normalize_doubles(value_str),
            ).otherwise(value_str),
        )

    return bind(value, to_text)


def is_present(value: Column) -> Column:
    """Return whether a value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_number(json: Column) -> Column:
    """Return whether a compact JSON string represents a number; false for NULL."""
    return F.coalesce(json.rlike("^-?[0-9]"), F.lit(False))


def json_type(value: Column) -> Column:
    """Return null, boolean, number, string, object or array, without serializing containers."""
    schema = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(F.try_variant_get(value, "$", "struct<>").isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<struct<>>").isNotNull(), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def json_order_key(json: Column) -> Column:
    """Build a string sort key from compact JSON.

    The order is false, true, numbers (numerically), strings, objects, arrays. To avoid losing
    precision, numbers are prefixed with the length of their integer part, and negative numbers
    have their digits inverted.
    """
    digits = F.replace(json, F.lit("-"))
    integer_length = F.length(F.substring_index(digits, ".", 1)).cast("string")
    magnitude_key = F.concat(F.lpad(integer_length, 3, "0"), digits)
    inverted_key = F.translate(magnitude_key, "0123456789", "9876543210")
    return (
        F.when(json.rlike("^[0-9]"), F.concat(F.lit("3"), magnitude_key))
        .when(json.startswith("-"), F.concat(F.lit("2"), inverted_key, F.lit("~")))
        .when(json.startswith('"'), F.concat(F.lit("4"), F.get_json_object(json, "$")))
        .when(json.startswith("{"), F.concat(F.lit("5"), json))
        .when(json.startswith("["), F.concat(F.lit("6"), json))
        .when(json == "false", "0")
        .when(json == "true", "1")
    )


def order_key(value: Column) -> Column:
    """Return a variant's :func:`json_order_key`, since variants cannot be compared or grouped."""
    return bind(compact_json(value), json_order_key)


def entries(value: Column, entry_type: str = "variant") -> Column:
    """Cast a value to an array, wrapping non-arrays. Entries that fail to cast become NULL."""
    return F.coalesce(
        F.try_variant_get(value, "$", f"array<{entry_type}>"),
        F.array(F.try_variant_get(value, "$", entry_type)),
    )


def _iter_string_fields(record: Column, dtype: DataType) -> Iterator[Column]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_string_fields(record[field.name], field.dataType)
    elif isinstance(dtype, StringType):
        yield record


def _schema_with_strings_as_variants(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        fields = (
            f"`{f.name}`:{_schema_with_strings_as_variants(f.dataType)}" for f in dtype
        )
        return f"struct<{','.join(fields)}>"
    return "variant" if isinstance(dtype, StringType) else dtype.simpleString()


def _cast_variants_to_strings(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        fields = (
            _cast_variants_to_strings(col[f.name], f.dataType).alias(f.name)
            for f in dtype
        )
        return F.when(col.isNotNull(), F.struct(*fields))
    return text(col) if isinstance(dtype, StringType) else col


def records(
    value: Column, ddl: str, reader: Callable[[Column, str], Column] = entries
) -> Column:
    """Parse a value's entries into structs whose fields are listed in ``ddl`` as ``name:type,...``.

    String fields, including nested ones, are formatted as by :func:`text`. Spark's built-in cast is
    much faster and gives the same result unless it serializes a double, so per-field conversion is
    only a fallback for that case. ``reader`` extracts the entries, like :func:`entries`.
    """
    schema = DataType.fromDDL(f"struct<{ddl}>")

    def parse_records(variant: Column) -> Column:
        def reparse_if_needed(parsed: Column) -> Column:
            use_fallback = F.exists(
                F.concat(*_iter_string_fields(parsed, schema)), _may_contain_double
            )
            raw_entries = reader(variant, _schema_with_strings_as_variants(schema))
            reparsed = F.transform(
                raw_entries, lambda x: _cast_variants_to_strings(x, schema)
            )
            return F.when(use_fallback, reparsed).otherwise(parsed)

        return bind(reader(variant, f"struct<{ddl}>"), reparse_if_needed)

    return bind(value, parse_records)


def item_texts(value: Column) -> Column:
    """Return a value's non-null entries as strings, preserving order and duplicates."""
    return F.array_compact(F.transform(entries(value), text))


def extract_reference_ids(value: Column) -> Column:
    """Extract the distinct ids from an array of objects or a single object."""
    return F.array_distinct(F.array_compact(records(value, "id:string")["id"]))
