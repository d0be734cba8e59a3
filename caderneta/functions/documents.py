"""Strict JSON parsing against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from caderneta.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_RAW_ARRAY_TYPE = ArrayType(StringType())


def _matches_outer_type(text: Column, dtype: DataType) -> Column:
    return text.rlike(r"\A\s*\[" if isinstance(dtype, ArrayType) else r"\A\s*\{")


def _is_nested_array(dtype: DataType) -> bool:
    return isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, (ArrayType, StructType)
    )


def _parse_elements(raw_elements: Column, dtype: ArrayType) -> Column:
    return transform(
        raw_elements, lambda element: _parse_recursively(element, dtype.elementType)
    )


def _parse_recursively(text: Column, dtype: DataType) -> Column:
    """Read the elements of nested arrays as raw JSON strings, then parse each one independently."""
    if _is_nested_array(dtype):
        parsed = _parse_elements(
            from_json(text, _RAW_ARRAY_TYPE, _STRICT_JSON_OPTIONS), dtype
        )
    elif isinstance(dtype, StructType):
        array_types = {
            field.name: field.dataType
            for field in dtype
            if _is_nested_array(field.dataType)
        }
        shallow_schema = StructType(
            [
                StructField(f.name, _RAW_ARRAY_TYPE) if f.name in array_types else f
                for f in dtype
            ]
        )

        def parse_array_fields(row: Column) -> Column:
            parsed_arrays = {
                name: _parse_elements(row[name], array_types[name])
                for name in array_types
            }
            return struct(
                *[
                    parsed_arrays.get(name, row[name]).alias(name)
                    for name in dtype.names
                ]
            )

        parsed = let(
            from_json(text, shallow_schema, _STRICT_JSON_OPTIONS), parse_array_fields
        )
    else:
        parsed = from_json(text, dtype, _STRICT_JSON_OPTIONS)
    return when(_matches_outer_type(text, dtype), parsed)


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with an array or struct `schema`; return null if truncated, malformed or of the wrong outer type.

    A field or element of the wrong type becomes null without affecting other values. `from_json` would null out
    the enclosing array, so a document with a schema mismatch is parsed again element by element.

    `from_json` also tolerates invalid syntax inside a field and ignores trailing text. Only valid JSON parses
    both as the sole element of an array and as an object member, so both forms are checked.
    """
    dtype = DataType.fromDDL(schema)
    envelope = concat(lit('{"body":'), text, lit(',"complete":true}'))
    fast_path = from_json(
        envelope,
        f"body {schema}, complete boolean, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    fallback = when(
        from_json(envelope, "complete boolean", _STRICT_JSON_OPTIONS)["complete"],
        _parse_recursively(text, dtype),
    )
    parsed = let(
        fast_path,
        lambda row: when(
            row["misfit"].isNull() & row["complete"], row["body"]
        ).otherwise(fallback),
    )
    return when(
        _matches_outer_type(text, dtype)
        & (json_array_length(concat(lit("["), text, lit("]"))) == 1),
        parsed,
    )
