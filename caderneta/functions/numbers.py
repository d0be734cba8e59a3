"""Parse numeric strings in Brazilian or international format.

A plain cast would accept 'nan', 'Infinity' and '5.4d', so every parser first validates the text against a pattern.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_divide,
    try_multiply,
    when,
)

# Accepted number patterns, from the strictest to the most lenient.
UNSIGNED = r"[0-9]++(?:\.[0-9]+)?"
POSITIVE = rf"(?=[0.]*+[1-9]){UNSIGNED}"
SIGNED = r"[+-]?(?:[0-9]++(?:\.[0-9]*)?|\.[0-9]+)"
SCIENTIFIC = rf"{SIGNED}(?:[eE][+-]?[0-9]+)?"

_CURRENCY_AND_SPACE = r"(?U)[R$\s]"


def parse_number(text: Column, pattern: str = SIGNED) -> Column:
    """Parse text matching `pattern` as a finite double, ignoring surrounding whitespace; otherwise return null.

    `text` is referenced only once. With a CASE around a cast, the optimizer would duplicate any upstream
    cleaning expression for each reference.
    """
    parsed = regexp_extract_all(text, lit(rf"(?U)\A\s*+({pattern})\s*+\z"), 1).cast(
        "array<double>"
    )
    return get(array_remove(array_remove(parsed, math.inf), -math.inf), 0)


def parse_decimal_comma(text: Column, pattern: str = SIGNED) -> Column:
    """Parse a number with a decimal comma or point: '0,862' and '0.862' both give 0.862."""
    return parse_number(replace(text, lit(","), lit(".")), pattern)


def parse_sheet_price(text: Column) -> Column:
    """Parse a fuel sheet price such as 'R$ 5,49'. Sheets have no thousands separator, so '1.234,56' gives null."""
    return parse_decimal_comma(
        regexp_replace(text, _CURRENCY_AND_SPACE, ""), SCIENTIFIC
    )


def parse_quoted_price(text: Column) -> Column:
    """Parse a positive scraped price. If it has a comma, dots are thousands separators: 'R$ 1.234,56' is 1234.56."""
    without_separators = when(text.contains(","), replace(text, lit("."))).otherwise(
        text
    )
    return parse_decimal_comma(
        regexp_replace(without_separators, _CURRENCY_AND_SPACE, ""), POSITIVE
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is greater than 0, otherwise null."""
    return when(value > 0, value)
