"""Decode HTML5 character references in the JVM."""

from __future__ import annotations

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import array_join, call_function, expr, split, when


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_named_entity_sql(names: list[str], pattern: str) -> str:
    """Build SQL that decodes `piece` if it starts with one of `names` (matched by `pattern`), else returns null.

    The lookup table is a single string searched from the end, so Latin-1 characters are placed last.
    """
    lookup_table = "".join(
        f"\x01&{name}={html5[name]}"
        for name in sorted(names, key=html5.get, reverse=True)
    )
    lookup_sql = f"substring_index(substring_index({_quote_sql_literal(lookup_table)}, reference || '=', -1), chr(1), 1)"
    return f"""get(transform(regexp_extract_all(piece, r'\\A&(?:{pattern})', 0), reference ->
        get(array_remove(array({lookup_sql}), ''), 0) || substr(piece, length(reference) + 1)), 0)"""


# Legacy entities are recognized without a trailing semicolon, even when followed by more letters.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_WINDOWS_1252 = "".join(html.unescape(f"&#{code};") for code in range(128, 160))

# Eight significant digits already exceed the Unicode range, so any further digits can be ignored.
_NUMERIC_ENTITY_SQL = rf"""get(transform(
    concat(
        transform(regexp_extract_all(piece, r'\A&#0*([0-9]{{1,8}})'), digits -> bigint(digits)),
        transform(regexp_extract_all(piece, r'(?i)\A&#x0*([0-9a-f]{{1,8}})'), digits -> bigint(conv(digits, 16, 10)))),
    code -> CASE
        WHEN code = 0 OR code BETWEEN {0xD800} AND {0xDFFF} OR code > {0x10FFFF} THEN '�'
        WHEN code BETWEEN 128 AND 159 THEN substr({_quote_sql_literal(_WINDOWS_1252)}, int(code) - 127, 1)
        ELSE regexp_replace(
            decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32'),
            r'[\x01-\x08\x0B\x0E-\x1F\x7F\p{{IsNoncharacter_Code_Point}}]', '')
        END || regexp_replace(piece, r'(?i)\A&#(x[0-9a-f]+|[0-9]+);?', '')), 0)"""

_DECODE_ENTITY_SQL = f"""piece -> coalesce(
    {_build_named_entity_sql([name for name in html5 if name.endswith(";")], "[A-Za-z0-9]++;")},
    {_NUMERIC_ENTITY_SQL},
    {_build_named_entity_sql(_LEGACY_ENTITY_NAMES, "|".join(_LEGACY_ENTITY_NAMES))},
    piece)"""


def decode_entities(text: Column) -> Column:
    """Decode character references such as '&amp;', '&ordm' and '&#x27;', each one independently."""
    decoded = call_function("transform", split(text, "(?=&)"), expr(_DECODE_ENTITY_SQL))
    return when(text.contains("&"), array_join(decoded, "")).otherwise(text)
