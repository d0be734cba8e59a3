"""Text cleaning with Unicode-aware handling of whitespace and accents."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
    xxhash64,
)

_MAX_SPACE_CODE_POINT = 0x3000
_WHITE_SPACE = " \t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x80, _MAX_SPACE_CODE_POINT + 1))
    if unicodedata.category(char).startswith("Z")
)

# Maps each precomposed Latin letter to its unaccented ASCII base letter.
_MAX_ACCENTED_CODE_POINT = 0x212B
_ACCENTED_TO_BASE = {
    char: base
    for char in map(chr, range(0x80, _MAX_ACCENTED_CODE_POINT + 1))
    if (base := unicodedata.normalize("NFD", char)[0]).isascii() and base.isalpha()
}


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including non-breaking spaces and line breaks."""
    return btrim(text, lit(_WHITE_SPACE))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the lowercased text contains any of the lowercase `keywords`. Matching is accent-sensitive."""
    lowercased = lower(text)
    return reduce(or_, (lowercased.contains(keyword) for keyword in keywords))


def label_by_keyword(
    text: Column, keywords_by_label: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the first label with a keyword that occurs in the text, or `default` if none match."""
    matches = [
        when(contains_any(text, keywords), label)
        for label, keywords in keywords_by_label.items()
    ]
    return coalesce(*matches, lit(default))


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map; return null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def title_case(text: Column) -> Column:
    """Uppercase each letter not preceded by another letter and lowercase the rest, as in Olho-D'Água."""
    words = split(text, r"(?<!\p{L})(?=\p{L})")
    capitalized = transform(
        words,
        lambda word: concat(upper(left(word, lit(1))), lower(substr(word, lit(2)))),
    )
    return array_join(capitalized, "")


def remove_accents(text: Column) -> Column:
    """Remove accents, handling both precomposed letters and combining marks."""
    return translate(
        regexp_replace(text, r"\p{M}", ""),
        "".join(_ACCENTED_TO_BASE),
        "".join(_ACCENTED_TO_BASE.values()),
    )


def fold_name(text: Column) -> Column:
    """Normalize a name to unaccented uppercase letters and digits, with single spaces between words."""
    return trim(regexp_replace(upper(remove_accents(text)), "[^A-Z0-9]+", " "))


def to_partition_name(text: Column) -> Column:
    """Convert any text to a short ASCII partition directory name; simple lowercase names are unchanged."""
    slug = left(regexp_replace(lower(text), "[^a-z0-9_]+", "_"), lit(40))
    return when(text.rlike(r"\A[a-z][a-z0-9_]{0,59}\z"), text).otherwise(
        concat(lit("x-"), slug, lit("-"), F.hex(xxhash64(text)))
    )
