"""Small test corpora built from a synthetic vocabulary."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caderneta.operators.execution import create_local_table

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprstv" for vowel in "aeiou"]
_WORDS = [
    "".join(random.Random(i).choices(_SYLLABLES, k=2 + i % 3)) for i in range(1500)
]

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = [
    "score",
    "spans",
    "ids",
    "key",
    "doc",
    "id",
    "node",
    "label",
    "n_tokens",
    "stays",
    "_0",
    "a.b",
]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÀÉ İ ß ΟΔΟΣ 漢字，かな 😀 e\u0301 \u0301x",
    "a\u00a0 b\u2003  c\x0bd\x1fe\x85 f\x00g",
    "It's 1,234.50 -- they'll  pay.\n\n\nEnd.  ",
    "before<|endoftext|>after <|endoftext|> ## #",
    "z" * 3000,
    prose(0, 30_000),
]


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return rows for `extra_texts` (ids from 0), then the edge-case texts, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*extra_texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (9000, prose(9000)),
        (9000, prose(9000)),
        (9000, prose(9001)),
        (None, prose(9002)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(
        create_local_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using naive set merging."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
