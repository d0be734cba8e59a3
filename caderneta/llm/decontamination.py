"""Benchmark contamination detection that tolerates substituted numbers, names and units.

Documents and benchmark items are normalised to templates, split into n-gram windows and joined on the window
hash. A bounded-size Bloom filter drops most document windows before the join. Matching windows are then aligned
word by word into passages. A passage is flagged if it is long enough and fills its template slots consistently:
values repeated in the item are also repeated in the document, and distinct names remain distinct.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    lag,
    lit,
    row_number,
    shiftrightunsigned,
    size,
)
from pyspark.sql.types import StructType

from caderneta.llm.batches import Batches, Columns, chunks, map_batches, sanitize_text
from caderneta.llm.ragged import matrix_to_list_array
from caderneta.llm.rows import document_key, join_document_results, salt_by
from caderneta.llm.templates import LITERAL, NAME, Templates
from caderneta.operators.execution import materialize_with_size, materialize
from caderneta.operators.lookups import join_lookup

# The Bloom filter uses 64 bits per benchmark window, up to 32 MB. Hitting the cap only adds false positives.
_MAX_BLOOM_FILTER_BITS = 2**28
_PROBE_SHIFTS = (36, 24, 12, 0)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging contamination. Lengths are in words."""

    window: int = 8
    # Items shorter than `window` form a single window. Items below this minimum are too generic and are skipped.
    shortest_item: int = 5
    least_literal_share: float = 0.5
    # A passage must match at least this many words, or at least this fraction of its item.
    least_words: int = 13
    least_coverage: float = 0.8
    least_consistency: float = 0.8


def _select_key_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return df.select(
        document_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )


def _build_keyed_schema(keyed_df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([keyed_df.schema["key"], *StructType.fromDDL(columns_ddl)])


def _extract_item_windows(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, "text", 2**19):
            templates = Templates(chunk["text"])
            word_counts = np.diff(templates.offsets)
            window_lengths = np.unique(
                np.minimum(
                    word_counts[word_counts >= rules.shortest_item], rules.window
                )
            )
            for view, length, hashes in templates.window_hashes(window_lengths):
                text_indices, positions = templates.inside_texts(
                    np.arange(len(hashes)), length
                )
                has_enough_literals = (templates.kinds[positions] < view).mean(
                    axis=1
                ) >= rules.least_literal_share
                is_eligible = has_enough_literals & (
                    np.minimum(word_counts[text_indices], rules.window) == length
                )
                text_indices = text_indices[is_eligible]
                positions = positions[is_eligible]
                window_columns = _build_window_columns(
                    chunk["key"], templates, hashes, text_indices, positions
                )
                yield *window_columns, matrix_to_list_array(
                    templates.kinds[positions]
                ), word_counts[text_indices]

    columns_ddl = "template bigint, item_start int, item_values array<bigint>, kinds array<tinyint>, item_words int"
    return (
        map_batches(items, extract_windows, _build_keyed_schema(items, columns_ddl))
        .withColumnRenamed("key", "item")
        .distinct()
    )


def _build_window_columns(
    keys: pa.Array,
    templates: Templates,
    hashes: np.ndarray,
    text_indices: np.ndarray,
    positions: np.ndarray,
) -> Columns:
    starts = positions[:, 0]
    values = matrix_to_list_array(templates.values[positions].view(np.int64))
    return (
        keys.take(text_indices),
        hashes[starts].view(np.int64),
        starts - templates.offsets[text_indices],
        values,
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = min(_MAX_BLOOM_FILTER_BITS, 64 << num_windows.bit_length())
    probes = array(
        *[
            shiftrightunsigned("template", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    by_cell = windows.select(explode(probes).alias("bit")).groupBy(
        expr("bit div 64 AS cell")
    )
    cell_masks = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(
    bloom: np.ndarray, hashes: np.ndarray, shifts: Sequence[int] = _PROBE_SHIFTS
) -> np.ndarray:
    """Return the indices of the hashes whose probe bits are all set in the Bloom filter."""
    bit = (hashes.view(np.int64) >> shifts[0]) & (8 * len(bloom) - 1)
    indices = np.flatnonzero(
        (bloom[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1).view(bool)
    )
    return (
        indices[_probe_bloom_filter(bloom, hashes[indices], shifts[1:])]
        if shifts[1:]
        else indices
    )


def _extract_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    num_windows, window_lengths = item_windows.agg(
        count("*"), collect_set(size("kinds"))
    ).first()
    bloom = _build_bloom_filter(item_windows, num_windows)

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, "text"):
            templates = Templates(chunk["text"])
            for _, length, hashes in templates.window_hashes(window_lengths):
                text_indices, positions = templates.inside_texts(
                    _probe_bloom_filter(bloom, hashes), length
                )
                yield _build_window_columns(
                    chunk["key"], templates, hashes, text_indices, positions
                )

    return map_batches(
        docs,
        extract_windows,
        _build_keyed_schema(docs, "template bigint, start int, values array<bigint>"),
    )


def _align_words(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return one row per item word and matching document passage, with the values from both sides.

    Windows with similar shifts (document position minus item position) are grouped into one passage, so that
    matching tolerates small edits. A word that matches at several shifts uses the shift with the most matches.
    """
    words = matches.repartition("key", "item").selectExpr(
        "*", "posexplode(kinds) AS (i, kind)"
    )
    words = words.selectExpr(
        *("key", "item", "item_words", "kind"),
        "start - item_start AS shift",
        "item_start + i AS place",
        "item_values[i] AS item_value",
        "values[i] AS value",
        "item_values = values AS verbatim",
    )
    words = words.groupBy(*words.columns[:-1]).agg(F.max("verbatim").alias("verbatim"))
    shift_window = Window.partitionBy("key", "item").orderBy("shift")
    passages = words.withColumn(
        "leaps", col("shift") - lag("shift").over(shift_window) > rules.window
    ).withColumns(
        {
            "passage": count_if("leaps").over(shift_window),
            "support": count("*").over(shift_window.rangeBetween(0, 0)),
        }
    )
    rank_window = Window.partitionBy("key", "item", "passage", "place").orderBy(
        desc("support"), "shift"
    )
    return passages.withColumn("rank", row_number().over(rank_window)).filter(
        "rank = 1"
    )


def _find_contaminated_passages(
    aligned_words: DataFrame, rules: ContaminationRules
) -> DataFrame:
    def has_binding_conflict(source: str, target: str) -> Column:
        slot_window = Window.partitionBy(
            "key", "item", "passage", "kind", source
        ).orderBy("place")
        return col(target) != first(target).over(slot_window)

    conflict = has_binding_conflict("item_value", "value") | (
        col("kind") == NAME
    ) & has_binding_conflict("value", "item_value")
    passages = aligned_words.withColumn("conflict", conflict).groupBy(
        "key", "item", "item_words", "passage"
    )
    passage_metrics = passages.agg(
        expr("count(*) AS matched_words"),
        expr("count(*) / item_words AS coverage"),
        expr("count_if(verbatim) AS verbatim_words"),
        expr("count_if(value != item_value) AS changed_slots"),
        expr(
            f"1 - count_if(conflict) / greatest(1, count_if(kind != {LITERAL})) AS consistency"
        ),
    )
    return passage_metrics.filter(
        f"verbatim_words >= {rules.least_words} OR consistency >= {rules.least_consistency}"
        f" AND (matched_words >= {rules.least_words} OR coverage >= {rules.least_coverage})"
    )


def _find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    rules: ContaminationRules,
) -> DataFrame:
    """Return one row per contaminated document key."""
    item_windows = materialize_with_size(
        _extract_item_windows(
            _select_key_and_text(benchmark, "item_id", "text").distinct(), rules
        )
    )
    candidates = materialize(
        _extract_document_windows(
            _select_key_and_text(docs, id_column, text_column), item_windows.rows
        ).distinct()
    )
    matches = join_lookup(candidates, item_windows, ["template"], salt_by(docs, "key"))
    by_document = _find_contaminated_passages(
        _align_words(matches, rules), rules
    ).groupBy("key")
    return by_document.agg(
        array_sort(collect_set("item.id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
        F.max("coverage").alias("coverage"),
        expr("max(changed_slots > 0) AS reparameterised"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each document's id with `contaminated`, `item_ids`, `matched_words`, `coverage` and `reparameterised`.

    `benchmark` must have `item_id` and `text` columns. `matched_words` and `coverage` are the maximum over the
    contaminated passages, or zero if there are none. `reparameterised` is true if any such passage fills a slot
    differently from its item. Texts are never truncated, and matching ignores case and punctuation. Null and
    empty texts on either side never match, so an empty benchmark flags no documents. Duplicate documents each get
    a result, and duplicate items count once. An item with a null id still flags documents but is omitted from
    `item_ids`. Other columns are ignored.
    """
    contaminated = materialize_with_size(
        _find_contaminated_documents(docs, benchmark, id_column, text_column, rules)
    )
    return join_document_results(
        docs, document_key(id_column, text_column), contaminated, "left"
    ).select(
        col("key.id").alias(id_column),
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, keeping all columns."""
    contaminated_keys = materialize_with_size(
        _find_contaminated_documents(
            docs, benchmark, id_column, text_column, rules
        ).select("key")
    )
    return join_document_results(
        docs, document_key(id_column, text_column), contaminated_keys, "left_anti"
    ).select("doc.*")
