"""Near-duplicate detection using SimHash fingerprints and a distributed Gray-order index.

The top-level index splits the Gray order into roughly balanced ranges and is sent to every task. It routes each
distinct fingerprint to its home range, and as a probe to the few other ranges that cannot be pruned. One task per
range builds and searches the lower levels. The search is exact, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, lpad, struct

from caderneta.llm.batches import Batches, Columns, map_batches, map_texts, named
from caderneta.llm.components import Edges, build_spanning_edges, with_components
from caderneta.llm.gray_index import GrayIndex, compute_gray_ranges
from caderneta.llm.ragged import lengths_to_offsets, row_indices, pack
from caderneta.llm.rows import bounded_sample, document_key, join_document_results
from caderneta.operators.execution import (
    repartition_for_compute,
    materialize_with_size,
    materialize,
)

SEED = 42

# The top-level index is built from a sample of at most MAX_RANGES * _SAMPLE_PER_RANGE fingerprints.
RANGE_SIZE = 2**15
MAX_RANGES = 2**15
_SAMPLE_PER_RANGE = 32

_PROBE_BYTES = 2**20


def compute_fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    shingle_hashes = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
        )
        shingle_hashes.append(
            np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        )
    counts = np.array([len(hashes) for hashes in shingle_hashes])
    row_starts = 256 * row_indices(lengths_to_offsets(counts))
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(row_starts + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in np.concatenate(shingle_hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view("<u8")


def _route_to_ranges(
    batches: Batches, top_index: GrayIndex, radius: int
) -> Iterator[Columns]:
    """Route fingerprints to ranges, packing each range's members and probes into separate binary values."""
    for batch in batches:
        values = batch["node"].to_numpy().view(np.uint64)
        query, target, distance = map(
            np.concatenate, zip(*top_index.search(values, radius))
        )
        home_range = np.empty(len(values), np.intp)
        home_range[query[distance == 0]] = target[distance == 0]
        # Probe each pair of ranges in one direction only, chosen by parity to balance probes across ranges.
        mask = (distance == 0) | (
            (home_range[query] < target) == ((home_range[query] + target) % 2 == 0)
        )
        group_ids = (2 * target + (distance > 0))[mask]
        groups, sizes = np.unique(group_ids, return_counts=True)
        yield groups // 2, groups % 2 == 1, pack(
            values[query[mask][np.argsort(group_ids)]], lengths_to_offsets(sizes)
        )


def _find_edges_in_range(rows: Iterator[dict], radius: int) -> Iterator[Edges]:
    """Index one range's members and stream its probes against the index. Member rows must come first."""
    members, probes = bytearray(), bytearray()
    for row in rows:
        if row["is_probe"]:
            rows = chain([row], rows)
            break
        members += row["values"]
    if not members:
        return
    entries = np.frombuffer(members, np.int64)
    index = GrayIndex(entries.view(np.uint64))

    def find_edges(packed: bytearray) -> Iterator[Edges]:
        queries = np.frombuffer(packed, np.int64)
        return (
            (queries[query], entries[entry])
            for query, entry, _ in index.search(queries.view(np.uint64), radius)
        )

    for row in rows:
        probes += row["values"]
        if len(probes) >= _PROBE_BYTES:
            yield from find_edges(probes)
            probes = bytearray()
    yield from find_edges(probes + members)


def find_hamming_edges(
    nodes: DataFrame, radius: int, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all `node` pairs within Hamming distance `radius`.

    Fingerprints are deduplicated before the search, and each range emits a spanning forest instead of every pair.
    """
    distinct_nodes = materialize(nodes.select("node").distinct())
    n_ranges = min(MAX_RANGES, distinct_nodes.count() // range_size + 1)
    sample = (
        bounded_sample(distinct_nodes, "node", n_ranges * _SAMPLE_PER_RANGE)
        .toArrow()["node"]
        .to_numpy()
    )
    top_index = GrayIndex(
        *compute_gray_ranges(sample.view(np.uint64), _SAMPLE_PER_RANGE)
    )

    def search_ranges(batches: Batches) -> Iterator[Columns]:
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["range"],
        ):
            yield build_spanning_edges(_find_edges_in_range(rows, radius))

    routed = map_batches(
        distinct_nodes,
        lambda batches: _route_to_ranges(batches, top_index, radius),
        "range bigint, is_probe boolean, values binary",
    )
    return map_batches(
        repartition_for_compute(routed, "range").sortWithinPartitions(
            "range", "is_probe"
        ),
        search_ranges,
        "a bigint, b bigint",
    )


def _with_simhash_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    keyed = docs.select(
        document_key(id_column, text_column).alias("key"),
        named(text_column).alias("text"),
    )
    fingerprints = map_texts(
        keyed,
        "text",
        lambda texts: [compute_fingerprints(texts, shingle_words).view(np.int64)],
        "node bigint",
        ["key"],
    )
    members = materialize(fingerprints).withColumn("id", col("key.id"))
    return with_components(members, find_hamming_edges(members, max_distance))


def simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each document's id, fingerprint (16 hex digits), component_id and component_size.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and component_id is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are matched like any
    other. Duplicate rows each get a result, component_id is null only if every id in the component is null, and
    other columns are ignored.
    """
    fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    components = _with_simhash_components(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return components.select(
        col("id").alias(id_column), fingerprint, "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, the one with the smallest id, with all its columns."""
    duplicates = materialize(
        _with_simhash_components(
            docs, id_column, text_column, shingle_words, max_distance
        ).filter("component_size > 1")
    )
    key_counts = duplicates.groupBy("label", "key").agg(count("*").alias("copies"))
    first_by_id = F.min(struct(col("key.id").isNull(), "key", "copies")).alias("first")
    canonical_keys = (
        key_counts.groupBy("label").agg(first_by_id).select("first.key", "first.copies")
    )
    dedup_flags = (
        key_counts.select("key")
        .join(canonical_keys, "key", "left")
        .filter("copies IS NULL OR copies > 1")
    )
    dedup_flags = materialize_with_size(
        dedup_flags.selectExpr("key", "copies IS NOT NULL AS stays")
    )
    key = document_key(id_column, text_column)
    deduplicated = join_document_results(docs, key, dedup_flags, "left_anti")
    repeated_canonical_keys = dedup_flags.apply(lambda df: df.filter("stays"))
    if not repeated_canonical_keys.rows.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_document_results(
                docs, key, repeated_canonical_keys, "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("doc.*")
