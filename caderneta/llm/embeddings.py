"""Near-duplicate vector detection: p-stable LSH generates candidate pairs, and exact cosine similarity verifies them.

Shuffling full vectors by bucket would move each one once per hash table. Instead, a compact sketch is shuffled and
used to split each bucket into candidate groups. Full vectors are joined back only for members of a candidate group,
and only once if the same group occurs in several tables. Three optimisations keep large clusters of duplicates
cheap without losing any links:

- Identical vectors are deduplicated before hashing and comparison, and weighted by their number of copies.
- Vectors within half the threshold angle of a cluster centre form a clique, by the triangle inequality. Pairs
  within a clique are counted without being compared. Centres are estimated from a bounded sample; clusters that
  the sample misses fall back to pairwise comparison.
- Large buckets are split into parts, and each pair of parts is a tile that can be processed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    nullif,
    posexplode,
)

from caderneta.llm.batches import Batches, Columns, map_batches, named, rebatch_by_group
from caderneta.llm.components import Edges, find_roots, with_components
from caderneta.llm.ragged import matrix_to_list_array
from caderneta.llm.rows import bounded_sample, salt_by
from caderneta.llm.stable_hashing import (
    QUANTIZATION_STEP,
    SignSketch,
    StableHash,
    quantize,
    unit_vectors,
)
from caderneta.operators.execution import (
    repartition_for_compute,
    materialize_with_size,
    materialize,
    materialize_result,
)
from caderneta.operators.lookups import join_lookup

# Each centre requires at least _MIN_CLUSTER_SIZE sampled vectors, which bounds the number of cliques.
CENTRE_SAMPLE_SIZE = 2048
_MIN_CLUSTER_SIZE = 8
_NO_CLIQUE = -1

_PAIR_BATCH_SIZE = 2**18
_SKETCH = SignSketch()

_TILE_KEY = ("bucket", "low", "high")
# A candidate group is identified by its minimum node id and a hash of all its node ids.
_CANDIDATE_GROUP_KEY = ("first", "members")

_VALID_VECTOR_SQL = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)
_DIGEST_SQL = "struct(xxhash64(vector) AS high, xxhash64(size(vector), vector) AS low)"


def _find_similar_pairs(
    vectors: np.ndarray,
    threshold: float,
    offsets: np.ndarray,
    part: np.ndarray,
    clique: np.ndarray,
) -> Iterator[Edges]:
    """Yield batches of row pairs with a dot product of at least `threshold`, excluding pairs in the same clique.

    `offsets` delimits groups of rows. Rows are compared across a group's two parts, or pairwise if it has only one.
    """
    pair_buffer, n_buffered = [], 0
    for start, stop in pairwise(offsets.tolist()):
        left_stop = start + int(np.searchsorted(part[start:stop], 1))
        is_diagonal = part[start] < 0
        right_start = start if is_diagonal else left_stop
        a, b = np.nonzero(
            vectors[start:left_stop] @ vectors[right_start:stop].T >= threshold
        )
        if is_diagonal:
            a, b = a[a < b], b[a < b]
        if len(a):
            pair_buffer.append((a + start, b + right_start))
            n_buffered += len(a)
        if n_buffered >= _PAIR_BATCH_SIZE or pair_buffer and stop == offsets[-1]:
            a, b = np.concatenate(pair_buffer, axis=1)
            not_same_clique = (clique[a] != clique[b]) | (clique[a] == _NO_CLIQUE)
            yield a[not_same_clique], b[not_same_clique]
            pair_buffer, n_buffered = [], 0


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: float
    hashing: StableHash
    centres: list[np.ndarray]

    def cliques(self, unit_vecs: np.ndarray) -> np.ndarray:
        clique_ids = np.full(len(unit_vecs), _NO_CLIQUE)
        quantized = quantize(unit_vecs)
        # Cosine of half the threshold angle, plus a margin for quantization error in the dot product.
        min_cosine = math.sqrt(
            (1 + self.threshold) / 2
        ) + 2 * QUANTIZATION_STEP * math.sqrt(unit_vecs.shape[1])
        for clique_id, centre in enumerate(self.centres):
            if len(centre) == unit_vecs.shape[1]:
                clique_ids[
                    (clique_ids == _NO_CLIQUE)
                    & (quantized @ quantize(centre) >= min_cosine)
                ] = clique_id
        return clique_ids

    def assign_cliques(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows, unit_vecs in unit_vectors(batch["vector"]):
                yield batch["node"].take(rows), batch["copies"].take(
                    rows
                ), self.cliques(unit_vecs)

    def hash_vectors(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows, unit_vecs in unit_vectors(batch["vector"]):
                buckets = matrix_to_list_array(self.hashing.buckets(unit_vecs))
                yield batch["node"].take(rows), self.cliques(unit_vecs), _SKETCH.of(
                    unit_vecs
                ), buckets

    def screen_tiles(self, batches: Batches) -> Iterator[Columns]:
        """Yield rows with a similar sketch in their tile, keyed by candidate group (their connected component)."""
        min_product = _SKETCH.least_product(self.threshold)
        for batch, offsets in rebatch_by_group(batches, _TILE_KEY):
            node, clique, table, part = (
                batch[name].to_numpy() for name in ("node", "clique", "table", "part")
            )
            group = np.arange(len(node))
            for a, b in _find_similar_pairs(
                _SKETCH.signs(batch["sketch"]), min_product, offsets, part, clique
            ):
                group = find_roots(len(node), group[a], group[b])[group]
            min_node = node.copy()
            group_hash = np.zeros(len(node), np.int64)
            np.minimum.at(min_node, group, node)
            np.add.at(group_hash, group, pd.util.hash_array(node).view(np.int64))
            rows = np.flatnonzero(np.bincount(group)[group] > 1)
            yield min_node[group[rows]], group_hash[group[rows]], node[rows], clique[
                rows
            ], table[rows], part[rows]

    def compare_circles(self, batches: Batches) -> Iterator[Columns]:
        """Verify candidate groups by exact cosine; yield each linked node, its root and its newly linked copy count."""
        for batch, offsets in rebatch_by_group(batches, _CANDIDATE_GROUP_KEY):
            for rows, unit_vecs in unit_vectors(batch["vector"]):
                node, copies, clique, table, part = (
                    batch[name].to_numpy()[rows]
                    for name in ("node", "copies", "clique", "table", "part")
                )
                group_offsets = np.unique(np.searchsorted(rows, offsets))
                for pairs in _find_similar_pairs(
                    unit_vecs, self.threshold, group_offsets, part, clique
                ):
                    a, b = self._first_meetings(unit_vecs, *pairs, table)
                    n_links = np.bincount(
                        np.concatenate([a, b]),
                        copies[np.concatenate([b, a])],
                        len(rows),
                    )
                    matched = np.flatnonzero(n_links)
                    yield node[matched], node[
                        find_roots(len(rows), a, b)[matched]
                    ], n_links[matched].astype(np.int64)

    def _first_meetings(
        self, unit_vecs: np.ndarray, a: np.ndarray, b: np.ndarray, table: np.ndarray
    ) -> Edges:
        """Deduplicate pairs across hash tables by keeping each only in the first table where it collides."""
        rows, pairs = np.unique([a, b], return_inverse=True)
        pairs = pairs.reshape(2, -1)
        for table_idx, bucket in enumerate(self.hashing.buckets(unit_vecs[rows]).T):
            pairs = pairs[
                :,
                (table[rows[pairs[0]]] <= table_idx)
                | (bucket[pairs[0]] != bucket[pairs[1]]),
            ]
        return rows[pairs[0]], rows[pairs[1]]


def _find_cluster_centres(distinct: DataFrame, threshold: float) -> list[np.ndarray]:
    sample = bounded_sample(
        distinct.select("digest", "vector"), "digest", CENTRE_SAMPLE_SIZE
    ).toArrow()
    centres = []
    for _, unit_vecs in unit_vectors(sample["vector"].combine_chunks()):
        is_similar = unit_vecs @ unit_vecs.T >= threshold
        while (
            in_cluster := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_CLUSTER_SIZE:
            centre = unit_vecs[in_cluster].sum(axis=0)
            centres.append(centre / np.linalg.norm(centre))
            is_similar[:, in_cluster] = False
    return centres


def _assign_tiles(hashed: DataFrame, part_size: int) -> DataFrame:
    """Replicate each sketch to every tile it is compared in; `part` is its side (0 or 1), or -1 on the diagonal.

    In a large bucket, vectors outside cliques are assigned to the first parts. If the bucket has only one clique,
    its members are compared only against those parts.
    """
    entries = hashed.select(
        "node", "clique", "sketch", posexplode("buckets").alias("table", "bucket")
    )
    clique_or_null = nullif("clique", lit(_NO_CLIQUE))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        count(clique_or_null).alias("tight"),
        F.min(clique_or_null).eqNullSafe(F.max(clique_or_null)).alias("one_clique"),
    )
    part_counts = bucket_stats.where(
        "size > 1 AND (tight < size OR NOT one_clique)"
    ).selectExpr(
        "bucket",
        "one_clique",
        f"int(if(size <= {part_size}, 1, ceil((size - tight) / {part_size}))) AS loose_parts",
        f"int(if(size <= {part_size}, 0, ceil(tight / {part_size}))) AS tight_parts",
    )
    in_clique_part = f"clique != {_NO_CLIQUE} AND tight_parts > 0"
    assigned = join_lookup(
        entries,
        materialize_with_size(part_counts),
        ["bucket"],
        salt_by(entries, "node"),
    ).selectExpr(
        *("node", "clique", "sketch", "table", "bucket"),
        f"if({in_clique_part}, loose_parts + pmod(hash(node), tight_parts), pmod(hash(node), loose_parts)) AS own",
        f"if({in_clique_part} AND one_clique, loose_parts, loose_parts + tight_parts) AS reach",
    )
    return assigned.withColumn(
        "other", expr("explode(sequence(0, reach - 1))")
    ).selectExpr(
        "bucket",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "if(own = other, -1, int(own > other)) AS part",
        *("table", "node", "clique", "sketch"),
    )


def _build_candidate_groups(tiles: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Return each candidate group's members for its earliest hash table, by which all its pairs have collided."""
    sorted_tiles = repartition_for_compute(tiles, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "part"
    )
    schema = (
        "first bigint, members bigint, node bigint, clique int, table int, part int"
    )
    by_member = map_batches(sorted_tiles, search.screen_tiles, schema).groupBy(
        *_CANDIDATE_GROUP_KEY, "node", "clique"
    )
    return by_member.agg(
        F.min("table").alias("table"), min_by("part", "table").alias("part")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    hashing: StableHash = StableHash(),
    part_size: int = 512,
) -> DataFrame:
    """Group near-duplicate vectors, returning each row's id, n_links, component_id, kept and component_size.

    Two vectors are linked if hashing makes them a candidate pair and their double-precision cosine similarity is
    at least `threshold`. n_links counts direct links, component_id is the minimum id in the connected component,
    and kept flags the rows with that id. Null, empty and zero vectors, and those with a null or non-finite element,
    have no links. Vectors of different dimensions are never linked. Duplicate rows are all returned and link to
    each other. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    df = vectors.select(
        named(id_column).alias("id"), named(vector_column).alias("vector")
    )
    counts = (
        df.where(_VALID_VECTOR_SQL).groupBy("vector").agg(count("*").alias("copies"))
    )
    distinct = materialize(
        counts.selectExpr(
            "*", f"{_DIGEST_SQL} AS digest", "monotonically_increasing_id() AS node"
        )
    )
    search = _SimilaritySearch(
        threshold, hashing, _find_cluster_centres(distinct, threshold)
    )

    # Bucket ids can take more space than the vector itself, so recompute them instead of materializing them.
    nodes = distinct.drop("digest")
    hashed = map_batches(
        nodes,
        search.hash_vectors,
        "node bigint, clique int, sketch binary, buckets array<bigint>",
    )
    candidates = materialize_result(
        nodes.sparkSession,
        lambda: _build_candidate_groups(_assign_tiles(hashed, part_size), search),
    ).join(nodes, "node")
    groups = repartition_for_compute(
        candidates, *_CANDIDATE_GROUP_KEY
    ).sortWithinPartitions(*_CANDIDATE_GROUP_KEY, "part")
    matches = materialize(
        map_batches(
            groups, search.compare_circles, "node bigint, root bigint, linked bigint"
        )
    )

    cliques = map_batches(
        nodes, search.assign_cliques, "node bigint, copies bigint, clique int"
    )
    clique_nodes = materialize(cliques.where(col("clique") != _NO_CLIQUE))
    totals = clique_nodes.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    clique_matches = clique_nodes.join(broadcast(totals), "clique").selectExpr(
        "node", "root", "total - copies AS linked"
    )
    matches = matches.unionByName(clique_matches)

    degrees = distinct.join(
        matches.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    degrees = degrees.selectExpr(
        "digest", "node", "copies - 1 + coalesce(linked, 0) AS n_links"
    ).where("n_links > 0")
    keyed = df.selectExpr(
        "id", f"if({_VALID_VECTOR_SQL}, {_DIGEST_SQL}, NULL) AS digest"
    )
    members = materialize(
        join_lookup(
            keyed,
            materialize_with_size(degrees),
            ["digest"],
            salt_by(keyed, "id"),
            "left",
        ).drop("digest")
    )
    edges = (
        matches.where("node != root").selectExpr("node AS a", "root AS b").distinct()
    )
    return with_components(members, edges).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
        "component_size",
    )
