"""Distributed connected components over a table of edges (a, b) between 64-bit node ids.

The graph is contracted iteratively (Lacki, Mirrokni and Wlodarczyk, 2018): each round relabels every node with
its lowest-hash neighbour, which removes a constant fraction of the nodes regardless of the graph's topology.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from caderneta.llm.batches import Batches, Columns, map_batches
from caderneta.llm.rows import salt_by
from caderneta.operators.execution import SizedTable, materialize_with_size, materialize
from caderneta.operators.lookups import join_lookup

Edges = tuple[np.ndarray, np.ndarray]

# Contraction stops once the remaining edges fit in a single task.
EDGES_PER_TASK = 500_000


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in `range(num_nodes)`."""
    root = np.arange(num_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        a, b = root[a], root[b]
    return root


def build_spanning_edges(edge_batches: Iterable[Edges]) -> Edges:
    """Return an edge from each non-root node to its component's smallest node. Memory scales with nodes, not edges."""

    def compact_edges(buffer: list[Edges]) -> Edges:
        nodes, endpoints = np.unique(
            np.concatenate(buffer, axis=1), return_inverse=True
        )
        roots = nodes[find_roots(len(nodes), *endpoints.reshape(2, -1))]
        return nodes[nodes != roots], roots[nodes != roots]

    buffer, pending_count = [(np.empty(0, np.int64),) * 2], 0
    for batch in edge_batches:
        buffer.append(batch)
        pending_count += len(batch[0])
        if pending_count > EDGES_PER_TASK:
            buffer, pending_count = [compact_edges(buffer)], 0
    return compact_edges(buffer)


def _relabel_nodes(
    df: DataFrame, column: str, labels: SizedTable, salt_column: str
) -> DataFrame:
    """Replace each node in `column` with its label from `labels`, leaving unmatched nodes unchanged."""
    lookup = labels.apply(
        lambda labels_df: labels_df.select(
            col("node").alias(column), col("label").alias("_new")
        )
    )
    joined = join_lookup(df, lookup, [column], salt_by(df, salt_column), "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(xxhash64(column, lit(seed)).alias("draw"), col(column).alias("node"))
        for column in "ab"
    ]
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*candidates).alias("lot")
    )
    return endpoints.groupBy("node").agg(min_by("lot.node", "lot.draw").alias("label"))


def _merge_local_components(batches: Batches) -> Iterator[Columns]:
    yield build_spanning_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )


def compute_component_labels(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> SizedTable:
    """Return (node, label) rows mapping nodes to a component representative. Omitted nodes are their own label."""
    edges, leaders_by_round = materialize(edges), []
    while edges.count() > edges_per_task:
        leaders_by_round.append(
            leaders := materialize_with_size(
                _elect_leaders(edges, len(leaders_by_round))
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders, "b"), "b", leaders, "a"
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = materialize_with_size(
        map_batches(
            edges.coalesce(1), _merge_local_components, "node bigint, label bigint"
        )
    )
    for leaders in reversed(leaders_by_round):
        labels = materialize_with_size(
            _relabel_nodes(leaders.rows, "label", labels, "node")
        )
    return labels


def with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `label`, minimum id (`component_id`) and row count (`component_size`) of each row's component.

    `members` must have `id` and `node` columns and should be materialized. Rows with the same node belong to the
    same component, and a row with a null node forms a singleton component.
    """
    labelled = materialize(
        _relabel_nodes(
            members.withColumn("label", col("node")),
            "label",
            compute_component_labels(edges),
            "id",
        )
    )
    stats = (
        labelled.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("id").alias("_id"), count("*").alias("_size"))
    )
    joined = join_lookup(
        labelled,
        materialize_with_size(stats.filter("_size > 1")),
        ["label"],
        salt_by(members, "id"),
        "left",
    )
    return joined.selectExpr(
        *members.columns,
        "label",
        "coalesce(_id, id) AS component_id",
        "coalesce(_size, 1) AS component_size",
    )
