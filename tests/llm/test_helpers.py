import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caderneta.llm.batches import chunks, rebatch_by_group
from caderneta.llm.components import compute_component_labels, build_spanning_edges
from caderneta.llm.rows import bounded_sample
from caderneta.llm.words import tokenize_words, split_on_whitespace
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import reference_connected_components
from tests.support import force_plan_size, collect_sorted_rows


def unpack_words(words):
    tokens = words.distinct.take(words.codes).to_pylist()
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\x0b\x1f\u00a0é😀"), min_size=1, max_size=5))
def test_split_on_whitespace_matches_regex(texts):
    assert unpack_words(split_on_whitespace(pa.array(texts))) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


def test_tokenize_words_strips_punctuation_and_preserves_numbers():
    texts = ["“Olá”—señor😀 1,250.5km, 3/4.", "", "7", ".5 x2"]
    assert unpack_words(tokenize_words(pa.array(texts))) == [
        ["Olá", "señor", "1,250.5", "km", "3/4"],
        [],
        ["7"],
        ["5", "x2"],
    ]


def test_chunks_split_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 7, "", "b" * 50, "c", "d"]})
    assert [chunk.num_rows for chunk in chunks([batch], "text", 10)] == [3, 2]


def test_rebatch_merges_group_spanning_multiple_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    actual = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in rebatch_by_group(batches, ["key"])
    ]
    assert actual == [([1], [0, 1]), ([2, 2, 2], [0, 3]), ([3], [0, 1])]


def test_spanning_edges_connect_each_node_to_component_minimum():
    src, dst = np.random.default_rng(1).integers(400, size=(2, 300))
    expected = [
        edge
        for edge in enumerate(reference_connected_components(400, zip(src, dst)))
        if edge[0] != edge[1]
    ]
    assert (
        list(zip(*build_spanning_edges([(src[:100], dst[:100]), (src, dst)])))
        == expected
    )


def test_contraction_labels_chain_and_star_as_separate_components(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(100, i) for i in range(101, 160)]
        + [(200, 201), (201, 200)]
    )
    with force_plan_size("large"):
        labels = dict(
            collect_sorted_rows(
                compute_component_labels(
                    create_local_table(spark, edges, "a bigint, b bigint"), 20
                ).rows
            )
        )
    label_sets = [
        {labels.get(node, node) for node in nodes}
        for nodes in (range(61), range(100, 160), (200, 201))
    ]
    assert list(map(len, label_sets)) == [1, 1, 1] and len(set.union(*label_sets)) == 3


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(0, 900, 1, n_partitions), "id", 25)
        )
        for n_partitions in (1, 4)
    )
    assert first == second and len(first) == 25


def test_duplicate_keys_do_not_reduce_sample_size(spark):
    keys_df = spark.range(1000)
    sampled_ids = sorted(row.id for row in bounded_sample(keys_df, "id", 50).collect())
    duplicates_df = spark.range(500).selectExpr(f"{sampled_ids[0]}L AS id")
    assert len(sampled_ids) == 50
    assert (
        sorted(
            row.id
            for row in bounded_sample(keys_df.union(duplicates_df), "id", 50).collect()
        )
        == sampled_ids
    )
