import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from caderneta.llm.gray_index import GrayIndex, compute_gray_ranges, gray_rank
from caderneta.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_groups,
)
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    reference_connected_components,
)
from tests.support import force_plan_size, collect_sorted_rows

LONG_TEXT = prose(1, 3000)
ROWS = make_edge_case_rows(
    LONG_TEXT, LONG_TEXT + " more", LONG_TEXT.upper(), prose(2), prose(3)
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def make_clustered_fingerprints():
    """Generate random walks that flip a few bits per step, plus a dense cluster with a third of the fingerprints."""
    rng = np.random.default_rng(3)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(64, size=(2, 900), dtype=np.uint64)
    )
    starts = rng.integers(2**64, size=(100, 1), dtype=np.uint64)
    walks = starts ^ np.bitwise_xor.accumulate(flip_masks[:600].reshape(100, 6), axis=1)
    return np.unique(
        [
            *walks.ravel(),
            *(starts[0] ^ flip_masks[600:]),
            np.uint64(0),
            np.uint64(2**64 - 1),
        ]
    )


def brute_force_hamming_pairs(fingerprints, radius):
    return set(
        zip(
            *np.nonzero(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
            )
        )
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_index_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints()
    actual = [
        pair
        for query, entry, _ in GrayIndex(fingerprints).search(fingerprints, radius)
        for pair in zip(query, entry)
    ]
    assert sorted(actual) == sorted(brute_force_hamming_pairs(fingerprints, radius))


def test_every_fingerprint_lies_in_exactly_one_range():
    fingerprints = make_clustered_fingerprints()
    patterns, masks = compute_gray_ranges(fingerprints[::3], 8)
    assert (((fingerprints[:, None] & masks) == patterns).sum(axis=1) == 1).all()


def test_edges_across_ranges_yield_same_components_as_brute_force(spark):
    fingerprints = make_clustered_fingerprints()
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = find_hamming_edges(
        create_local_table(spark, zip(node_index), "node bigint"), 2, range_size=30
    ).collect()
    actual = {(node_index[a], node_index[b]) for a, b in edges}
    expected = brute_force_hamming_pairs(fingerprints, 2)
    assert reference_connected_components(
        len(fingerprints), actual
    ) == reference_connected_components(len(fingerprints), expected)
    assert len(actual) < sum(a < b for a, b in expected)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(ROWS)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(len(ROWS), pairs)
    expected = [
        (doc_id, f"{fingerprints[i]:016x}", ROWS[component_ids[i]][0])
        for i, (doc_id, _) in enumerate(ROWS)
    ]
    assert component_ids[:3] == [0, 0, 0]
    assert collect_sorted_rows(
        simhash_groups(documents(spark, ROWS)).drop("component_size")
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    with force_plan_size("large"):
        deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row for row in ROWS if row[0] not in (1, 2, 6, 7)}
    )
