import hashlib
from itertools import product
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caderneta.llm.bpe import ByteBpe, MergeRules, decode_ids, encode_texts
from caderneta.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_round_trip
from caderneta.llm.pieces import PieceEncoder, tokenizer_path
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aaeTs1é漢😀'.,-=_ \n\t\x1c\x85\u00a0\u2028\u3000",
    "  ",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return ByteBpe(Path(path).read_text(encoding="utf-8"))


@settings(deadline=None, database=None, max_examples=150, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        library.encode(text).ids for text in texts
    ]
    assert codec.decode(ids, offsets) == texts


def test_unicode_splitting_matches_reference_tokenizer(codec, library):
    code_points = [
        code_point
        for code_point in range(0x80, 0x33500, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f" a{chr(code_point)}'s" for code_point in code_points)
    assert codec.encode(pa.array([text]))[0].tolist() == library.encode(text).ids


def test_pair_compatibility_matches_exact_merge_including_ties():
    tokens = dict(
        enumerate([b"a", b"b", b"aa", b"ab", b"aaa", b"aaaa", b"ba", b"abab"])
    )
    merges = MergeRules(
        tokens, [(0, 0, 2), (0, 1, 3), (2, 0, 4), (2, 2, 5), (1, 0, 6), (3, 3, 7)]
    )
    pairs = list(product(tokens, repeat=2))
    expected = [merges.merge_exactly(tokens[a] + tokens[b]) == [a, b] for a, b in pairs]
    assert merges.compatible(*np.transpose(pairs)).tolist() == expected


def test_falls_back_to_exact_merge_only_for_invalid_candidates():
    merges = MergeRules(
        dict(enumerate([b"a", b"b", b"c", b"bc", b"ab"])), [(1, 2, 3), (0, 1, 4)]
    )
    with mock.patch.object(
        merges, "merge_exactly", wraps=merges.merge_exactly
    ) as exact_merge_spy:
        packed_ids = merges.encode_words(pa.array(["abab", "abc", "bca"])).to_pylist()
    assert [np.frombuffer(buffer, np.int32).tolist() for buffer in packed_ids] == [
        [4, 4],
        [0, 3],
        [3, 0],
    ]
    exact_merge_spy.assert_called_once_with(b"abc")


def test_cache_eviction_does_not_change_results():
    encoder = PieceEncoder(
        lambda pieces: (np.array(list(map(len, pieces))), np.arange(len(pieces) + 1)), 1
    )
    assert [
        encoder.encode(pa.array([text]))[0].tolist()
        for text in ("a bb", "a ccc", "a bb")
    ] == [[1, 3], [1, 4], [1, 3]]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_dataframe_encode_decode_round_trip(spark, path, library, rows):
    encoded_df = encode_texts(documents(spark, rows), path, carry=["doc_id", "ids"])
    actual = collect_sorted_rows(decode_ids(encoded_df, path, carry=["doc_id", "ids"]))
    assert actual == sort_rows(
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, path, library):
    invalid_ids = library.encode("a😀").ids[:-1] + [50256, 99_999]
    df = create_local_table(
        spark,
        [(1, invalid_ids), (2, None), (3, [None, -4, 64])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_sorted_rows(decode_ids(df, path)) == [
        (1, library.decode(invalid_ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), tokenizer_path(WORD_VOCABULARY))


def test_round_trip_job_reports_digests(spark, tiny_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    ids = [library.encode(text).ids for text in docs.text]
    expected = zip(
        docs.doc_id,
        map(len, ids),
        (sha256_hex(",".join(map(str, doc_tokens))) for doc_tokens in ids),
        map(sha256_hex, docs.text),
    )
    assert collect_sorted_rows(bpe_round_trip(spark, tiny_dir)) == sort_rows(expected)
