import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caderneta.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from caderneta.llm.pieces import PieceEncoder, library_encoder, tokenizer_path

# Characters that normalisation composes, decomposes or expands, whitespace variants, and word-boundary punctuation.
EDGE_CASE_FRAGMENTS = [
    *"aeTs1é×÷İΣ漢😀\u0301\u0338\u0344\u1100\u1161\u212b\ufb2c",
    *"   \n\t\x00\x1c\x85\u00a0\u2000\u2028\u3000",
    *"'.,-=_#&!|",
    *["'ll", "the", " ing", "<|endoftext|>", "<|"],
]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def assert_encoded_as_whole(spark, request):
    path = tokenizer_path(request.param)
    encoder = library_encoder(spark, path).get()
    reference_tokenizer = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    return assert_matches_reference


@settings(deadline=None, database=None, max_examples=400, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(assert_encoded_as_whole, texts):
    # Reversing the words exercises cache hits with different neighbours than when they were first encoded.
    assert_encoded_as_whole(texts)
    assert_encoded_as_whole([" ".join(reversed(text.split(" "))) for text in texts])


def test_encoding_matches_reference_for_any_word_boundary_character(
    assert_encoded_as_whole,
):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x33500, 97),
    ]
    assert_encoded_as_whole(
        [
            f" {chr(code_point)}a{chr(code_point)}! b{chr(code_point)}"
            for code_point in code_points
        ]
    )


def test_full_cache_retains_earliest_pieces():
    cache_misses = []

    def fake_encode(pieces):
        cache_misses.extend(pieces)
        return np.array(list(map(len, pieces))), np.arange(len(pieces) + 1)

    encoder = PieceEncoder(fake_encode, cache_bytes=1000)
    for number in [*range(30), 20]:
        encoder.encode(pa.array([f"the {number}"]))
    assert (cache_misses.count("the"), cache_misses.count(" 20")) == (1, 2)
