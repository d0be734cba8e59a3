import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caderneta.llm.addressable_codes import CodeFileReader, write_codes
from caderneta.llm.flat_tokens import count_tokens, list_token_files, write_flat_tokens
from caderneta.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, addressable_token_files
from caderneta.llm.pieces import library_encoder, tokenizer_path
from caderneta.llm.token_store import TokenStore
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def reference_token_ids(vocabulary, texts, match_special=True):
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = not match_special
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 7), (4, 1000)])
def test_counts_tokens_in_documents_spanning_blocks_and_files(
    spark, tmp_path, id_bytes, block_tokens
):
    lengths = [0, 6, 7, 0, 0, 300, 1, 13, 5]
    # 0x0900 followed by 0x0100 contains the end ID's bytes at an unaligned offset. The last document has no end ID.
    stream = np.concatenate([[*np.resize([0x0900, 0x0100], n), 9] for n in lengths])[
        :-1
    ].astype(f"<u{id_bytes}")
    for part_idx, part in enumerate(np.split(stream, [8, 8, 100, 200])):
        (tmp_path / f"part {part_idx}.bin").write_bytes(
            part.tobytes() + b"\x09" * (part_idx == 2)
        )
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        create_local_table(spark, [(None, 8), ("nowhere", None)], files_df.schema)
    )
    actual = collect_sorted_rows(
        count_tokens(with_clashing_columns(files_df), 9, id_bytes, block_tokens)
    )
    starts = accumulate((n + 1 for n in lengths), initial=0)
    assert [row[:3] for row in actual] == list(zip(range(9), starts, lengths))
    assert [row[4] for row in actual] == [0, 7, 7, 8, 9, 118, 120, 134, None]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_written_token_counts_match_reference_tokenizer(spark, out_dir, rows):
    encoder = library_encoder(
        spark, tokenizer_path(BYTE_VOCABULARY), match_special=False
    )
    written_df = write_flat_tokens(documents(spark, rows), out_dir, encoder, 50256)
    counts_df = count_tokens(list_token_files(spark, out_dir), 50256).join(
        written_df, ["path", "end_in_file"], "full"
    )
    ids = reference_token_ids(
        BYTE_VOCABULARY, [text for _, text in rows], match_special=False
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        (row[0], len(tokens)) for row, tokens in zip(rows, ids)
    )


class CountingReader(pa.BufferReader):
    bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return super().read_at(size, offset)


def encode_token_file(ids):
    sink = pa.BufferOutputStream()
    write_codes(sink, pa.array([1]), ids, np.array([0, len(ids)]))
    return sink.getvalue()


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_random_access_reads_few_bytes_per_token(distinct):
    rng = np.random.default_rng(distinct)
    ids = 3 * rng.permutation(
        np.append(np.arange(distinct), rng.zipf(1.3, 100_000) % distinct)
    )
    codes = CodeFileReader(reader := CountingReader(encode_token_file(ids)))
    assert (codes.tokens(0, len(ids)) == ids).all() and (
        codes.tokens(511, 1025) == ids[511:1025]
    ).all()
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        ids.argmax(),
        *rng.integers(len(ids), size=200),
    ]:
        reader.bytes_read = 0
        assert codes[position] == ids[position] and reader.bytes_read < 160
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_frequent_ids_use_one_byte_and_truncated_file_is_rejected():
    content = encode_token_file(
        40_000 + np.random.default_rng(1).zipf(1.5, 100_000) % 9000
    )
    assert content.size < 140_000
    with pytest.raises(ValueError, match="should have"):
        CodeFileReader(pa.BufferReader(content[:-1]))


def test_store_round_trips_edge_case_documents_in_order_and_supports_random_access(
    spark, out_dir
):
    rows = make_edge_case_rows(*map(prose, range(1, 60)))[::-1]
    encoder = library_encoder(spark, tokenizer_path(WORD_VOCABULARY))
    store = TokenStore(spark, out_dir).write(
        documents(spark, rows), encoder, 2, file_tokens=300
    )
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = zip(
        rows, reference_token_ids(WORD_VOCABULARY, [text for _, text in rows])
    )
    actual = sort_rows((row.doc_id, tokens) for row, tokens in zip(stored_rows, ids))
    assert actual == sort_rows((row[0], tokens + [2]) for row, tokens in expected)
    assert [(row.doc_id,) for row in stored_rows] == sort_rows(row[:1] for row in rows)
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    assert store.files().count() > 8

    stream = [token for tokens in ids for token in tokens]
    positions_df = spark.range(-97, len(stream) + 500, 97).toDF("position")
    assert (
        collect_sorted_rows(store.tokens_at(positions_df))
        == list(enumerate(stream))[::97]
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), encoder, 2)


def test_empty_input_produces_empty_store(spark, out_dir):
    encoder = library_encoder(spark, tokenizer_path(WORD_VOCABULARY))
    assert (
        TokenStore(spark, out_dir)
        .write(documents(spark, []), encoder, 2)
        .documents()
        .collect()
        == []
    )


def test_job_reports_offsets_and_checksums(spark, tiny_dir):
    docs_pdf = pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id")
    ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in reference_token_ids(WORD_VOCABULARY, docs_pdf.text)
    ]
    expected = zip(
        docs_pdf.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted_rows(addressable_token_files(spark, tiny_dir)) == list(
        expected
    )
