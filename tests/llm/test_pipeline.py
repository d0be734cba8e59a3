"""Tests for the corpus pipeline. The abusive text and the password are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from caderneta.llm.jobs import BYTE_VOCABULARY
from caderneta.llm.pieces import tokenizer_path
from caderneta.llm.tables import SCHEMAS
from caderneta.operators.execution import create_local_table, materialize
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [prose(500, 30)]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(60), "toxic": [1] * 20 + [0] * 40}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_each_stage_filters_or_redacts_only_its_target_rows(spark, data_dir):
    toxic_texts = [f"{prose(i)} stupid idiot" for i in range(100, 120)]
    clean_texts = [prose(i) for i in range(120, 200)]
    rows = make_edge_case_rows(
        *toxic_texts,
        *clean_texts,
        clean_texts[0].title(),
        f"{prose(1)} {prose(500, 30)}",
        "my password=abcdef is safe",
    )
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_by_stage = [rows[20:]]
    expected_by_stage.append(
        {row for row in expected_by_stage[-1] if row[0] not in (100, 104, 105)}
    )
    expected_by_stage.append({row for row in expected_by_stage[-1] if row[0] != 101})
    expected_by_stage.append(
        {
            (102, "my [REDACTED] is safe") if row[0] == 102 else row
            for row in expected_by_stage[-1]
        }
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert collect_sorted_rows(docs_df, "doc_id", "text") == sort_rows(expected)
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    expected_tokens = [
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text in expected_by_stage[-1]
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "n_tokens") == sort_rows(
        (*row, len(row[1])) for row in expected_tokens
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    pq.write_table(
        create_local_table(spark, [], SCHEMAS["documents"]).toArrow(),
        f"{data_dir}/documents.parquet",
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert (
        encoded_df.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
        and encoded_df.isEmpty()
    )
