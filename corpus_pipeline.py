"""Corpus preprocessing: toxicity filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes (spark, docs, sf_dir), where sf_dir contains the `labels` and `benchmark` tables. Every stage except
the last preserves its input columns, including any extra ones, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from caderneta.llm.bpe import encode_texts
from caderneta.llm.credentials import redact_secrets
from caderneta.llm.decontamination import drop_contaminated
from caderneta.llm.jobs import BYTE_VOCABULARY, fit_toxicity
from caderneta.llm.pieces import tokenizer_path
from caderneta.llm.simhash import drop_near_duplicates
from caderneta.llm.tables import read_corpus_table
from caderneta.operators.execution import ensure_parallelism, materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and duplicate rows get the same result."""
    return fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row by id in each SimHash cluster. Null and empty texts form one cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept, and duplicate rows get the same result."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `ids` and `n_tokens`, overwriting them if present. Null and empty texts yield no tokens."""
    passthrough_columns = [name for name in docs.columns if name != "text"]
    encoded_df = encode_texts(
        docs, tokenizer_path(BYTE_VOCABULARY), carry=passthrough_columns
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each reads the previous stage's Parquet output from the shared directory.

    That output is deleted once the stage has written its own, so at most two stage outputs exist at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"))
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
