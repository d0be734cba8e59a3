"""Jobs that apply the corpus operators to full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from caderneta.llm.bpe import encode_texts
from caderneta.llm.credentials import STRONG_KINDS, scan_secrets
from caderneta.llm.decontamination import find_contamination
from caderneta.llm.embeddings import find_near_duplicate_vectors
from caderneta.llm.language_model import LanguageModel
from caderneta.llm.main_text import extract_main_text, fit_block_labeller
from caderneta.llm.pieces import library_encoder, tokenizer_path
from caderneta.llm.simhash import simhash_groups
from caderneta.llm.tables import read_corpus_table
from caderneta.llm.token_store import TokenStore
from caderneta.llm.toxicity import THRESHOLD, ToxicityModel
from caderneta.operators.execution import ensure_parallelism
from caderneta.sources.folders import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
DOCUMENT_END_ID = 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether doc_id hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the production toxicity model, holding out a third of the labels for evaluation."""
    return ToxicityModel.fit(docs, labels.filter(~_in_fold(1, 3)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by cosine similarity >= 0.95, and flag the minimum id in each group as kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strong finding counts by kind, their span digest, all spans and the linked span count."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size(F.filter("spans", lambda span: span.linked))
        .cast("bigint")
        .alias("n_linked"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(ensure_parallelism(pages), fit_block_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by SimHash (three-word shingles, Hamming distance <= 2)."""
    return simhash_groups(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; held_out flags those whose labels are excluded from training."""
    docs = _read_texts(spark, data_dir)
    scored = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; report its token count and digests of the token ids and decoded text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir),
        tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds; held_out flags the remaining fold."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, 7))
    return LanguageModel.fit(docs, ~col("held_out")).score(
        docs, carry=["doc_id", "held_out"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with altered numbers, names and units."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def addressable_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as a token store, read it back, and report each document's offset, length and checksum."""
    encoder = library_encoder(spark, tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    store = TokenStore(spark, out_dir or scratch_folder(spark).uri)
    store.write(
        read_corpus_table(spark, data_dir, "documents"), encoder, DOCUMENT_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
