"""Flat token files: contiguous little-endian token ids, with an end id after each document and no index.

To count tokens per document, the files are split into blocks that are scanned independently for the end id. A
prefix scan then gives each block the number of preceding tokens and documents, and the start offset of the
document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, struct

from caderneta.llm.batches import (
    Batches,
    Columns,
    WorkerSingleton,
    chunks,
    map_batches,
    named,
    sanitize_text,
)
from caderneta.llm.pieces import ENCODING_CHUNK_BYTES, PieceEncoder, append_end_id
from caderneta.llm.ragged import matrix_to_list_array
from caderneta.llm.task_files import (
    attempt_path,
    open_for_reading,
    open_for_writing,
    ensure_folder,
)
from caderneta.operators.execution import repartition_for_compute, materialize
from caderneta.operators.ordering import SLICE_COLUMN, with_range_slices
from caderneta.sources.files import read_files
from caderneta.sources.folders import Location

BLOCK_TOKENS = 2**22
_CHUNKS_PER_FILE = 256


def write_flat_tokens(
    docs: DataFrame,
    folder: str,
    encoder: WorkerSingleton[PieceEncoder],
    end_id: int,
    id_bytes: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to flat files. Document order is not guaranteed.

    Returns one row per document with its id, file path and end_in_file (the token offset of its end id). Null or
    empty text is written as just the end id. Token ids that do not fit in `id_bytes` raise an error.
    """
    output_dir = ensure_folder(Location(docs.sparkSession, folder))

    def write_partition(batches: Batches) -> Iterator[Columns]:
        indexed_chunks = enumerate(chunks(batches, "text", ENCODING_CHUNK_BYTES))
        for file_idx, file_chunks in groupby(
            indexed_chunks, lambda item: item[0] // _CHUNKS_PER_FILE
        ):
            path = attempt_path(output_dir, file_idx, ".bin")
            tokens_written = 0
            with open_for_writing(path) as file:
                for _, chunk in file_chunks:
                    ids, offsets = append_end_id(
                        encoder.get().encode(chunk["text"]), end_id
                    )
                    if int(ids.max()) >= 256**id_bytes:
                        raise ValueError(
                            f"id {ids.max()} does not fit {id_bytes} bytes"
                        )
                    file.write(ids.astype(f"<u{id_bytes}"))
                    yield chunk["id"], [
                        path
                    ] * chunk.num_rows, tokens_written + offsets[1:] - 1
                    tokens_written += len(ids)

    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    manifest = materialize(
        map_batches(
            texts, write_partition, "id bigint, path string, end_in_file bigint"
        )
    )
    return manifest.withColumnRenamed("id", id_column)


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the path and size_bytes of matching files in `folder` without opening them."""
    return read_files(spark, folder, pattern).select("path", "size_bytes")


def _find_document_ends(
    files: DataFrame, end_id: int, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block: path, first (its token offset in the file), tokens, documents, last_end and ends."""
    sizes = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(expr(f"max(size_bytes) div {id_bytes}").alias("size"))
    )
    blocks = sizes.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0L, size - 1, {block_tokens}L)) AS first"
    )

    def scan_blocks(batches: Batches) -> Iterator[Columns]:
        for path, size, offset in (
            block.values() for batch in batches for block in batch.to_pylist()
        ):
            n_tokens = min(block_tokens, size - offset)
            with open_for_reading(path) as file:
                ids = np.frombuffer(
                    file.read_at(n_tokens * id_bytes, offset * id_bytes),
                    f"<u{id_bytes}",
                    n_tokens,
                )
            ends = np.flatnonzero(ids == end_id)
            yield [path], [offset], [n_tokens], [len(ends)], [
                ends[-1] if len(ends) else None
            ], matrix_to_list_array(ends[None])

    schema = "path string, first bigint, tokens bigint, documents bigint, last_end bigint, ends array<bigint>"
    return map_batches(
        repartition_for_compute(blocks, "path", "first"), scan_blocks, schema
    )


def _exclusive_prefix_scan(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the token count, document count and offset of the last end id over all preceding rows in `window`."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        f"{name}_before": coalesce(F.sum(name).over(preceding), lit(0))
        for name in ("tokens", "documents")
    }
    return df.withColumns(sums).withColumn(
        "end_before", expr("max(tokens_before + last_end)").over(preceding)
    )


def count_tokens(
    files: DataFrame, end_id: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count tokens per document, reading `files` (path, size_bytes) as a single stream ordered by path.

    Returns position (zero-based document index), start (token offset in the stream), n_tokens (excluding the end
    id), and the path and end_in_file of the end id. A document may span any number of blocks and files, and
    consecutive end ids delimit an empty document. Tokens after the last end id form a final document with null
    path and end_in_file. Files are deduplicated by path. Empty files, rows with nulls, trailing bytes in a file
    that do not form a complete id, and other columns are ignored.
    """
    scanned = materialize(_find_document_ends(files, end_id, id_bytes, block_tokens))
    blocks = materialize(
        _exclusive_prefix_scan(
            with_range_slices(scanned, ["path", "first"]),
            Window.partitionBy(SLICE_COLUMN).orderBy("path", "first"),
        )
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("tokens", "documents")]
    agg_exprs.append(expr("max(tokens_before + last_end) AS last_end"))
    # The unpartitioned window processes only one row per shuffle partition.
    slices = materialize(
        _exclusive_prefix_scan(
            blocks.groupBy(SLICE_COLUMN).agg(*agg_exprs), Window.orderBy(SLICE_COLUMN)
        )
    )
    slice_offsets = slices.select(
        SLICE_COLUMN,
        struct("tokens_before", "documents_before", "end_before").alias("carried"),
    )
    block_offsets = blocks.join(broadcast(slice_offsets), SLICE_COLUMN).selectExpr(
        "path",
        "first",
        "carried.tokens_before + tokens_before AS origin",
        "carried.documents_before + documents_before AS documents_before",
        "coalesce(carried.tokens_before + end_before, carried.end_before, -1) AS end_before",
        "ends",
    )
    spans = "transform(ends, (end, i) -> struct(coalesce(origin + get(ends, i - 1), end_before) + 1 AS start, end))"
    terminated_docs = block_offsets.selectExpr(
        "*", f"posexplode({spans}) AS (i, span)"
    ).selectExpr(
        "documents_before + i AS position",
        "span.start",
        "origin + span.end - span.start AS n_tokens",
        "path",
        "first + span.end AS end_in_file",
    )
    trailing_doc = slices.agg(*agg_exprs).selectExpr(
        "documents AS position",
        "coalesce(last_end + 1, 0) AS start",
        "tokens - start AS n_tokens",
    )
    return terminated_docs.unionByName(
        trailing_doc.filter("n_tokens > 0"), allowMissingColumns=True
    )
