"""Storage for a tokenized corpus as files of directly addressable codes, sorted by ascending document id.

The folder contains the data files and a Parquet table, `manifest`, that records each file's global token offset.
The manifest is written last. Any files it does not list are orphans from failed task attempts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat, lit, xxhash64

from caderneta.llm.addressable_codes import CodeFileReader, write_codes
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
from caderneta.llm.ragged import lengths_to_offsets, pack
from caderneta.llm.rows import salt_by
from caderneta.llm.task_files import (
    attempt_path,
    full_path,
    open_for_reading,
    open_for_writing,
    ensure_folder,
)
from caderneta.operators.execution import (
    repartition_for_compute,
    materialize_with_size,
    shuffle_partitions,
)
from caderneta.operators.lookups import join_lookup
from caderneta.operators.ordering import running_totals
from caderneta.sources.folders import Location

FILE_TOKENS = 2**22
_READ_TOKENS = 2**20
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"


def _iter_file_contents(
    batches: Batches,
    encoder: WorkerSingleton[PieceEncoder],
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and offsets for each output file."""
    chunk_iter = chunks(batches, "text", min(file_tokens, ENCODING_CHUNK_BYTES))
    while True:
        doc_ids, token_ids, lengths = [], [], []
        while (
            sum(map(len, token_ids)) < file_tokens
            and (chunk := next(chunk_iter, None)) is not None
        ):
            encoded, offsets = append_end_id(
                encoder.get().encode(chunk["text"]), end_id
            )
            doc_ids.append(chunk["doc_id"])
            token_ids.append(encoded)
            lengths.append(np.diff(offsets))
        if not token_ids:
            return
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), lengths_to_offsets(
            np.concatenate(lengths)
        )


def _read_documents(batches: Batches) -> Iterator[Columns]:
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        with open_for_reading(path) as file:
            doc_ids, offsets = (reader := CodeFileReader(file)).documents()
            batch_starts = np.unique(offsets[:-1] // _READ_TOKENS, return_index=True)[1]
            for first, last in pairwise([*batch_starts, len(doc_ids)]):
                bounds = offsets[first : last + 1]
                token_ids = pack(
                    reader.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield doc_ids[first:last], start + bounds[:-1], np.diff(
                    bounds
                ), token_ids


def _read_token_ranges(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        token_ids = []
        for path, rows in groupby(batch.to_pylist(), lambda row: row["path"]):
            with open_for_reading(path) as file:
                reader = CodeFileReader(file)
                token_ids += [reader[row["position"] - row["start"]] for row in rows]
        yield batch["position"], token_ids


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: WorkerSingleton[PieceEncoder],
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        file_tokens: int = FILE_TOKENS,
    ) -> TokenStore:
        """Encode each text without truncation, append `end_id`, and write files of about `file_tokens` tokens.

        A null or empty text encodes to just `end_id`, and documents are never split across files. Null ids sort
        first; rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty
        input produces an empty store. Raises FileExistsError if the folder already contains a store.
        """
        if self._manifest.exists():
            raise FileExistsError(f"{self.folder} already holds a token store")
        output_dir = ensure_folder(Location(self.spark, self.folder))

        def write_files(batches: Batches) -> Iterator[Columns]:
            for file_index, (doc_ids, token_ids, offsets) in enumerate(
                _iter_file_contents(batches, encoder, end_id, file_tokens)
            ):
                with open_for_writing(
                    path := attempt_path(output_dir, file_index, ".dac")
                ) as file:
                    write_codes(file, doc_ids, token_ids, offsets)
                yield [path.rpartition("/")[2]], [len(token_ids)], [len(doc_ids)]

        texts = docs.select(
            named(id_column).cast("bigint").alias("doc_id"),
            sanitize_text(text_column).alias("text"),
        )
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_texts = texts.repartitionByRange(
            shuffle_partitions(docs), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        files = materialize_with_size(
            map_batches(
                sorted_texts,
                write_files,
                "file string, n_tokens bigint, n_documents bigint",
            )
        )
        manifest = running_totals(files, [], ["file"], ["n_tokens"]).selectExpr(
            "file", "n_tokens_through - n_tokens AS start", "n_tokens", "n_documents"
        )
        manifest.write.parquet(self._manifest.uri)
        return self

    def files(self) -> DataFrame:
        """Read the manifest and add each file's fully qualified path."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest.uri)
        return manifest.withColumn(
            "path",
            concat(lit(full_path(Location(self.spark, self.folder)) + "/"), "file"),
        )

    def documents(self) -> DataFrame:
        """Read each document's doc_id, start (global token offset), n_tokens and ids (little-endian uint32 bytes)."""
        files = repartition_for_compute(self.files().select("path", "start"), "path")
        return map_batches(
            files,
            _read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return position and token_id for each distinct in-range `position`, decoding only those tokens."""
        bucket_expr = f"explode(sequence(start div {FILE_TOKENS}, (start + n_tokens) div {FILE_TOKENS})) AS stretch"
        file_buckets = self.files().selectExpr(
            "struct(path, start, n_tokens) AS file", bucket_expr
        )
        files_by_bucket = materialize_with_size(
            file_buckets.groupBy("stretch").agg(collect_list("file").alias("files"))
        )
        requested = positions.selectExpr(
            "position", f"position div {FILE_TOKENS} AS stretch"
        ).distinct()
        candidates = join_lookup(
            requested, files_by_bucket, ["stretch"], salt_by(requested, "position")
        )
        matched = candidates.selectExpr("position", "inline(files)").filter(
            "position - start BETWEEN 0 AND n_tokens - 1"
        )
        return map_batches(
            matched.sortWithinPartitions("position"),
            _read_token_ranges,
            "position bigint, token_id bigint",
        )

    @property
    def _manifest(self) -> Location:
        return Location(self.spark, self.folder) / "manifest"
