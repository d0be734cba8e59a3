"""Check that results are unchanged when every Python task fails at the end of its first attempt and is retried."""

from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from caderneta.llm.flat_tokens import count_tokens, list_token_files, write_flat_tokens
from caderneta.llm.jobs import BYTE_VOCABULARY
from caderneta.llm.pieces import library_encoder, tokenizer_path
from caderneta.llm.simhash import simhash_groups
from caderneta.llm.token_store import TokenStore
from caderneta.session import build_session
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

END_ID = 50256


def collect_job_results(spark: SparkSession, folder: Path) -> list[list[tuple]]:
    docs_df = documents(spark, make_edge_case_rows())
    encoder = library_encoder(
        spark, tokenizer_path(BYTE_VOCABULARY), match_special=False
    )
    stored_df = (
        TokenStore(spark, str(folder / "codes"))
        .write(docs_df, encoder, END_ID)
        .documents()
    )
    written_df = write_flat_tokens(docs_df, str(folder / "flat"), encoder, END_ID)
    reported_files_df = list_token_files(spark, str(folder / "flat")).join(
        written_df, "path", "semi"
    )
    counts_df = count_tokens(reported_files_df, END_ID).join(
        written_df, ["path", "end_in_file"], "full"
    )
    return [
        collect_sorted_rows(stored_df),
        collect_sorted_rows(counts_df, "doc_id", "n_tokens"),
        collect_sorted_rows(simhash_groups(docs_df)),
    ]


def results_after_losses(folder: Path) -> list[list[tuple]]:
    """Run the jobs with injected task failures. Needs its own process, as the shared session never retries tasks."""
    original_map_in_arrow = DataFrame.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a loss that is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    with build_session("local[4,2]", spark_conf) as spark, mock.patch.object(
        DataFrame, "mapInArrow", failing_map_in_arrow
    ):
        spark.sparkContext.setLogLevel("OFF")
        return collect_job_results(spark, folder)


def test_files_from_failed_attempts_are_ignored(spark, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(results_after_losses, tmp_path / "retried")
        assert collect_job_results(spark, tmp_path / "calm") == retry_future.result()
    for pattern in ("codes/*.dac", "flat/*.bin"):
        attempt_counts = Counter(
            path.name.rpartition("-")[0]
            for path in (tmp_path / "retried").glob(pattern)
        )
        assert set(attempt_counts.values()) == {2}
