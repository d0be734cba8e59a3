"""Tests that downstream jobs reuse up-to-date cached tables and that intermediate tables are deleted after use."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from caderneta.credit import jobs as credit
from caderneta.fuel import jobs as fuel
from caderneta.operators.execution import (
    run_concurrently,
    materialize,
    materialize_result,
)
from caderneta.sources.reuse import CachedTable
from caderneta.streaming.feeds import TableStream
from tests.support import assert_same_rows, collect_sorted_rows, write_inputs


def is_on_disk(stashed) -> bool:
    return Path(urlparse(stashed.inputFiles()[0]).path).exists()


@pytest.mark.parametrize(
    "earlier, later, costly_step",
    [
        (
            credit.payment_states,
            credit.expected_loss,
            "caderneta.credit.states.payment_states",
        ),
        (
            fuel.fuel_summary_consolidate,
            fuel.fuel_index_month_state,
            "caderneta.fuel.sheets.locate_headers",
        ),
    ],
)
def test_downstream_job_skips_cached_step_and_returns_same_rows(
    spark, tiny_dir, out_dir, earlier, later, costly_step
):
    expected = later(spark, tiny_dir).toArrow()
    assert expected.num_rows
    earlier(spark, tiny_dir, out_dir)
    with mock.patch(costly_step, side_effect=AssertionError("computed again")):
        assert_same_rows(later(spark, tiny_dir, reuse_dir=out_dir), expected)


def test_cache_misses_when_table_is_absent_or_inputs_or_settings_differ(
    spark, tmp_path, out_dir, store
):
    june, july = (
        CachedTable("counts", ("borrowers",), str(date(2025, month, 1)))
        for month in (6, 7)
    )
    data_dir = write_inputs(tmp_path / "input", borrowers=[(1,)])

    def is_reused(table: CachedTable) -> bool:
        return collect_sorted_rows(
            table.stored_or(spark, data_dir, out_dir, lambda: spark.range(0))
        ) == [(0,)]

    assert not is_reused(june)
    store.write(june.name, spark.range(1), tag=june.tag(spark, data_dir, out_dir))
    assert is_reused(june) and not is_reused(july)
    write_inputs(tmp_path / "input", borrowers=[(1,), (2,)])
    assert not is_reused(june)


def test_materialize_result_deletes_only_its_own_intermediates_across_threads(spark):
    existing_df = materialize(spark.range(1))
    intermediates = []

    def build():
        intermediates.extend(
            run_concurrently(
                lambda: materialize(spark.range(2)),
                lambda: materialize_result(spark, lambda: spark.range(3)),
            )
        )
        return existing_df.union(intermediates[0]).union(intermediates[1])

    result = materialize_result(spark, build)
    assert result.count() == 6
    assert list(map(is_on_disk, [existing_df, *intermediates, result])) == [
        True,
        False,
        False,
        True,
    ]


def test_stream_deletes_intermediates_of_each_batch(tiny_dir, store):
    stream = TableStream(store, "scratch")
    materialized_batches = []
    stream.catch_up(
        stream.read(tiny_dir, "model_scores"),
        lambda batch, tag: materialized_batches.append(materialize(batch)),
    )
    assert list(map(is_on_disk, materialized_batches)) == [False] * 3
