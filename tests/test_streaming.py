from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caderneta.operators.execution import create_local_table
from caderneta.plain_sql import build_standalone_sql
from caderneta.streaming import jobs, quotes, scores, workbooks
from caderneta.streaming.ledgers import append_new_rows
from tests.support import (
    assert_near_quantile,
    assert_same_rows,
    make_input_table,
    collect_sorted_rows,
    run_sql,
    make_workbook,
    write_inputs,
)

HEADER = ["ESTADO", "PRODUTO"]
EARLY = datetime(2023, 1, 9)
LATE = datetime(2023, 1, 10)


def append_input_file(data_dir: Path, table_name: str, rows) -> None:
    """Write a new Parquet part file to the input table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, out_dir, stop_at_commit):
    """Return a runner that streams a table as three files, fails the second commit to `stored_table` and restarts."""

    def run(job, table_name: str, stored_table: str):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        batch_size = len(rows) // 3
        append_input_file(tmp_path, table_name, rows[:batch_size])
        append_input_file(tmp_path, table_name, rows[batch_size : 2 * batch_size])
        stop_at_commit(stored_table, occurrence=2)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, str(tmp_path), out_dir)
        append_input_file(tmp_path, table_name, rows[2 * batch_size :])
        return job(spark, str(tmp_path), out_dir)

    return run


def test_observations_are_written_exactly_once_after_restart(
    run_with_a_stop, awkward_dir, store
):
    result = run_with_a_stop(
        jobs.stream_quote_dedupe, "price_quotes", quotes.QUARANTINE_TABLE
    )
    assert_same_rows(
        result, run_sql(build_standalone_sql("stream_quote_dedupe"), awkward_dir)
    )
    undated_quotes = run_sql("FROM price_quotes WHERE observed_at IS NULL", awkward_dir)
    assert_same_rows(store.read(quotes.QUARANTINE_TABLE).drop("reason"), undated_quotes)


@pytest.mark.parametrize(
    "stopped_at", [scores.DAILY_COUNTS_TABLE, scores.METRICS_TABLE]
)
def test_sliding_metrics_are_correct_after_restart(
    run_with_a_stop, awkward_dir, stopped_at
):
    result = run_with_a_stop(jobs.stream_sliding_metrics, "model_scores", stopped_at)
    assert_same_rows(
        result, run_sql(build_standalone_sql("stream_sliding_metrics"), awkward_dir)
    )


def test_price_index_stays_within_error_bounds_after_restart(
    run_with_a_stop, awkward_dir
):
    index_df = run_with_a_stop(
        jobs.stream_price_index, "price_quotes", quotes.PRICE_INDEX_TABLE
    )
    exact_index = run_sql(build_standalone_sql("exact_price_index"), awkward_dir)
    assert_same_rows(
        index_df.drop("preco_mediano", "num_cidades"),
        exact_index.drop_columns(["prices", "cities"]),
    )
    estimates = {row[:3]: row for row in index_df.collect()}
    for group in exact_index.to_pylist():
        estimate = estimates[group["item_code"], group["uf"], group["month_start"]]
        assert_near_quantile(estimate.preco_mediano, group["prices"], 0.5, 0.01)
        assert estimate.num_cidades == pytest.approx(group["cities"], rel=0.05, abs=2)


def test_new_quote_rewrites_only_its_month_partition_of_price_index(
    spark, tmp_path, out_dir, store
):
    def ingest_quotes(*new_quotes: tuple[str | None, int, str]):
        rows = [
            (1, "a.example", "Vila", "AA", item, price, datetime(2025, month, 5))
            for item, month, price in new_quotes
        ]
        append_input_file(
            tmp_path, "price_quotes", make_input_table("price_quotes", rows)
        )
        return jobs.stream_price_index(spark, str(tmp_path), out_dir)

    ingest_quotes(
        ("agua", 4, "10"), ("agua", 5, "10"), ("glp", 5, "99"), (None, 5, "1")
    )
    april_files = store.read(quotes.PRICE_INDEX_TABLE, [date(2025, 4, 1)]).inputFiles()
    index_df = ingest_quotes(("agua", 5, "20"), (None, 5, "3"))
    means = collect_sorted_rows(
        index_df, "item_code", "month(month_start)", "num_registros", "preco_medio"
    )
    assert means == [
        (None, 5, 2, 2.0),
        ("agua", 4, 1, 10.0),
        ("agua", 5, 2, 15.0),
        ("glp", 5, 1, 99.0),
    ]
    assert april_files and set(april_files) < set(index_df.inputFiles())


def test_append_new_rows_compacts_small_folders_and_stays_idempotent(
    spark, store, monkeypatch
):
    def append_batch(batch_id: int, *days: date) -> list[tuple]:
        batch_df = create_local_table(
            spark,
            [(day, day.replace(day=1)) for day in days],
            "day date, month_start date",
        )
        return collect_sorted_rows(
            append_new_rows(
                store, "days", batch_df, ["day"], "day", f"batch-{batch_id}"
            ),
            "day",
        )

    monkeypatch.setattr("caderneta.sources.store.MOST_SMALL_FOLDERS", 2)
    april_day = date(2025, 4, 1)
    may_days = [date(2025, 5, day) for day in range(1, 5)]
    append_batch(0, april_day, may_days[0])
    april_folder = store.folders("days")[0]
    for batch_id, day in enumerate(may_days[1:], 1):
        assert (
            append_batch(batch_id, may_days[0], day)
            == append_batch(batch_id, may_days[0], day)
            == [(day,)]
        )
    assert collect_sorted_rows(store.read("days"), "day") == list(
        zip([april_day, *may_days])
    )
    assert len(store.folders("days")) == 3 and april_folder in store.folders("days")


def test_late_quote_repair_is_correct_after_restart(run_with_a_stop, awkward_dir):
    result = run_with_a_stop(jobs.late_quote_repair, "price_quotes", quotes.LATE_TABLE)
    assert_same_rows(
        result, run_sql(build_standalone_sql("late_quote_repair"), awkward_dir)
    )


def test_newer_export_repairs_only_months_with_late_quotes(
    spark, tmp_path, out_dir, store
):
    def make_quote(
        quote_id: int, month: int, price: str, received_at: datetime
    ) -> tuple:
        return (
            quote_id,
            "site.example",
            "Vila",
            "AA",
            "agua",
            price,
            datetime(2025, month, 5),
            received_at,
        )

    def run_repair(rows: list[tuple]):
        return jobs.late_quote_repair(
            spark, write_inputs(tmp_path, price_quotes=rows), out_dir, batches=1
        )

    on_time_quotes = [
        make_quote(1, 4, "10", datetime(2025, 6, 1)),
        make_quote(2, 5, "10", datetime(2025, 6, 1)),
    ]
    late_quote = make_quote(3, 5, "20", datetime(2025, 7, 1))
    run_repair(on_time_quotes)
    april_files = store.read(
        quotes.MONTHLY_PRICES_TABLE, [date(2025, 4, 1)]
    ).inputFiles()
    repaired = run_repair([*on_time_quotes, late_quote, late_quote])
    assert collect_sorted_rows(
        repaired,
        "month(month_start)",
        "late_quotes",
        "mean_before",
        "mean_after",
        "month_rewritten",
    ) == [
        (4, 0, 10.0, 10.0, False),
        (5, 1, 10.0, 15.0, True),
    ]
    assert set(april_files) < set(repaired.inputFiles())
    assert sorted(
        run_repair([*on_time_quotes, late_quote, late_quote]).inputFiles()
    ) == sorted(repaired.inputFiles())


def test_redelivered_late_quote_is_counted_once_after_closing_date_advances(
    spark, tmp_path, out_dir
):
    quote = (
        1,
        "site.example",
        "Vila",
        "AA",
        "agua",
        "10",
        datetime(2025, 6, 5),
        datetime(2025, 7, 5),
    )
    for closed_on in (date(2025, 7, 1), date(2025, 8, 1)):
        append_input_file(
            tmp_path, "price_quotes", make_input_table("price_quotes", [quote])
        )
        repaired = jobs.late_quote_repair(
            spark, str(tmp_path), out_dir, closed_on=closed_on
        )
    assert collect_sorted_rows(repaired, "on_time_quotes", "late_quotes") == [(0, 1)]


def test_workbook_ingest_keeps_latest_revision_regardless_of_arrival_order(
    spark, tmp_path, out_dir, store, stop_at_commit
):
    revised_file, unchanged_file, emptied_file = (
        f"resumo_2023-01-01_2023-01-07_{tag}.xlsx"
        for tag in ("revised", "kept", "emptied")
    )
    first_batch = [
        (
            1,
            revised_file,
            EARLY,
            200,
            make_workbook(HEADER, ["A", "old"], ["B", "old"]),
        ),
        (2, unchanged_file, LATE, 200, make_workbook(HEADER, ["A", "newest"])),
        (3, emptied_file, EARLY, 200, make_workbook(HEADER, ["A", "gone"])),
    ]
    second_batch = [
        (
            4,
            revised_file,
            EARLY,
            200,
            make_workbook(["Pesquisa"], HEADER, ["A", "new"]),
        ),
        (5, unchanged_file, EARLY, 200, make_workbook(HEADER, ["A", "stale"])),
        (6, emptied_file, LATE, 200, make_workbook()),
        (7, revised_file, LATE, 503, None),
    ]
    append_input_file(
        tmp_path, "fuel_downloads", make_input_table("fuel_downloads", first_batch)
    )
    jobs.stream_workbook_ingest(spark, str(tmp_path), out_dir)
    append_input_file(
        tmp_path, "fuel_downloads", make_input_table("fuel_downloads", second_batch)
    )
    stop_at_commit(workbooks.FILES_TABLE)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        jobs.stream_workbook_ingest(spark, str(tmp_path), out_dir)
    files_df = jobs.stream_workbook_ingest(spark, str(tmp_path), out_dir)
    file_outcomes = collect_sorted_rows(files_df, "download_id", "outcome", "data_rows")
    assert file_outcomes == [
        (2, "accepted", 1),
        (4, "accepted", 1),
        (6, "no_header", 0),
    ]
    assert collect_sorted_rows(
        store.read(workbooks.ROWS), "file_name", "cells['PRODUTO']"
    ) == [(unchanged_file, "newest"), (revised_file, "new")]
    assert collect_sorted_rows(
        store.read(workbooks.QUARANTINE), "download_id", "reason"
    ) == [(6, "no_header"), (7, "bad_status")]
