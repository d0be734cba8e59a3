"""End-to-end macroeconomic pipeline: run all collectors and report the status of each dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caderneta.macro import jobs
from caderneta.operators.execution import map_concurrently, create_local_table
from caderneta.sources.inventory import stored_files
from caderneta.sources.store import Store

log = logging.getLogger(__name__)

COLLECTORS = {
    jobs.SERIES_TABLE: jobs.macro_series_ingest,
    jobs.REVENUE_TABLE: jobs.state_revenue_ingest,
    jobs.DEVELOPMENT_TABLE: jobs.hdi_ingest,
}


def macro_collection_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the series, revenue and human development collectors and report what each one wrote.

    Counts come from reading the new snapshots back. A collector that fails or produces no rows is reported
    as 'erro' and does not stop the others.
    """
    store = Store(spark, out_dir)

    def run_collector(dataset: str) -> tuple[str, str, int, int]:
        try:
            COLLECTORS[dataset](spark, data_dir, store.root.uri)
            snapshot = store.read(dataset)
            if row_count := snapshot.count():
                return dataset, "coletado", row_count, len(snapshot.columns)
            log.warning("the collector of '%s' found no rows", dataset)
        except Exception:
            log.exception("the collector of '%s' failed", dataset)
        return dataset, "erro", 0, 0

    results = map_concurrently(run_collector, COLLECTORS)
    succeeded = [dataset for dataset, status, *_ in results if status == "coletado"]
    success_rate = 100 * len(succeeded) / len(COLLECTORS)
    status_report = create_local_table(
        spark,
        [(*result, success_rate) for result in results],
        "dataset string, status string, registros bigint, colunas int, taxa_sucesso double",
    )
    store.write_all(
        {
            "macro_run_status": status_report,
            "macro_run_files": stored_files(store, succeeded),
        }
    )
    return status_report
