"""Food-basket jobs. Input tables are read from `data_dir` and any output tables are written to `out_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, localtimestamp

from caderneta.basket import coverage, headerless, logs, reports, sheets
from caderneta.operators.execution import ensure_parallelism, materialize
from caderneta.operators.sheets import Sheets
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_sheet_rows")


def _load_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    return sheets.locate_headers(ensure_parallelism(_read_sheet_rows(spark, data_dir)))


def _load_basket_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.consolidate(
        sheets.extract_yearly_cells(_load_sheets(spark, data_dir))
    )


def basket_consolidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    least_costs: int = sheets.DENSE_ROW_THRESHOLD,
) -> DataFrame:
    """Consolidate the yearly sheets into one long-format table of year, city and cost."""
    basket_sheets = _load_sheets(spark, data_dir)
    cells = materialize(sheets.extract_yearly_cells(basket_sheets, least_costs))
    basket = sheets.consolidate(cells)
    sorted_basket = basket.orderBy("ano", "cidade", "arquivo_origem", "col_idx")
    Store(spark, out_dir).write_all(
        {
            "basket": sorted_basket.withColumn("data_consolidacao", localtimestamp()),
            "basket_file_quarantine": sheets.find_rejected_files(basket_sheets, cells),
            "basket_value_quarantine": cells.filter("reason IS NOT NULL"),
        }
    )
    return basket


def basket_headerless_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover headerless sheets by inferring their column names from another export of the same survey."""
    files = materialize(headerless.infer_missing_headers(_load_sheets(spark, data_dir)))
    recovered_costs = headerless.extract_recovered_costs(files)
    Store(spark, out_dir).write_all(
        {
            "basket_rescued": recovered_costs.withColumn(
                "data_consolidacao", localtimestamp()
            ),
            "basket_rescue_quarantine": files.filter("reason IS NOT NULL").select(
                "file_name", "reason"
            ),
        }
    )
    return recovered_costs


def basket_first_row_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cost per year and city from the first row below the header, even if that row is sparse."""
    return sheets.consolidate(
        sheets.extract_yearly_cells(_load_sheets(spark, data_dir), least_costs=0)
    )


def basket_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly basket cost statistics and the year-over-year change in the mean."""
    return reports.year_statistics(_load_basket_costs(spark, data_dir))


def basket_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean basket cost and flag the five most and five least expensive."""
    return reports.city_ranking(_load_basket_costs(spark, data_dir))


def basket_city_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot basket costs to one row per city and one column per year."""
    return reports.city_year_matrix(_load_basket_costs(spark, data_dir))


def basket_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly basket cost per city from all month rows of the yearly sheets."""
    return sheets.aggregate_monthly_costs(_load_sheets(spark, data_dir))


def basket_column_first_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each city column's first non-null value and its type, even for sheets without a dense row."""
    store = Store(spark, out_dir)
    first_values = store.write(
        "basket_first_values", sheets.get_first_values(_load_sheets(spark, data_dir))
    )
    store.write(
        "basket_first_values_report", sheets.count_column_types_per_file(first_values)
    )
    return first_values


def basket_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the yearly coverage of each basket survey."""
    return coverage.missing_years(_read_sheet_rows(spark, data_dir))


def basket_collection_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 2018,
    last_year: int = 2025,
    as_of: date = date(2025, 8, 11),
    monthly: bool = False,
) -> DataFrame:
    """Plan the next collection run by listing each survey's expected periods and whether their files exist."""
    periods = coverage.get_expected_periods(first_year, last_year, as_of, monthly)
    backlog = materialize(
        coverage.build_collection_backlog(_read_sheet_rows(spark, data_dir), periods)
    )
    Store(spark, out_dir).write(
        "basket_work_list",
        backlog.filter("status = 'pendente'").drop("status", "arquivo"),
    )
    return backlog


def basket_file_spot_check(
    spark: SparkSession, data_dir: str, *, files_per_survey: int = 3, seed: int = 42
) -> DataFrame:
    """Check a deterministic sample of each survey's files for usable data."""
    return coverage.spot_check_files(
        _read_sheet_rows(spark, data_dir), files_per_survey, seed
    )


def collection_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    log_folder: str | None = None,
) -> DataFrame:
    """Ingest the uploaded run logs, or the files in `log_folder`, into tables of runs, files and errors."""
    raw_logs = (
        logs.read_logs_from_folder(spark, log_folder)
        if log_folder
        else read_table(spark, data_dir, "collection_logs")
    )
    parsed_logs = materialize(logs.parse_logs(raw_logs))
    output_tables = Store(spark, out_dir).write_all(
        {
            "collection_runs": logs.summarize_runs(parsed_logs).orderBy(
                desc("inicio_coleta"), desc("log_id")
            ),
            "collection_files": logs.extract_collected_files(parsed_logs),
            "collection_errors": logs.extract_error_messages(parsed_logs),
            "collection_log_quarantine": logs.find_malformed_logs(parsed_logs),
        }
    )
    return output_tables["collection_runs"]


def collection_success_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly success rate and data volume of collection runs."""
    return logs.summarize_monthly_success(
        read_table(spark, data_dir, "collection_logs")
    )
