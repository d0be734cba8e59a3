"""Input table schemas and readers. Each table is a file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caderneta.sources.folders import Location

SCHEMAS = {
    "municipalities": """
        municipality_id bigint, city_name string, uf string, state_name string, region_name string,
        latitude double, longitude double""",
    "fuel_downloads": """
        download_id bigint, file_name string, fetched_at timestamp_ntz, http_status int, file_bytes binary""",
    "fuel_sheet_rows": "file_name string, row_idx int, cells array<string>",
    "basket_sheet_rows": "file_name string, row_idx int, cells array<string>",
    "collection_logs": "log_id bigint, log_name string, log_json string",
    "macro_payloads": "payload_id bigint, feed string, fetched_at timestamp_ntz, payload string",
    "source_pages": """
        snapshot_id bigint, page_url string, fetched_at timestamp_ntz, http_status int, html string""",
    "price_quotes": """
        quote_id bigint, site string, city_text string, uf string, item_code string, price_text string,
        observed_at timestamp_ntz, received_at timestamp_ntz""",
    "borrowers": """
        borrower_id bigint, updated_at timestamp_ntz, signed_up_on date, municipality_id bigint,
        birth_date date, sex string, occupation string, monthly_income double, dependants int,
        remarks string""",
    "loans": """
        loan_id bigint, borrower_id bigint, purchased_on date, product_kind string, price_cents bigint,
        instalment_count int, default_on date, default_cents bigint, contacts int, agreement string,
        recoveries array<struct<received_on: date, cents: bigint>>""",
    "instalments": """
        instalment_id bigint, loan_id bigint, borrower_id bigint, instalment_no int, due_on date,
        due_cents bigint, paid_on date, paid_cents bigint, recorded_at timestamp_ntz""",
    "model_scores": """
        score_id bigint, loan_id bigint, borrower_id bigint, model_name string, scored_at timestamp_ntz,
        received_at timestamp_ntz, score double, outcome int,
        inputs struct<income: double, debt_ratio: double, days_late: double, age: double>""",
}

# The official municipality list does not grow with data volume, and jobs broadcast per-municipality tables.
MAX_TABLE_BYTES = {"municipalities": 32 * 2**20}


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return an input table's location, raising a clear error if it is missing or exceeds its size limit."""
    location = Location(spark, str(data_dir)) / f"{name}.parquet"
    if not location.exists():
        raise FileNotFoundError(
            f"input table '{name}' is missing: expected it at {location.uri}"
        )
    if name in MAX_TABLE_BYTES and location.size_bytes() > MAX_TABLE_BYTES[name]:
        raise ValueError(
            f"input table '{name}' is broadcast and must not exceed {MAX_TABLE_BYTES[name]} bytes"
        )
    return location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_table_location(spark, data_dir, name).uri
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table with an inferred schema, for profiling jobs that do not assume specific columns."""
    return spark.read.parquet(resolve_table_location(spark, data_dir, name).uri)
