"""Parse state tax revenue from two JSON feeds: one with tabular rows and one with records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from caderneta.functions.documents import parse_json
from caderneta.operators.execution import compute_once

LINES_SCHEMA = "array<array<string>>"
RECORDS_SCHEMA = (
    "array<struct<ano: int, uf: string, valor_milhoes: double, fonte: string>>"
)

_HAS_VALUE = "array_size(line) >= 6 AND get(line, 4) NOT IN ('', '...')"


def parse_revenue(payloads: DataFrame) -> DataFrame:
    """Parse revenue payloads into `lines` or `records`, depending on the feed; both are null if parsing fails."""
    feed, payload = col("feed"), col("payload")
    parsed_columns = {
        "lines": when(feed == "revenue_table", parse_json(payload, LINES_SCHEMA)),
        "records": when(feed == "revenue_records", parse_json(payload, RECORDS_SCHEMA)),
    }
    revenue_payloads = payloads.filter(feed.isin("revenue_table", "revenue_records"))
    return compute_once(revenue_payloads, parsed_columns).select(
        "payload_id", "feed", *parsed_columns
    )


def malformed_revenue(parsed_df: DataFrame) -> DataFrame:
    """Return malformed revenue payloads and the position of each rejected line or record, with the reason."""
    reasons_expr = f"""coalesce(
        transform(records, record -> if(record IS NULL, 'unreadable_element', NULL)),
        transform(lines, (line, line_no) -> CASE WHEN line_no = 0 OR {_HAS_VALUE} THEN NULL
                                                 WHEN line IS NULL THEN 'unreadable_element'
                                                 ELSE 'no_value' END),
        array('malformed_payload'))"""
    validated_df = parsed_df.selectExpr(
        "payload_id", "feed", f"posexplode({reasons_expr}) AS (position, reason)"
    )
    return validated_df.dropna().withColumn(
        "position", expr("if(reason = 'malformed_payload', NULL, position)")
    )


def state_revenue(parsed_df: DataFrame) -> DataFrame:
    """Union and deduplicate both feeds; columns missing from a feed are null."""
    lines_df = (
        parsed_df.selectExpr("posexplode(lines) AS (line_no, line)")
        .filter(f"line_no > 0 AND {_HAS_VALUE}")
        .selectExpr(
            "line[2] AS territorio",
            "line[4] AS valor_texto",
            "line[5] AS periodo",
            r"int(regexp_substr(periodo, r'\A[0-9]{4}\z')) AS ano",
            "'tabela' AS fonte",
        )
    )
    records_df = (
        parsed_df.selectExpr("explode(records) AS record")
        .filter("record IS NOT NULL")
        .select("record.*")
    )
    return (
        records_df.unionByName(lines_df, allowMissingColumns=True)
        .select(
            "ano",
            "uf",
            "valor_milhoes",
            "territorio",
            "valor_texto",
            "periodo",
            "fonte",
        )
        .distinct()
    )


def count_rows_per_source(revenue_df: DataFrame) -> DataFrame:
    """Return the row count and year range for each source."""
    return revenue_df.groupBy("fonte").agg(
        count("*").alias("registros"),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
    )
