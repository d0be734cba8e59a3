"""Parse monthly indicators from a statistics service's nested JSON responses and merge their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from caderneta.functions.documents import parse_json
from caderneta.functions.numbers import parse_decimal_comma
from caderneta.operators.execution import compute_once, ensure_parallelism

INFLATION = "IPCA"
UNEMPLOYMENT = "Desemprego"
NATIONWIDE = "Brasil"

SERIES_KEY = ["variavel", "localidade", "data"]

RESPONSE_SCHEMA = """array<struct<
    variavel: string,
    unidade: string,
    resultados: array<struct<
        classificacoes: array<struct<categoria: struct<nome: string>>>,
        series: array<struct<serie: map<string, string>>>>>>>"""


def parse_series_entries(payloads: DataFrame) -> DataFrame:
    """Flatten 'series' feed payloads into period-value rows, with a rejection `reason` for invalid entries.

    A malformed payload produces a single row with a null period, as does each item, result or
    first series that is not a JSON object.
    """
    parsed_df = ensure_parallelism(payloads.filter("feed = 'series'")).select(
        "payload_id",
        "fetched_at",
        parse_json(col("payload"), RESPONSE_SCHEMA).alias("answer"),
    )
    entries = (
        parsed_df.selectExpr(
            "payload_id", "fetched_at", "answer IS NULL AS is_malformed", "answer"
        )
        .selectExpr("* EXCEPT (answer)", "posexplode_outer(answer) AS (item_no, item)")
        .selectExpr("*", "posexplode_outer(item.resultados) AS (result_no, result)")
        .selectExpr(
            "payload_id",
            "fetched_at",
            "is_malformed",
            """item_no IS NOT NULL AND item IS NULL OR result_no IS NOT NULL AND result IS NULL
               OR array_size(result.series) > 0 AND get(result.series, 0) IS NULL AS is_stray""",
            f"coalesce(get(result.classificacoes, 0).categoria.nome, '{NATIONWIDE}') AS localidade",
            f"coalesce(item.variavel, '{INFLATION}') AS variavel",
            "coalesce(item.unidade, '%') AS unidade",
            "explode_outer(get(result.series, 0).serie) AS (periodo, valor_texto)",
        )
        .filter("is_malformed OR is_stray OR periodo IS NOT NULL")
        .transform(compute_once, {"valor": parse_decimal_comma(col("valor_texto"))})
    )
    reason = (
        when(col("is_malformed"), "malformed_payload")
        .when(col("is_stray"), "unreadable_element")
        .when(~col("periodo").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"), "bad_period")
        .when(col("valor").isNull(), "no_value")
    )
    return entries.withColumn("reason", reason).drop("is_malformed", "is_stray")


def valid_observations(entries: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_series_entries` with date columns, keeping duplicates and revisions."""
    return entries.filter("reason IS NULL").selectExpr(
        "payload_id",
        "fetched_at",
        "periodo",
        "try_cast(concat(left(periodo, 4), '-', substr(periodo, 5)) AS date) AS data",
        "year(data) AS ano",
        "month(data) AS mes",
        "localidade",
        "variavel",
        "unidade",
        "valor",
    )


def series_summary(observations: DataFrame) -> DataFrame:
    """Compute the row count, first and last month and location count per variable, plus a 'total' row."""
    return (
        observations.rollup("variavel")
        .agg(
            count("*").alias("registros"),
            F.min("data").alias("primeiro_mes"),
            F.max("data").alias("ultimo_mes"),
            count_distinct("localidade").alias("localidades"),
        )
        .fillna({"variavel": "total"})
    )


def upsert_observations(
    observations: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Merge observations with `existing_df` and return the latest value per variable, location and month.

    The latest record is the maximum of (fetched_at, payload_id, valor), so the upsert is idempotent and
    independent of merge order and batching.
    """
    candidates = observations.selectExpr(
        *SERIES_KEY,
        "valor",
        "payload_id",
        "fetched_at",
        "fetched_at AS first_fetched_at",
    )
    if existing_df is not None:
        candidates = candidates.unionByName(existing_df)
    return (
        candidates.groupBy(*SERIES_KEY)
        .agg(
            F.max(struct("fetched_at", "payload_id", "valor")).alias("newest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select(
            *SERIES_KEY,
            "newest.valor",
            "newest.payload_id",
            "newest.fetched_at",
            "first_fetched_at",
        )
    )


def current_values(payloads: DataFrame) -> DataFrame:
    """Parse the stored payloads and return the latest value per variable, location and month."""
    return upsert_observations(valid_observations(parse_series_entries(payloads)))
