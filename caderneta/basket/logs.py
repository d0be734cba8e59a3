"""Parse and summarize the JSON logs written by basket collection runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    sha2,
    zeroifnull,
)

from caderneta.functions.dates import truncate_to_month, parse_iso_time
from caderneta.functions.documents import parse_json
from caderneta.functions.numbers import percent
from caderneta.operators.execution import compute_once
from caderneta.sources.files import read_files

LOG_SCHEMA = """struct<
    total_periodos: int, sucessos: int, falhas: int,
    arquivos_coletados: array<struct<
        arquivo: string, ano: int, periodo: string, tamanho_kb: double, timestamp: string>>,
    erros: array<string>,
    periodo_inicial: string, periodo_final: string, inicio_coleta: string, fim_coleta: string>"""


def read_logs_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's .json files as log rows, using a hash of each path as log_id."""
    return read_files(spark, folder, "*.json").selectExpr(
        "xxhash64(path) AS log_id",
        "file_name AS log_name",
        "make_valid_utf8(string(file_bytes)) AS log_json",
    )


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse log_json into a `log` struct, which is null if the text is not a well-formed JSON object."""
    parsed_logs = compute_once(logs, {"log": parse_json(col("log_json"), LOG_SCHEMA)})
    return parsed_logs.selectExpr(
        "log_id", "log_name", "log_json IS NULL AS is_empty", "log"
    )


def find_malformed_logs(parsed_logs: DataFrame) -> DataFrame:
    """Return unparseable logs and file list entries (identified by position), each with a rejection reason."""
    invalid_logs = parsed_logs.filter("log IS NULL").selectExpr(
        "log_id", "log_name", "if(is_empty, 'empty', 'malformed') AS reason"
    )
    entries = parsed_logs.select(
        "log_id",
        "log_name",
        posexplode("log.arquivos_coletados").alias("position", "entry"),
    )
    invalid_entries = (
        entries.filter("entry IS NULL")
        .drop("entry")
        .withColumn("reason", lit("unreadable_element"))
    )
    return invalid_entries.unionByName(invalid_logs, allowMissingColumns=True)


def summarize_runs(parsed_logs: DataFrame) -> DataFrame:
    """Return each valid log's counts, duration and volume, and whether the counts match its file and error lists."""
    runs = parsed_logs.filter("log IS NOT NULL").select(
        "log_id",
        "log.total_periodos",
        "log.sucessos",
        "log.falhas",
        parse_iso_time(col("log.inicio_coleta")).alias("inicio_coleta"),
        parse_iso_time(col("log.fim_coleta")).alias("fim_coleta"),
        expr("double(CAST(fim_coleta - inicio_coleta AS decimal(20, 6))) AS duracao_s"),
        percent("log.sucessos", "log.total_periodos").alias("taxa_sucesso"),
        expr("coalesce(log.arquivos_coletados, array()) AS files"),
        expr("size(files) AS arquivos"),
        expr("zeroifnull(array_size(log.erros)) AS erros"),
    )
    return runs.selectExpr(
        "* EXCEPT (files)",
        "aggregate(files.tamanho_kb, 0D, (total, kb) -> total + zeroifnull(kb)) AS tamanho_kb",
        "size(array_distinct(array_compact(files.ano))) AS anos",
        "(sucessos = arquivos AND falhas = erros AND arquivos + erros = total_periodos) IS TRUE AS consistente",
    )


def extract_collected_files(parsed_logs: DataFrame) -> DataFrame:
    """Return one row per collected file reported by a run."""
    files = parsed_logs.select(
        "log_id", inline(array_compact("log.arquivos_coletados"))
    )
    return files.withColumn("timestamp", parse_iso_time(col("timestamp")))


def extract_error_messages(parsed_logs: DataFrame) -> DataFrame:
    """Return one row per error reported by a run, with its position in the log."""
    return parsed_logs.select(
        "log_id", posexplode("log.erros").alias("position", "erro")
    )


def summarize_monthly_success(logs: DataFrame) -> DataFrame:
    """Deduplicate logs by content and aggregate runs, successes, failures, volume and mean duration by month."""
    successes = zeroifnull(F.sum("sucessos"))
    failures = zeroifnull(F.sum("falhas"))
    # Use a content hash as log_id so distinct() drops duplicate uploads without shuffling the raw JSON.
    return (
        summarize_runs(parse_logs(logs.withColumn("log_id", sha2("log_json", 256))))
        .filter("inicio_coleta IS NOT NULL")
        .distinct()
        .groupBy(truncate_to_month("inicio_coleta").alias("month_start"))
        .agg(
            count("*").alias("runs"),
            count_if(col("falhas") > 0).alias("failed_runs"),
            successes.alias("sucessos"),
            failures.alias("falhas"),
            F.sum("tamanho_kb").alias("tamanho_kb"),
            percent(successes, successes + failures).alias("taxa_sucesso"),
            avg("duracao_s").alias("duracao_media_s"),
        )
    )
