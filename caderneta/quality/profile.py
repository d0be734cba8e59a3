"""Schema-driven profiling for any table. All columns are profiled in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from caderneta.functions.dates import format_microseconds
from caderneta.functions.numbers import percent
from caderneta.functions.sketches import estimate_distinct
from caderneta.operators.execution import create_local_table, materialize
from caderneta.operators.ordering import top_k
from caderneta.operators.statistics import describe_frequencies

NUMERIC = "numeric"
TEMPORAL = "temporal"
TEXT = "text"
NESTED = "nested"

# Label for each column kind in the profile reports.
TYPE_LABELS = {NUMERIC: "numerica", TEMPORAL: "data", TEXT: "texto", NESTED: "texto"}

_TIMESTAMPS = (TimestampType, TimestampNTZType)


def column_kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    if isinstance(field.dataType, (DateType, *_TIMESTAMPS)):
        return TEMPORAL
    return (
        NESTED if isinstance(field.dataType, (ArrayType, MapType, StructType)) else TEXT
    )


def column(name: str) -> Column:
    """Return a column reference, quoting the name so it can contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def as_text(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, _TIMESTAMPS):
        return format_microseconds(value)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0, so they are not counted as distinct values.
        return (value + 0.0).cast("string")
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return to_json(value) if column_kind(field) == NESTED else value.cast("string")


def _column_types(df: DataFrame) -> DataFrame:
    column_types = [
        (field.name, TYPE_LABELS[column_kind(field)]) for field in df.schema
    ]
    return create_local_table(
        df.sparkSession, column_types, "coluna string, tipo string"
    )


def value_frequencies(df: DataFrame) -> DataFrame:
    """Return value counts for every column as coluna, valor (a nullable string) and frequency."""
    names = lit(df.columns).cast("array<string>")
    string_values = array(*[as_text(field) for field in df.schema]).cast(
        "array<string>"
    )
    value_counts = (
        df.select(posexplode(string_values).alias("position", "valor"))
        .groupBy("position", "valor")
        .count()
    )
    return value_counts.select(
        get(names, "position").alias("coluna"), "valor", col("count").alias("frequency")
    )


def _top_frequencies(frequencies: DataFrame, count: int) -> DataFrame:
    return top_k(
        frequencies.filter("valor IS NOT NULL"),
        ["coluna"],
        [desc("frequency"), "valor"],
        count,
        "posicao",
    )


def column_profile(df: DataFrame, num_examples: int = 5) -> DataFrame:
    """Return each column's type, distinct and null counts, and exact statistics or example values."""
    frequencies = materialize(value_frequencies(df))
    is_numeric = col("coluna").isin(
        [field.name for field in df.schema if column_kind(field) == NUMERIC]
    )
    counts = frequencies.groupBy("coluna").agg(
        F.sum("frequency").alias("registros"),
        F.count("valor").alias("valores_unicos"),
        expr("sum(if(valor IS NULL, frequency, 0)) AS valores_faltantes"),
    )
    numeric_values = frequencies.filter(is_numeric).selectExpr(
        "coluna", "try_cast(valor AS double) AS number", "frequency"
    )
    statistics = describe_frequencies(numeric_values, ["coluna"], "number")
    examples = (
        _top_frequencies(frequencies.filter(~is_numeric), num_examples)
        .groupBy("coluna")
        .agg(
            expr(
                "array_join(array_sort(collect_list(struct(posicao, valor))).valor, ', ') AS exemplos"
            )
        )
    )
    profile = _column_types(df)
    for column_stats in (counts, statistics, examples):
        profile = profile.join(broadcast(column_stats), "coluna", "left")
    return profile.fillna(
        0, ["registros", "valores_unicos", "valores_faltantes"]
    ).select(
        "coluna",
        "tipo",
        "registros",
        "valores_unicos",
        "valores_faltantes",
        F.round(percent("valores_faltantes", "registros"), 2).alias("pct_faltantes"),
        col("minimum").alias("minimo"),
        col("maximum").alias("maximo"),
        _round_two_decimals("mean").alias("media"),
        _round_two_decimals("median").alias("mediana"),
        _round_two_decimals("std").alias("desvio_padrao"),
        "exemplos",
    )


def _round_two_decimals(name: str) -> Column:
    """Round half up to two decimals, first removing floating-point error that could make an exact half round down."""
    return F.round(F.round(name, 9), 2)


def top_values(df: DataFrame, count: int = 3) -> DataFrame:
    """Return the most frequent values of each text, date and timestamp column, with their percentage of all rows."""
    non_numeric_df = df.select(
        [
            column(field.name)
            for field in df.schema
            if column_kind(field) in (TEXT, TEMPORAL)
        ]
    )
    return _top_frequencies(value_frequencies(non_numeric_df), count).select(
        "coluna",
        "posicao",
        "valor",
        col("frequency").alias("ocorrencias"),
        percent("frequency", df.agg(F.count("*")).scalar()).alias("pct"),
    )


def _aggregate_column_metrics(
    df: DataFrame, build_metrics: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column with column_name and the `build_metrics(field)` metrics, in a single aggregation."""
    metric_structs = [
        struct(
            lit(field.name).alias("column_name"),
            *[metric.alias(name) for name, metric in build_metrics(field).items()],
        )
        for field in df.schema
    ]
    return df.agg(array(*metric_structs).alias("records")).select(inline("records"))


def _row_and_null_counts(field: StructField) -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(column(field.name)),
    }


def completeness(df: DataFrame) -> DataFrame:
    """Return each column's type, row count and null count. Much cheaper than the full profile."""
    counts = _aggregate_column_metrics(
        df,
        lambda field: {
            "tipo": lit(TYPE_LABELS[column_kind(field)]),
            **_row_and_null_counts(field),
        },
    )
    return counts.toDF("coluna", "tipo", "registros", "valores_faltantes")


def missing_values(column_stats: DataFrame) -> DataFrame:
    """Return the columns with nulls, by descending null count, with the table's total and null cell counts.

    Expects the output of `column_profile` or `completeness`.
    """
    return (
        column_stats.selectExpr(
            "coluna",
            "valores_faltantes",
            "try_divide(100D * valores_faltantes, registros) AS pct_faltantes",
            "sum(registros) OVER () AS total_celulas",
            "sum(valores_faltantes) OVER () AS celulas_faltantes",
        )
        .filter("valores_faltantes > 0")
        .orderBy(desc("valores_faltantes"), "coluna")
    )


def type_summary(column_stats: DataFrame) -> DataFrame:
    """Count the numeric, text and date columns and report the completeness of each type.

    Expects the output of `column_profile` or `completeness`.
    """
    total_cells = F.sum("registros")
    return column_stats.groupBy("tipo").agg(
        F.count("*").alias("colunas"),
        array_join(sort_array(collect_list("coluna")), ",").alias("nomes"),
        percent(total_cells - F.sum("valores_faltantes"), total_cells).alias(
            "pct_preenchido"
        ),
    )


def first_and_last_rows(
    df: DataFrame, order_by: Sequence[str], count: int = 3
) -> DataFrame:
    """Return the first and last `count` rows in the given order, labelled 'first' or 'last' in `extremo`."""
    first = df.orderBy([column(name).asc() for name in order_by]).limit(count)
    last = df.orderBy([column(name).desc() for name in order_by]).limit(count)
    return first.selectExpr("'first' AS extremo", "*").union(
        last.selectExpr("'last' AS extremo", "*")
    )


def find_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the combinations of `key_cols` values that occur more than once, with their counts in `copias`."""
    return (
        df.groupBy([column(name) for name in key_cols])
        .agg(F.count("*").alias("copias"))
        .filter("copias > 1")
    )


def duplicate_summary(
    df: DataFrame, duplicates_by_scope: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per named `find_duplicates` result, with duplicate counts and the largest group size."""
    summaries = [
        duplicates.selectExpr(
            f"'{scope}' AS scope",
            "zeroifnull(sum(copias - 1)) AS duplicados",
            "zeroifnull(sum(copias)) AS linhas_envolvidas",
            "max(copias) AS most_copies",
        )
        for scope, duplicates in duplicates_by_scope.items()
    ]
    return (
        reduce(DataFrame.union, summaries)
        .withColumn("registros", df.agg(F.count("*")).scalar())
        .selectExpr(
            "scope",
            "registros",
            "registros - duplicados AS distintos",
            "duplicados",
            "linhas_envolvidas",
            "coalesce(most_copies, least(registros, 1)) AS maior_grupo",
        )
        .withColumn("pct_duplicados", percent("duplicados", "registros"))
    )


def approximate_profile(
    df: DataFrame, quantile_cols: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Return null and approximate distinct counts per column, plus the median and 99th percentile of `quantile_cols`.

    Map tasks emit only fixed-size sketches, so no input rows are shuffled.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        quantiles = (
            percentile_approx(value, [0.5, 0.99], accuracy)
            if field.name in quantile_cols
            else array()
        )
        return {
            **_row_and_null_counts(field),
            "distinct_estimate": estimate_distinct(value),
            "p50": get(quantiles, 0),
            "p99": get(quantiles, 1),
        }

    return _aggregate_column_metrics(df, build_metrics)
