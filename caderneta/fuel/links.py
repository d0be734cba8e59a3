"""Extract download links for weekly fuel workbooks from stored listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    posexplode,
    substring_index,
    when,
)

from caderneta.functions import html
from caderneta.functions.entities import decode_entities
from caderneta.functions.text import contains_any
from caderneta.fuel.names import (
    CITY_LEVEL,
    STATION_LEVEL,
    extract_period,
    extract_period_year,
)
from caderneta.sources.pages import get_successful_fetches


def harvest_links(
    pages: DataFrame, suffix: str = ".xlsx", path_part: str = "arquivos-lpc"
) -> DataFrame:
    """Return one row per link to a dated fuel workbook, with its absolute URL, kind and period.

    link_no is the link's position among all links on its page, which distinguishes duplicate links.
    """
    href = col("href")
    links = (
        get_successful_fetches(pages)
        .select(
            "snapshot_id",
            "page_url",
            posexplode(html.anchors(col("markup"))).alias("position", "anchor"),
        )
        .withColumn("href", decode_entities(col("anchor.href")))
        .filter(
            href.endswith(suffix)
            & href.contains(path_part)
            & contains_any(href, [CITY_LEVEL, STATION_LEVEL])
        )
        .withColumns(
            {
                "periodo": extract_period(href),
                "texto_link": html.extract_text(col("anchor.content")),
            }
        )
        .filter("periodo IS NOT NULL")
    )
    is_summary = contains_any(href, [CITY_LEVEL]) | contains_any(
        col("texto_link"), ["médios semanais"]
    )
    return links.select(
        "snapshot_id",
        (col("position") + 1).alias("link_no"),
        when(href.startswith("http"), href)
        .otherwise(html.resolve_url(col("page_url"), href))
        .alias("url"),
        when(is_summary, CITY_LEVEL).otherwise(STATION_LEVEL).alias("tipo"),
        "periodo",
        extract_period_year(col("periodo")).alias("ano"),
        "texto_link",
        substring_index(href, "/", -1).alias("nome_arquivo"),
    )


def count_links_per_kind(links: DataFrame) -> DataFrame:
    """Count the links of each kind and summarize the years they cover."""
    return links.groupBy("tipo").agg(
        count("*").alias("links"),
        count_distinct("ano").alias("anos"),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
    )
