"""Filter and clean stored web page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caderneta.functions.html import strip_comments_and_scripts
from caderneta.operators.execution import ensure_parallelism

HTTP_OK = 200


def get_successful_fetches(pages_df: DataFrame) -> DataFrame:
    """Return successful fetches, replacing `html` with `markup`, which has comments and scripts stripped."""
    successful_df = ensure_parallelism(
        pages_df.filter(f"http_status = {HTTP_OK} AND html IS NOT NULL")
    )
    return successful_df.withColumn(
        "markup", strip_comments_and_scripts(col("html"))
    ).drop("html")
