"""Regional features for the payment state model: fuel prices, food basket cost and HDI of the borrower's state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, last

from caderneta.prices.panel import FUELS
from caderneta.prices.places import join_by_municipality

_STATE = ["uf", "state_name"]
_PANEL_COLUMNS = (*FUELS, "cesta_basica", "idhm")
REGIONAL_FEATURES = (*_PANEL_COLUMNS, "basket_burden")


def with_regional_features(
    examples: DataFrame, municipalities: DataFrame, panel: DataFrame
) -> DataFrame:
    """Add the monthly `panel` values as of each quarter end, and the ratio of food basket cost to income.

    Values are forward-filled with no age limit. The lookup table has one row per state and quarter.
    """
    state_window = Window.partitionBy(*_STATE).orderBy("ano", "mes")
    filled_df = panel.withColumns(
        {
            name: last(name, ignorenulls=True).over(state_window)
            for name in _PANEL_COLUMNS
        }
    )
    quarterly_df = filled_df.filter("mes % 3 = 0").selectExpr(
        *_STATE,
        "trunc(make_date(ano, mes, 1), 'quarter') AS quarter_start",
        *_PANEL_COLUMNS,
    )
    return (
        join_by_municipality(
            examples, municipalities.select("municipality_id", *_STATE)
        )
        .join(broadcast(quarterly_df), [*_STATE, "quarter_start"], "left")
        .selectExpr(
            *examples.columns, *_PANEL_COLUMNS, "cesta_basica / income AS basket_burden"
        )
    )
