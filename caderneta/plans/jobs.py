"""Entry points for the end-to-end pipelines."""

from caderneta.plans.basket_run import basket_report_set
from caderneta.plans.fuel_run import fuel_workbooks_to_index
from caderneta.plans.internal_refresh import internal_refresh_45_days
from caderneta.plans.macro_run import macro_collection_run
from caderneta.plans.refresh_cycle import refresh_cycle_run

__all__ = [
    "basket_report_set",
    "fuel_workbooks_to_index",
    "internal_refresh_45_days",
    "macro_collection_run",
    "refresh_cycle_run",
]
