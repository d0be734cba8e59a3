"""Job registry. A job is a public function in a job module whose first parameters are (spark, data_dir)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from caderneta.basket import jobs as basket
from caderneta.credit import jobs as credit
from caderneta.fuel import jobs as fuel
from caderneta.macro import jobs as macro
from caderneta.models import (
    context_jobs,
    explanation_jobs,
    selection_jobs,
    serving_jobs,
    training_jobs,
    validation_jobs,
)
from caderneta.monitoring import jobs as monitoring
from caderneta.plans import jobs as plans
from caderneta.prices import jobs as prices
from caderneta.quality import jobs as quality
from caderneta.streaming import jobs as streaming

JOB_MODULES = (
    plans,
    fuel,
    basket,
    macro,
    prices,
    quality,
    credit,
    monitoring,
    training_jobs,
    selection_jobs,
    context_jobs,
    validation_jobs,
    serving_jobs,
    explanation_jobs,
    streaming,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__.startswith(module.__package__)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
