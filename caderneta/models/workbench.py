"""Shared setup for state model jobs: labelled examples and access to saved models."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caderneta import __version__
from caderneta.credit.examples import (
    first_test_quarter,
    build_labelled_examples,
    build_quarter_features,
)
from caderneta.functions.dates import get_quarter_start, shift_months
from caderneta.models.classifiers import StateModel
from caderneta.models.preparation import TrainingData, training_data
from caderneta.models.versions import ModelVersions
from caderneta.operators.execution import materialize_result
from caderneta.sources.inventory import input_fingerprint
from caderneta.sources.store import Store
from caderneta.sources.tables import read_tables

BASELINE = "state_baseline"
BOOSTED = "state_boosted"
HYBRID = "state_hybrid"
TUNED = "state_forest"
RETRAINED = "state_retrained"
RECOVERY = "recovery_rate"

FEATURE_TABLE = "quarter_features"
SELECTED_FEATURES = "selected_features"
_FEATURE_INPUTS = ("instalments", "borrowers")

FitFunction = Callable[[TrainingData], StateModel]


class Workbench:
    """Materializes the features once so that training never recomputes them from the ledger.

    Jobs with the same `out_dir` reuse the stored features until the input files or `as_of` change.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, as_of: date
    ):
        self.store = Store(spark, out_dir)
        self.as_of = as_of
        self.tables = partial(read_tables, spark, data_dir)
        self._fingerprint = partial(input_fingerprint, spark, data_dir)

        def build_features() -> DataFrame:
            return build_quarter_features(*self.tables(*_FEATURE_INPUTS), as_of)

        if out_dir:
            self.features = self.store.write_once(
                FEATURE_TABLE, self.origin(*_FEATURE_INPUTS), build_features
            )
        else:
            self.features = materialize_result(spark, build_features)
        self.examples = build_labelled_examples(self.features, as_of)
        self.train = self.examples.filter("split = 'train'")
        self.test = self.examples.filter("split = 'test'")
        self.is_current = col("quarter_start") == get_quarter_start(as_of)
        self.first_test_quarter = first_test_quarter(as_of)
        self.last_labelled_quarter = shift_months(get_quarter_start(as_of), -3)

    def origin(self, *table_names: str) -> str:
        """Return a cache key built from the package version, `as_of` and a fingerprint of the tables' files."""
        return f"{__version__}/{self.as_of}/{self._fingerprint(*table_names)}"

    def quarters(self, start: date | None, end: date | None = None) -> DataFrame:
        """Return the examples with quarter_start in [`start`, `end`). None leaves that side unbounded."""
        examples = self.examples
        if start:
            examples = examples.filter(col("quarter_start") >= start)
        return examples.filter(col("quarter_start") < end) if end else examples

    def versions(self, name: str) -> ModelVersions:
        return ModelVersions(self.store, name)

    def save_and_activate(self, name: str, model: StateModel, **metadata) -> str:
        """Save and activate a model fitted on the training split, and return its version."""
        version = self.versions(name).save(
            model, fitted_before=self.first_test_quarter, **metadata
        )
        self.versions(name).activate(version)
        return version

    def train_and_activate(self, name: str, fit_fn: FitFunction) -> str:
        with training_data(self.train) as data:
            return self.save_and_activate(name, fit_fn(data), fit_rows=data.count)

    def active_model(self, name: str, fit_fn: FitFunction) -> tuple[str, StateModel]:
        """Load the active model and return (version, model), training one first if none is active."""
        version = self.versions(name).active() or self.train_and_activate(name, fit_fn)
        return version, self.versions(name).load(version)
