"""Model registry: numbered model versions, their metadata and the currently active version."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import GBTRegressionModel

from caderneta.models.classifiers import BoostedModel, FittedModel, MulticlassModel
from caderneta.models.preparation import Preparation, fit_partitions
from caderneta.models.recovery import RecoveryModel
from caderneta.models.transitions import TransitionModel
from caderneta.operators.execution import map_concurrently
from caderneta.sources.folders import Location
from caderneta.sources.store import Snapshots, Store

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        BoostedModel,
        MulticlassModel,
        RecoveryModel,
        TransitionModel,
        GBTClassificationModel,
        GBTRegressionModel,
        LogisticRegressionModel,
        PipelineModel,
        RandomForestClassificationModel,
    )
}


class ModelVersions:
    """Immutable versions of a named model, stored under `<store>/models/<name>`."""

    def __init__(self, store: Store, name: str):
        self.name = name
        self._versions = Snapshots(store.root / "models" / name)
        self._activations = Snapshots(store.root / "models" / name / "active")

    def folder(self, version: str) -> Location:
        return self._versions.folder / version

    def learner_folder(self, version: str, index: int) -> Location:
        return self.folder(version) / f"learner-{index}"

    def save(self, model: FittedModel, tables: dict | None = None, **metadata) -> str:
        """Save a new model version with its associated `tables` and `metadata`, such as data window and metric."""
        folder = self._versions.begin()
        map_concurrently(
            lambda index: model.learners[index].save(
                self.learner_folder(folder.name, index).uri
            ),
            range(len(model.learners)),
        )
        Store(folder.spark, folder.uri).write_all(tables or {})
        self._versions.commit(
            folder,
            kind=type(model).__name__,
            learners=[type(learner).__name__ for learner in model.learners],
            preparation=model.preparation.moments,
            fit_partitions=fit_partitions(folder.spark),
            **metadata,
        )
        return folder.name

    def history(self) -> Iterator[dict]:
        """Iterate over the metadata of all versions, newest first. The 'snapshot' key holds the version name."""
        return self._versions.history()

    def facts(self, version: str) -> dict:
        """Return the metadata recorded for a version."""
        for metadata in self.history():
            if metadata["snapshot"] == version:
                return metadata
        raise FileNotFoundError(f"model '{self.name}' has no version '{version}'")

    def load(self, version: str) -> FittedModel:
        metadata = self.facts(version)
        learners = map_concurrently(
            lambda index: _MODEL_CLASSES[metadata["learners"][index]].load(
                self.learner_folder(version, index).uri
            ),
            range(len(metadata["learners"])),
        )
        return _MODEL_CLASSES[metadata["kind"]](
            Preparation(metadata["preparation"]), tuple(learners)
        )

    def activate(self, version: str) -> None:
        """Activate a saved version, keeping the activation history for rollback."""
        self.facts(version)
        latest = self._activations.newest()
        self._activations.commit(
            self._activations.begin(),
            versions=[*(latest["versions"] if latest else []), version],
        )

    def active(self) -> str | None:
        """Return the active version, or None if no version has been activated."""
        latest = self._activations.newest()
        return latest["versions"][-1] if latest else None

    def roll_back(self) -> str:
        """Roll back to the previously active version and return it."""
        latest = self._activations.newest()
        if not latest or len(latest["versions"]) < 2:
            raise ValueError(f"model '{self.name}' has no earlier active version")
        self._activations.commit(
            self._activations.begin(), versions=latest["versions"][:-1]
        )
        return latest["versions"][-2]
