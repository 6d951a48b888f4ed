"""Versioned storage for named models, so that later runs can load them."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import SparkSession

from visitcast.functions.periods import Period
from visitcast.ml.converged import Converged
from visitcast.ml.descent import ConstantRate
from visitcast.ml.encoding import Encoding
from visitcast.ml.model import LogisticModel
from visitcast.sources.datasets import Dataset, validate_name
from visitcast.sources.filesystem import Folder
from visitcast.sources.versioned import VersionedTable
from visitcast.workspace import make_unique_path

log = logging.getLogger(__name__)


class ModelOriginMismatchError(LookupError):
    """Raised when a stored model's training period or options differ from those requested."""


class ModelVersion(NamedTuple):
    """One version of a stored model and its ``origin`` (training metadata)."""

    model: LogisticModel
    version: int
    origin: dict


def build_model_origin(
    period: Period, solver: ConstantRate | Converged, **extra
) -> dict:
    """Build the training metadata saved with a model: period, solver settings and any extra fields."""
    return {
        **asdict(period),
        "solver": type(solver).__name__,
        **asdict(solver),
        **extra,
    }


class ModelStore:
    """A directory containing one versioned table of terms per model.

    Saves are atomic: a version is committed only after all its terms are written. Readers see either
    the previous model or the new one, and an interrupted save has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of(cls, dataset: Dataset) -> "ModelStore":
        """Return the store inside a dataset's directory. Dropping the dataset also deletes its models."""
        return cls(dataset.spark, f"{dataset.location}/models")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "ModelStore":
        """Create an empty store in the shared directory and log its path. Used when no store is specified."""
        folder = make_unique_path(spark, "models")
        log.info("No model store was named, so models are kept in %s", folder)
        return cls(spark, folder)

    def save(self, name: str, model: LogisticModel, origin: dict | None = None) -> None:
        """Save a model as the next version of ``name``."""
        terms_df = (
            model.table
            if model.encoding.terms.held is None
            else model.table.coalesce(1)
        )
        self._table(name).replace(
            terms_df, label=model.label, by=model.by, origin=origin or {}
        )

    def release(self, name: str) -> ModelVersion:
        """Load the latest model saved under ``name``, with its version number and origin."""
        table = self._table(name)
        manifest = table.manifest()
        if not manifest.version:
            raise LookupError(f"There is no model {name!r} in {self.folder}.")
        encoding = Encoding.from_terms(table.read(manifest), manifest.properties["by"])
        model = LogisticModel(encoding, manifest.properties["label"])
        return ModelVersion(
            model, manifest.version, manifest.properties.get("origin", {})
        )

    def load(self, name: str) -> LogisticModel:
        """Load the latest model saved under ``name``."""
        return self.release(name).model

    def origin(self, name: str) -> dict | None:
        """Return the latest version's origin without reading its terms, or None if the model does not exist."""
        manifest = self._table(name).manifest()
        return manifest.properties.get("origin", {}) if manifest.version else None

    def load_or_train(
        self, name: str, origin: dict, train_fn: Callable[[], LogisticModel]
    ) -> LogisticModel:
        """Load the named model, training and saving it first if it does not exist.

        Raises if the stored origin differs, because a reader must neither use nor overwrite a mismatched model.
        """
        stored_origin = self.origin(name)
        if stored_origin is None:
            self.save(name, train_fn(), origin)
        elif stored_origin != origin:
            raise ModelOriginMismatchError(
                f"Model {name!r} in {self.folder} comes from {stored_origin}, not {origin}. Train it anew."
            )
        return self.load(name)

    def names(self) -> list[str]:
        """List the names of models that have a committed version."""
        return [
            name
            for name in Folder(self.spark, self.folder).names()
            if self._table(name).exists()
        ]

    def path(self, name: str) -> str:
        """Return the directory containing a model's versions."""
        return f"{self.folder}/{validate_name(name)}"

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))
