"""Streaming inference that scores each micro-batch with the latest stored version of a named model."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from visitcast.functions.scores import sigmoid
from visitcast.ml.model import MARGIN, LogisticModel
from visitcast.ml.store import ModelStore
from visitcast.sources.manifests import Load, ManifestLog
from visitcast.sources.versioned import VersionedTable
from visitcast.streaming.runner import StreamRun

_PREDICTION_LOG_SCHEMA = (
    "margin DOUBLE, probability DOUBLE, model_version INT, trained_through STRING"
)


class ServedModel:
    """A deployed model and its prediction log. Logged rows are never rescored."""

    def __init__(self, store: ModelStore, name: str, run: StreamRun):
        self._store = store
        self._name = name
        self._run = run
        self._releases = ManifestLog(store.spark, run.path(f"{name}_releases"))

    def release(
        self, release_index: int, origin: dict, train_fn: Callable[[], LogisticModel]
    ) -> None:
        """Train and store the run's model at the zero-based ``release_index``, unless it was already released.

        This stops a resumed run from restoring an old model. A changed ``origin`` redoes this and all later releases.
        """
        manifest = self._releases.newest()
        released_origins = manifest.properties.get("origins", [])
        if released_origins[release_index : release_index + 1] != [origin]:
            if self._store.origin(self._name) != origin:
                self._store.save(self._name, train_fn(), origin)
            self._releases.publish(
                manifest,
                properties={"origins": [*released_origins[:release_index], origin]},
            )

    def score(self, stream_df: DataFrame, stream_name: str) -> DataFrame:
        """Log each incoming row with its score and model version, and return the full prediction log."""
        schema = StructType(
            [*stream_df.schema, *StructType.fromDDL(_PREDICTION_LOG_SCHEMA)]
        )
        prediction_log = VersionedTable(
            self._store.spark,
            self._run.path(f"{self._name}_predictions"),
            schema=schema,
        )

        def score_batch(batch_df: DataFrame, load: Load) -> None:
            model, version, origin = self._store.release(self._name)
            metadata_cols = {
                "model_version": lit(version),
                "trained_through": lit(origin.get("last")).cast("string"),
            }
            scored_df = model.with_margin(batch_df).withColumns(
                {"probability": sigmoid(MARGIN), **metadata_cols}
            )
            prediction_log.append(
                scored_df.withColumnRenamed(MARGIN, "margin"),
                Load(stream_name, load.number),
            )

        self._run.process(f"{self._name}_{stream_name}", stream_df, score_batch)
        return prediction_log.read()
