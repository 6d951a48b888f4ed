"""Run checkpointed streaming queries that can be stopped and resumed at any time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitcast.sources.manifests import Load
from visitcast.workspace import make_unique_path, session_settings

# Per-visitor state is too large for the heap, so use RocksDB with changelog checkpointing to upload only changes.
# Row count tracking is disabled because it adds a read before every write.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, output location and trigger of a streaming job.

    Rerunning with the same ``folder`` resumes the job. Without ``every``, it processes the available
    files and stops; with a trigger interval such as '5 minutes', it keeps polling for new files.
    """

    folder: str
    every: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> "StreamRun":
        """Create a run with no existing checkpoint, under the shared folder."""
        return cls(make_unique_path(spark, "stream"))

    def path(self, table_name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table_name}"

    def process(
        self,
        checkpoint_name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Load], None],
        output_mode: str = "append",
        state_on_disk: bool = False,
    ) -> None:
        """Call ``process_batch`` on each micro-batch. An interrupted batch is replayed with the same ``Load``.

        The checkpoint is stored under ``checkpoint_name``, so different jobs can share a folder.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.path(f"progress/{checkpoint_name}"))
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, Load("stream", batch_id)
                )
            )
        )
        with session_settings(
            stream_df.sparkSession, _ROCKSDB_STATE_CONF if state_on_disk else {}
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
