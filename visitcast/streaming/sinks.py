"""An upsert sink for streaming aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from visitcast.sources.manifests import Load
from visitcast.sources.versioned import VersionedTable

_BATCH_COLUMN = "batch_number"


class UpsertSink:
    """A merge-on-read table with one current row per key, updated from each micro-batch's changed rows.

    Each batch only appends its changes, so its cost is independent of table size. Reads select the latest
    row per key, and the table is compacted to those rows after ``compact_after`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        self.table = VersionedTable(
            spark,
            path,
            schema=StructType([*schema, StructField(_BATCH_COLUMN, LongType())]),
        )
        self.keys = list(keys)
        self.compact_after = compact_after

    def upsert(self, updates_df: DataFrame, load: Load) -> None:
        """Upsert ``updates_df``, which must contain one row per key.

        A replayed batch is written again rather than skipped, because evaluating it commits the streaming
        state. This is safe since it contains the same rows as before.
        """
        self.table.append(
            updates_df.withColumn(_BATCH_COLUMN, lit(load.number).cast("bigint"))
        )
        if len(self.table.manifest().folders) > self.compact_after:
            self.table.replace(self._newest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop(_BATCH_COLUMN)

    def _newest(self) -> DataFrame:
        manifest = self.table.manifest()
        df = self.table.read(manifest)
        if len(manifest.folders) <= 1:
            return df
        agg_exprs = (
            max_by(column, _BATCH_COLUMN).alias(column)
            for column in df.columns
            if column not in self.keys
        )
        return df.groupBy(self.keys).agg(*agg_exprs).select(df.columns)
