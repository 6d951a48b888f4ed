"""Versioned Parquet tables with atomic commits, for upserts and streaming writes.

Files are never overwritten or deleted: each commit writes a new folder and publishes a manifest.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    url_encode,
)
from pyspark.sql.types import StructType

from visitcast.functions.columns import quoted
from visitcast.sources.filesystem import Folder, read_folders, write_partitioned
from visitcast.sources.manifests import Load, Manifest, ManifestLog
from visitcast.workspace import make_unique_name

_DATA_DIR = "rows"
_PARTITION_COLUMN = "table_part"
_DIGEST_COLUMN = "_row_digest"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A single-writer table at ``path``. Writes that specify a ``Load`` are idempotent.

    ``partition_by`` is an expression that yields a short string per row, such as its date. Writes then
    affect only the partitions with incoming rows. If ``schema`` is given, the table reads as empty
    before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._first_schema = schema
        self._log = ManifestLog(spark, f"{self.path}/_versions")
        self._part = (
            None
            if partition_by is None
            else url_encode(coalesce(partition_by, lit("")))
        )

    def manifest(self) -> Manifest:
        """Return the manifest of the latest committed version."""
        return self._log.newest()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.manifest().version > 0

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read a snapshot of the given version, or the latest by default. Later commits don't affect it."""
        manifest = manifest or self.manifest()
        return self._scan(manifest, manifest.folders)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing data for the partitions present in ``rows``."""
        manifest = self.manifest()
        affected_folders, _ = self._split_folders(manifest, rows)
        return self._scan(manifest, affected_folders)

    def replace(self, rows: DataFrame, **properties) -> None:
        """Replace the table's contents with ``rows`` and store ``properties`` in the manifest."""
        folders = self._write(rows)
        self._log.publish(
            self.manifest(),
            schema=rows.schema.jsonValue(),
            folders=folders,
            properties=properties,
        )

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append ``rows`` to the table."""
        manifest = self.manifest()
        if not manifest.has(load):
            self._change(manifest, manifest.folders, rows, load)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
        manifest = self.manifest()
        _, unaffected_folders = self._split_folders(manifest, rows)
        self._change(manifest, unaffected_folders, rows)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Upsert by applying ``merge_fn`` to the union of existing and incoming rows in the affected partitions."""
        manifest = self.manifest()
        if not manifest.has(load):
            affected_folders, unaffected_folders = self._split_folders(manifest, rows)
            combined_df = (
                self._scan(manifest, affected_folders).unionByName(rows)
                if affected_folders
                else rows
            )
            self._change(manifest, unaffected_folders, merge_fn(combined_df), load)

    def unlisted_folders(self) -> list[str]:
        """List folders the latest version doesn't reference. They can be deleted once no job reads or writes them."""
        referenced_folders = {
            folder.partition("/")[0] for folder in self.manifest().folders
        }
        data_folders = (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(f"{_DATA_DIR}_")
        )
        return [
            f"{self.path}/{name}"
            for name in data_folders
            if name not in referenced_folders
        ]

    def _scan(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            if manifest.version
            else self._first_schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        reader = self.spark.read.schema(schema)
        return read_folders(
            self.spark, reader, [f"{self.path}/{folder}" for folder in folders]
        )

    def _split_folders(
        self, manifest: Manifest, rows: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split the manifest's folders into those whose partition is present in ``rows`` and the rest."""
        if self._part is None or not manifest.folders:
            return manifest.folders, []
        incoming_partitions = {
            part or _DEFAULT_PARTITION
            for (part,) in rows.select(self._part).distinct().collect()
        }
        affected, unaffected = [], []
        for folder in manifest.folders:
            (
                affected
                if unquote(folder.partition("=")[2]) in incoming_partitions
                else unaffected
            ).append(folder)
        return affected, unaffected

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new folder and return the relative paths of the folders containing the data."""
        name = make_unique_name(_DATA_DIR)
        target = f"{self.path}/{name}"
        if self._part is None:
            rows.write.parquet(target)
            return [name]
        write_partitioned(
            rows.withColumn(_PARTITION_COLUMN, self._part), _PARTITION_COLUMN, target
        )
        return [
            f"{name}/{part}"
            for part in Folder(self.spark, target).names()
            if part.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _change(
        self,
        manifest: Manifest,
        retained_folders: list[str],
        rows: DataFrame,
        load: Load | None = None,
    ) -> None:
        """Commit ``retained_folders`` and ``rows`` as the next version after ``manifest``."""
        if (
            retained_folders
            and StructType.fromJson(manifest.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"The rows don't have the columns of the table at {self.path}."
            )
        loads = manifest.loads | ({load.source: load.number} if load else {})
        self._log.publish(
            manifest,
            schema=rows.schema.jsonValue(),
            folders=retained_folders + self._write(rows),
            loads=loads,
        )


class DeduplicatedTable(VersionedTable):
    """A table that deduplicates rows on append. Nulls equal each other but differ from 0 and empty values.

    Each row is stored with its SHA-256 digest, so an append reads only the digests of existing rows.
    """

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read the given version, or the latest by default, without the digest column."""
        return super().read(manifest).drop(_DIGEST_COLUMN)

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Deduplicate ``rows`` and append those not already in the table."""
        digest = unhex(sha2(to_json(struct("*"), {"ignoreNullFields": "false"}), 256))
        new_df = rows.withColumn(_DIGEST_COLUMN, digest).dropDuplicates(
            [_DIGEST_COLUMN]
        )
        if self.manifest().folders:
            new_df = new_df.join(
                self.read_partitions_of(rows).select(_DIGEST_COLUMN),
                _DIGEST_COLUMN,
                "left_anti",
            )
        super().append(new_df.select(*map(quoted, rows.columns), _DIGEST_COLUMN), load)


class IncrementalAggregateTable(VersionedTable):
    """A merge-on-read aggregate table whose append cost scales with batch size, not table size.

    Each load appends a partial aggregate and reads re-aggregate them, so ``aggregate_fn`` must accept its own output.
    After ``compact_after`` loads, the table is compacted into a single aggregate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
        compact_after: int = 20,
    ):
        super().__init__(spark, path, schema=schema)
        self._fold = aggregate_fn
        self._compact_after = compact_after

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Return one aggregated row per key from the given version, or the latest by default."""
        manifest = manifest or self.manifest()
        df = super().read(manifest)
        return self._fold(df) if len(manifest.folders) > 1 else df

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Aggregate ``rows`` and append the result, compacting the table if needed."""
        super().append(self._fold(rows), load)
        if len(self.manifest().folders) > self._compact_after:
            self.replace(self.read())
