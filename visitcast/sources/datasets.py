"""Datasets: collections of tables with a name and description, registered as databases in the Spark catalog.

The description and table locations are also persisted in the dataset's folder. Later runs can therefore
restore them even with Spark's default in-memory catalog, which does not outlive the session.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitcast.sources.filesystem import Folder, write_partitioned
from visitcast.sources.manifests import Manifest, ManifestLog
from visitcast.workspace import get_shared_folder, make_unique_name

WRITE_MODES = ("create", "replace", "append")

# Compact a table into one folder once appends reach this many folders, to keep its location string short.
MAX_FOLDERS = 32

_DESTINATION = "destination_table"
_DESCRIPTION = "_description.txt"


class AlreadyExistsError(RuntimeError):
    """Raised when a dataset or table already exists and the caller's options don't allow it."""


def validate_name(name: str) -> str:
    """Validate and return a dataset, table or model name, which is also used in folder names."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is no valid name: start with a-z, and go on with a-z, digits and underscores."
        )
    return name


@dataclass(frozen=True)
class Dataset:
    """A handle to a dataset. ``made_here`` is true if the dataset's folder was created along with this handle."""

    spark: SparkSession
    name: str
    location: str
    made_here: bool = False

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        description: str = "",
        warehouse: str | None = None,
        exist_ok: bool = False,
    ) -> "Dataset":
        """Create a dataset under ``warehouse``, which defaults to the shared folder.

        If it already exists in the catalog or as a folder, reuse it when ``exist_ok`` is set and raise otherwise.
        """
        folder = _get_dataset_folder(spark, name, warehouse)
        in_catalog = spark.catalog.databaseExists(name)
        has_folder = folder.exists()
        if (in_catalog or has_folder) and not exist_ok:
            raise AlreadyExistsError(f"Dataset {name} exists already.")
        if in_catalog:
            return cls.open(spark, name)

        if folder.has(_DESCRIPTION):
            description = folder.read_text(_DESCRIPTION)
        else:
            folder.publish_text(_DESCRIPTION, description)
        dataset = cls(spark, name, folder.full_path, made_here=not has_folder)
        spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) COMMENT :description LOCATION :location",
            args={
                "name": name,
                "description": description,
                "location": dataset.location,
            },
        )
        dataset._register_recorded_tables()
        return dataset

    @classmethod
    def create_fresh(
        cls, spark: SparkSession, purpose: str, description: str
    ) -> "Dataset":
        """Create a uniquely named dataset in the shared folder."""
        return cls.create(spark, make_unique_name(purpose), description)

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, warehouse: str | None = None
    ) -> "Dataset":
        """Open a dataset registered in the catalog or persisted under ``warehouse`` by an earlier run.

        ``name`` may be qualified with the name of another catalog.
        """
        if spark.catalog.databaseExists(name):
            return cls(spark, name, spark.catalog.getDatabase(name).locationUri)
        if not _get_dataset_folder(spark, name, warehouse).exists():
            raise LookupError(
                f"There is no dataset {name} in the catalog or in {warehouse or get_shared_folder(spark)}."
            )
        return cls.create(spark, name, warehouse=warehouse, exist_ok=True)

    def exists(self) -> bool:
        """Return whether the dataset exists in the catalog."""
        return self.spark.catalog.databaseExists(self.name)

    def description(self) -> str:
        """Return the dataset's description from the catalog."""
        return self.spark.catalog.getDatabase(self.name).description

    def table_names(self) -> list[str]:
        """Return the dataset's sorted table names, excluding temporary views."""
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", args={"name": self.name}
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def table(self, table: str) -> DataFrame:
        """Read a table by its qualified name."""
        return self.spark.table(self._qualified(table))

    def check_writable(self, table: str, mode: str) -> None:
        """Raise if the table cannot be written in ``mode``, so that a load can fail fast."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"{mode!r} is no write mode. Modes: {', '.join(WRITE_MODES)}."
            )
        if self._has(table) and mode == "create":
            raise AlreadyExistsError(
                f"Table {self._qualified(table)} exists already: replace it or append to it."
            )

    def write(self, table: str, rows: DataFrame, mode: str = "create") -> DataFrame:
        """Write a table and return it as read from the catalog.

        Rows are written to a new folder, and the catalog is updated only after the write completes.
        An interrupted replace or append therefore leaves the table unchanged.
        """
        retained_folders = self._kept_folders(table, rows.schema, mode)
        folder = make_unique_name(table)
        rows.write.parquet(f"{self.location}/{folder}")
        self._publish(table, [*retained_folders, folder], rows.schema)
        return self.table(table)

    def report(self, table: str, errors_df: DataFrame, mode: str) -> DataFrame:
        """Write a load's error report before its data is written, and return the full report.

        Append mode keeps existing entries and skips duplicates, so retries are idempotent.
        """
        if mode == "append" and self._has(table):
            return self.write(table, errors_df.subtract(self.table(table)), mode)
        return self.write(table, errors_df, "replace")

    def write_split(
        self,
        rows: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        mode: str = "create",
    ) -> list[DataFrame]:
        """Route each row to the table named by ``destination`` in a single pass, and return the tables.

        ``columns_by_table`` maps each table name to its output columns.
        """
        schemas = {
            table: rows.select(*columns).schema
            for table, columns in columns_by_table.items()
        }
        retained_folders = {
            table: self._kept_folders(table, schema, mode)
            for table, schema in schemas.items()
        }
        parent = make_unique_name("split")
        routed_df = rows.withColumn(_DESTINATION, destination)
        write_partitioned(
            routed_df, _DESTINATION, f"{self.location}/{parent}", gather=False
        )
        for table, schema in schemas.items():
            folder = f"{parent}/{_DESTINATION}={table}"
            Folder(self.spark, f"{self.location}/{folder}").make()
            self._publish(table, [*retained_folders[table], folder], schema)
        return [self.table(table) for table in columns_by_table]

    def drop(self) -> None:
        """Drop the dataset, including its tables and data files.

        Only the handle that created the folder may drop it, so data from other runs is never deleted.
        """
        if not self.made_here:
            raise PermissionError(
                f"Dataset {self.name} was not created by this run, so it is left in place."
            )
        self.spark.sql(
            "DROP DATABASE IDENTIFIER(:name) CASCADE", args={"name": self.name}
        )

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{validate_name(table)}"

    def _has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _log(self, table: str) -> ManifestLog:
        return ManifestLog(self.spark, f"{self.location}/_tables/{table}")

    def _kept_folders(self, table: str, schema: StructType, mode: str) -> list[str]:
        """Validate the write mode and schema, and return the existing folders to retain in the table."""
        self.check_writable(table, mode)
        if mode != "append" or not self._has(table):
            return []
        if self.table(table).schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"The rows don't have the columns of table {self._qualified(table)}."
            )
        if not (folders := self._log(table).newest().folders):
            raise ValueError(
                f"Table {self._qualified(table)} was made by other means, so it cannot be appended to."
            )
        return folders

    def _publish(self, table: str, folders: list[str], schema: StructType) -> None:
        if len(folders) >= MAX_FOLDERS:
            df = self.spark.read.schema(schema).parquet(self._pattern(folders))
            folders = [make_unique_name(table)]
            df.write.parquet(self._pattern(folders))
        log = self._log(table)
        self._register(
            table,
            log.publish(
                log.newest(), schema=schema.toNullable().jsonValue(), folders=folders
            ),
        )

    def _pattern(self, folders: list[str]) -> str:
        """Build a glob pattern that matches all the given folders."""
        return f"{self.location}/" + (
            folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        )

    def _register_recorded_tables(self) -> None:
        for table in Folder(self.spark, f"{self.location}/_tables").names():
            if (manifest := self._log(table).newest()).version:
                self._register(table, manifest)

    def _register(self, table: str, manifest: Manifest) -> None:
        """Register the manifest's folders as the table's location in the catalog, without deleting any files."""
        name = self._qualified(table)
        schema = StructType.fromJson(manifest.schema)
        args = {"name": name, "folder": self._pattern(manifest.folders)}
        if self._has(table):
            if self.table(table).schema == schema:
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", args=args
                )
                self.spark.catalog.refreshTable(name)
                return
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"Table {name} has other columns, and dropping it would remove its files."
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", args=args)
        self.spark.catalog.createTable(name, args["folder"], "parquet", schema)


def read_qualified_table(
    spark: SparkSession, name: str, warehouse: str | None = None
) -> DataFrame:
    """Read ``dataset.table``, falling back to ``warehouse`` if the dataset is not in the catalog."""
    dataset, _, table = name.rpartition(".")
    if not dataset:
        raise ValueError(f"{name!r} is no qualified name such as dataset.table.")
    return Dataset.open(spark, dataset, warehouse).table(table)


@contextmanager
def temporary_dataset(
    spark: SparkSession, purpose: str, description: str
) -> Iterator[Dataset]:
    """Yield a new dataset and drop it on exit, even if an exception is raised."""
    dataset = Dataset.create_fresh(spark, purpose, description)
    try:
        yield dataset
    finally:
        dataset.drop()


def _get_dataset_folder(
    spark: SparkSession, name: str, warehouse: str | None
) -> Folder:
    return Folder(
        spark, f"{warehouse or get_shared_folder(spark)}/{validate_name(name)}.db"
    )
