"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from visitcast.workspace import session_settings, make_unique_name

_PARTITIONED_WRITE_CONF = {
    # Use concurrent writers to avoid sorting wide rows when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # File creation is slow regardless of row count, so parallelize even small writes across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


class Folder:
    """A folder on HDFS, an object store or a local disk. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._class("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def full_path(self) -> str:
        """The fully qualified path, which the catalog, readers and writers all resolve to the same location."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as Spark reports it in ``_metadata.file_path``."""
        return self._new_path(self.full_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._new_path(self._path, name))

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def make(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Concatenate in the JVM: fetching a year of shard paths one by one over Py4J is slower than listing them.
        listing = (
            self._class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, make_unique_name("_draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _class(self, name: str):
        return getattr(self._jvm, name)


def read_folders(
    spark: SparkSession, reader: DataFrameReader, folders: list[str]
) -> DataFrame:
    """Read multiple Parquet folders, capping file listing parallelism to avoid one task per folder."""
    num_tasks = max(spark.sparkContext.defaultParallelism, len(folders) // 50)
    with session_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    ):
        return reader.parquet(*folders)


def write_partitioned(
    df: DataFrame, partition_col: str, path: str, gather: bool = True
) -> None:
    """Write Parquet to a new folder, with one ``<partition_col>=<value>`` subfolder per partition value.

    With ``gather``, rows are first rebalanced by the partition column to reduce the file count while splitting
    skewed partitions. Otherwise each task writes one file per value, which suits low-cardinality columns.
    """
    with session_settings(df.sparkSession, _PARTITIONED_WRITE_CONF):
        (df.hint("rebalance", partition_col) if gather else df).write.partitionBy(
            partition_col
        ).parquet(path)
