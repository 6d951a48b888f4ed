"""Spark session utilities for scratch storage, lineage truncation and temporary configuration."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PARALLEL_TRIALS = 8
MAX_SKETCHES = 20_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitcast-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return a folder or dataset name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_deterministic_name(prefix: str, data_dir: str) -> str:
    """Return a name that is unique to ``data_dir`` and stable across runs."""
    return (
        f"{prefix}_{uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir).rstrip('/')).hex[:16]}"
    )


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder to avoid recomputing results that are read repeatedly."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if urlsplit(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = df.sparkSession
    folder = make_unique_path(df.sparkSession, prefix)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of a large scan that feeds a sketch Spark can only merge in a single step.

    Each task emits a full sketch, and one task merges all sketches for a group. The cap still allows
    several tasks per core on a very large cluster, regardless of the current executor count.
    """
    return df.coalesce(max(MAX_SKETCHES, get_shuffle_partitions(df.sparkSession)))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few tuples via Arrow, so Spark can read it without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_parallel_trials(
    spark: SparkSession, trial_fn: Callable[[str], tuple], names: Iterable[str]
) -> list[tuple]:
    """Run independent trials concurrently, since each is a series of short jobs that underutilizes the cluster."""
    with ThreadPoolExecutor(PARALLEL_TRIALS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(trial_fn), name)
            for name in names
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding any the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
