"""Jobs for inspecting tables and managing datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitcast.operators.profiling import describe
from visitcast.sources.datasets import (
    AlreadyExistsError,
    Dataset,
    read_qualified_table,
    temporary_dataset,
)
from visitcast.sources.tables import read_table, get_table_path
from visitcast.workspace import create_small_dataframe, make_unique_name

_STATE_SCHEMA = (
    "dataset_exists BOOLEAN, description STRING, table_count BIGINT, row_count BIGINT"
)


def describe_table(
    spark: SparkSession, data_dir: str, tables: str = "word_counts,web_sessions"
) -> DataFrame:
    """Return each table's leaf columns and row count, based on its stored schema.

    Qualified ``dataset.table`` names are resolved in the catalog, falling back to ``data_dir``.
    """

    def load_table(table: str) -> DataFrame:
        return (
            read_qualified_table(spark, table, data_dir)
            if "." in table
            else spark.read.parquet(get_table_path(data_dir, table))
        )

    descriptions = (
        describe(load_table(table)).select(lit(table).alias("table_name"), "*")
        for table in tables.split(",")
    )
    return reduce(DataFrame.union, descriptions)


def publish_word_counts(
    spark: SparkSession, data_dir: str, dataset: Dataset | None = None
) -> DataFrame:
    """Write the word counts to a dataset and read them back by qualified name."""
    dataset = dataset or Dataset.create_fresh(spark, "samples", "Word counts")
    dataset.write("word_counts", read_table(spark, data_dir, "word_counts"), "replace")
    return dataset.table("word_counts")


def create_names_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    description: str = "Name counts",
    warehouse: str | None = None,
    exist_ok: bool = False,
) -> DataFrame:
    """Create a dataset with a description and the name counts table, and return its catalog state.

    With ``exist_ok``, an existing dataset keeps its description and tables.
    """
    dataset = Dataset.create(
        spark, name or make_unique_name("names"), description, warehouse, exist_ok
    )
    if "name_counts" not in dataset.table_names():
        dataset.write("name_counts", read_table(spark, data_dir, "name_counts"))
    return create_small_dataframe(spark, [_get_dataset_state(dataset)], _STATE_SCHEMA)


def drop_filled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a temporary dataset with two tables and drop it, returning its state before and after the drop."""
    with temporary_dataset(spark, "working", "Working copies") as dataset:
        for table in ("name_counts", "word_counts"):
            dataset.write(table, read_table(spark, data_dir, table))
        state_before = _get_dataset_state(dataset)
    return create_small_dataframe(
        spark,
        [("before", *state_before), ("after", *_get_dataset_state(dataset))],
        f"moment STRING, {_STATE_SCHEMA}",
    )


def dataset_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a dataset through its lifecycle and return its state after each step.

    The steps are: create, populate, create again with and then without ``exist_ok``, and drop.
    """
    with temporary_dataset(spark, "names", "Name counts") as dataset:
        outcomes = [(True, *_get_dataset_state(dataset))]
        dataset.write("name_counts", read_table(spark, data_dir, "name_counts"))
        outcomes.append((True, *_get_dataset_state(dataset)))
        for exist_ok in (True, False):
            outcomes.append(
                (_try_create_dataset(dataset, exist_ok), *_get_dataset_state(dataset))
            )
    outcomes.append((True, *_get_dataset_state(dataset)))
    rows = [(step, *outcome) for step, outcome in enumerate(outcomes, start=1)]
    return create_small_dataframe(
        spark, rows, f"step INT, succeeded BOOLEAN, {_STATE_SCHEMA}"
    )


def _try_create_dataset(dataset: Dataset, exist_ok: bool) -> bool:
    try:
        Dataset.create(
            dataset.spark, dataset.name, "Another description", exist_ok=exist_ok
        )
    except AlreadyExistsError:
        return False
    return True


def _get_dataset_state(dataset: Dataset) -> tuple[bool, str | None, int, int]:
    if not dataset.exists():
        return False, None, 0, 0
    tables = dataset.table_names()
    return (
        True,
        dataset.description(),
        len(tables),
        sum(dataset.table(table).count() for table in tables),
    )
