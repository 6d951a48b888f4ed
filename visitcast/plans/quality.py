"""Data quality checks to run on the session table before relying on a model trained on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, when

from visitcast.operators.profiling import profile_columns
from visitcast.operators.validation import (
    FAILED_RULES,
    count_failures,
    find_duplicate_session_ids,
    build_session_rules,
    with_failed_rules,
)
from visitcast.sources.datasets import Dataset
from visitcast.sources.tables import read_table, get_table_path

CLEAN = "sessions_clean"
QUARANTINE = "sessions_quarantine"


def session_column_profile(
    spark: SparkSession, data_dir: str, table: str = "web_sessions"
) -> DataFrame:
    """Return the null count, distinct count, min and max of every leaf column in the stored schema."""
    return profile_columns(spark.read.parquet(get_table_path(data_dir, table)))


def session_validation(
    spark: SparkSession, data_dir: str, dataset: Dataset | None = None
) -> DataFrame:
    """Split the sessions into ``sessions_clean`` and ``sessions_quarantine``, and count the failures per rule."""
    dataset = dataset or Dataset.create_fresh(
        spark, "validated", "Sessions, split by validity"
    )
    sessions_df = read_table(spark, data_dir, "web_sessions")
    rules = build_session_rules()
    validated_df = with_failed_rules(sessions_df, rules)
    table_name_col = when(array_size(FAILED_RULES) == 0, CLEAN).otherwise(QUARANTINE)
    columns_by_table = {CLEAN: sessions_df.columns, QUARANTINE: validated_df.columns}
    clean_df, quarantined_df = dataset.write_split(
        validated_df, table_name_col, columns_by_table, "replace"
    )
    return count_failures(clean_df, quarantined_df, list(rules))


def session_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate session IDs and the cause of each."""
    return find_duplicate_session_ids(read_table(spark, data_dir, "web_sessions"))
