"""Rankings of given names. Ties are broken by name so that results are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    expr,
    try_divide,
)

from visitcast.operators.joins import SideTable
from visitcast.operators.ranking import top_rows, top_rows_per_group
from visitcast.workspace import checkpoint_dataframe


def most_common(names_df: DataFrame, gender: str, k: int) -> DataFrame:
    """The ``k`` rows of ``(name, gender, count)`` with the highest counts in a gender; null counts last."""
    candidates_df = names_df.filter(col("gender") == gender).select("name", "count")
    return top_rows(
        candidates_df, [desc_nulls_last("count"), asc_nulls_first("name")], k
    )


def least_common(names_df: DataFrame, gender: str, k: int) -> DataFrame:
    """The ``k`` rows of ``(name, gender, count)`` with the lowest counts in a gender; null counts first."""
    candidates_df = names_df.filter(col("gender") == gender).select("name", "count")
    return top_rows(
        candidates_df, [asc_nulls_first("count"), asc_nulls_first("name")], k
    )


def top_names_by_year(name_counts_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` names per year and gender, with their share of births and previous-year rank.

    The previous rank may be outside the top ``k``, but ranking all names would sort a whole year in one task.
    Instead, it is computed with a distributed count of the names that outranked each top name.
    """
    group_cols = ["birth_year", "gender"]
    valid_df = name_counts_df.filter(
        "gender IN ('F', 'M') AND name IS NOT NULL AND name_count IS NOT NULL"
    )
    totals_df = checkpoint_dataframe(
        valid_df.groupBy(*group_cols, "name").agg(F.sum("name_count").alias("births"))
    )
    top_names = SideTable.of(
        top_rows_per_group(totals_df, group_cols, [desc("births"), asc("name")], k)
    )

    prev_year_df = totals_df.withColumn("birth_year", col("birth_year") + 1)
    top_names_prev_year_df = top_names.join_to(
        prev_year_df, [*group_cols, "name"], "left_semi"
    )
    prev_counts = SideTable.of(
        top_names_prev_year_df.withColumnsRenamed(
            {"name": "leader", "births": "leader_births"}
        )
    )
    ranks_higher = (
        "births > leader_births OR (births = leader_births AND name < leader)"
    )
    prev_ranks_df = (
        prev_counts.join_to(prev_year_df, group_cols)
        .groupBy(*group_cols, "leader")
        .agg(expr(f"int(1 + count_if({ranks_higher})) AS previous_place"))
        .withColumnRenamed("leader", "name")
    )

    group_totals_df = totals_df.groupBy(group_cols).agg(
        F.sum("births").alias("all_births")
    )
    share = try_divide("births", "all_births").alias("share")
    return (
        top_names.frame.join(group_totals_df, group_cols)
        .join(prev_ranks_df, [*group_cols, "name"], "left")
        .select(*group_cols, "place", "name", "births", share, "previous_place")
    )
