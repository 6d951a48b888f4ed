"""Top-k and ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count_if,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from visitcast.functions.columns import nested_literal
from visitcast.workspace import checkpoint_dataframe, materialize_table

# Integer scores that differ only in this many low bits share a block (at most about four million scores).
BLOCK_BITS = 22

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with a 1-based ``place``. Each task emits only its local top k."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def top_groups_by_flag_count(
    df: DataFrame, group_col: str, is_flagged: Column, k: int, few_groups: bool = False
) -> DataFrame:
    """Return the ``k`` groups with the most ``flagged`` rows, breaking ties by group value (nulls first).

    Set ``few_groups`` for low-cardinality keys, where aggregating all rows shuffles very little. Otherwise,
    the rare flagged rows are ranked first, and the rest are shuffled only if that yields fewer than ``k`` groups.
    """

    def rank_groups(candidates_df: DataFrame) -> DataFrame:
        counts_df = candidates_df.groupBy(group_col).agg(
            count_if(is_flagged).alias("flagged")
        )
        return top_rows(counts_df, [desc("flagged"), asc_nulls_first(group_col)], k)

    if few_groups:
        return rank_groups(df)
    top_groups = rank_groups(df.filter(is_flagged)).toArrow()
    return (
        df.sparkSession.createDataFrame(top_groups)
        if len(top_groups) == k
        else rank_groups(df)
    )


def with_global_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a 0-based global row index in the given order, without moving all rows to a single partition.

    Range partitioning on the full sort key splits a skewed leading key. Only partition row counts are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize_table(
        sorted_df.withColumn(index_col, monotonically_increasing_id()), "ordered"
    )
    partition_id = shiftright(index_col, _ROW_BITS)
    local_index = col(index_col).bitwiseAND((1 << _ROW_BITS) - 1)
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    return indexed_df.withColumn(
        index_col,
        nested_literal(offsets, "array<bigint>")[partition_id.cast("int")]
        + local_index,
    )


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return each group's rows with ``place`` up to ``k``. With ``keep_ties``, tied rows share a rank.

    Spark pushes the filter down as a window group limit before the shuffle, so even a heavily skewed
    group emits only its top ``k`` from each task. This applies only up to a configured threshold, so a
    larger ``k`` raises ``ValueError`` to avoid shuffling entire groups.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"Raise {conf_key} to {k} to rank that many rows per group.")
    rank = (F.rank() if keep_ties else row_number()).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_rows_above(counts_df: DataFrame, score_col: str, count_col: str) -> DataFrame:
    """Add ``rows_above``, the sum of ``count_col`` over all higher scores, and the grand total ``all_rows``.

    ``counts_df`` has one row per probability tick. Running totals are computed within each score block,
    then offset by the totals of the higher blocks, of which there are at most 2,385.
    """
    blocked_df = checkpoint_dataframe(counts_df).withColumn(
        "_block", shiftright(score_col, BLOCK_BITS)
    )
    cumulative_window = Window.orderBy(desc("_block"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy("_block")
        .agg(F.sum(count_col).alias(count_col))
        .select(
            "_block",
            (F.sum(count_col).over(cumulative_window) - col(count_col)).alias(
                "_above_block"
            ),
            F.sum(count_col).over(total_window).alias("all_rows"),
        )
    )
    above_in_block = F.sum(count_col).over(
        Window.partitionBy("_block").orderBy(desc(score_col))
    ) - col(count_col)
    return (
        blocked_df.join(broadcast(offsets_df), "_block")
        .withColumn("rows_above", col("_above_block") + above_in_block)
        .drop("_block", "_above_block")
    )
