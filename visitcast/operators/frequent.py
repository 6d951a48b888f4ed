"""Weighted frequent items (heavy hitters), computed without shuffling the long tail.

Each task builds a fixed-size Misra-Gries summary, and the summaries are merged by addition (Agarwal et al.,
"Mergeable summaries", 2012). Spark's built-in frequent-item functions do not support weights. This module
is pickled by value, so it does not need to be installed on executors.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from visitcast.workspace import checkpoint_dataframe

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFERED_ROWS = 500_000


def find_frequent_values(
    rows: DataFrame, value: str, weight: str, share: float, error: float
) -> DataFrame:
    """Return values that may have at least ``share`` of the total weight, as ``(value, estimate, all_weight)``.

    Estimates undercount by at most ``error * all_weight`` and never overcount. The result therefore includes
    every value that reaches ``share`` and none below ``share - error``. Null values and non-positive weights
    are ignored.
    """
    if not 0 < error < share:
        raise ValueError("The error must be above 0 and below the share.")
    weighted_df = rows.select(
        col(value).alias("value"), col(weight).cast("bigint").alias("weight")
    )
    weighted_df = weighted_df.filter("value IS NOT NULL AND weight > 0")
    summaries_df = weighted_df.mapInArrow(
        partial(_summarise_partition, counters=math.ceil(1 / error)),
        weighted_df.schema.toNullable(),
    )
    merged_df = checkpoint_dataframe(
        summaries_df.groupBy("value").agg(F.sum("weight").alias("estimate"))
    )
    total_weight = merged_df.agg(F.sum("estimate")).first()[0] or 0
    frequent_df = merged_df.filter(
        isnotnull("value") & (col("estimate") >= (share - error) * total_weight)
    )
    return frequent_df.withColumn("all_weight", lit(total_weight).cast("bigint"))


def _summarise_partition(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition summary of at most ``counters`` values, plus a null-valued row with the pruned weight."""
    buffer, buffered_rows, total_weight = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        total_weight += pc.sum(batch["weight"], min_count=0).as_py()
        if buffered_rows >= _BUFFERED_ROWS:
            buffer = [_prune_counters(buffer, counters)]
            buffered_rows = 0
    if buffer:
        summary = _prune_counters(buffer, counters)
        pruned_weight = total_weight - pc.sum(summary["weight"], min_count=0).as_py()
        yield summary
        yield pa.RecordBatch.from_pylist([{"weight": pruned_weight}], summary.schema)


def _prune_counters(batches: list[pa.RecordBatch], counters: int) -> pa.RecordBatch:
    """Sum weights per value, subtract the ``counters + 1``-th largest sum if any, and keep the positive results."""
    sums = (
        pa.Table.from_batches(batches)
        .group_by("value", use_threads=False)
        .aggregate([("weight", "sum")])
    )
    weights = sums["weight_sum"].to_numpy()
    if len(weights) > counters:
        weights = weights - weights[weights.argpartition(-counters - 1)[-counters - 1]]
    is_positive = weights > 0
    return pa.record_batch(
        [sums["value"].combine_chunks().filter(is_positive), weights[is_positive]],
        schema=batches[0].schema,
    )
