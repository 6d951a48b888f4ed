"""Exact similarity join between groups of texts, using prefix and positional filtering (Xiao et al., 2008).

Only shingles that occur in multiple groups can link them. With shingles sorted rarest first, the overlap of two
texts is bounded by what remains of each from their first shared shingle. This prunes nearly every text in a dense
cluster before pairs are generated. The rest are compared in bounded-size tiles, each emitting only a spanning forest.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from visitcast.llm.batches import lengths_to_offsets, list_array, slice_by_text_size
from visitcast.llm.components import label_components
from visitcast.llm.shingles import shingle_sets
from visitcast.workspace import checkpoint_dataframe, materialize_table

TEXTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1_000_000

_SHINGLES_AT_ONCE = 4096


def find_cross_group_edges(
    texts_df: DataFrame, percent: int, shingle_width: int
) -> DataFrame:
    """Given rows ``(id, group, text)``, return enough edges ``(a, b)`` to connect all groups with similar texts."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, "text"):
            sets = shingle_sets(batch["text"], shingle_width)
            shingles = list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
            yield batch.select(["id", "group"]).append_column("shingles", shingles)

    sets_df = materialize_table(
        texts_df.mapInArrow(
            shingle_batches, "id BIGINT, group BIGINT, shingles ARRAY<BIGINT>"
        ),
        "shingle_sets",
    )
    tiles_df = _build_tiles(
        checkpoint_dataframe(_build_prefixes(sets_df, percent))
    ).join(sets_df, "id")
    by_tile = tiles_df.groupBy("shingle", "low_block", "high_block")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, percent), "a BIGINT, b BIGINT"
    )


def _build_prefixes(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return the shingles that could be a text's first overlap with a match, and that match's ``largest`` size."""
    entries_df = sets_df.select(
        "id",
        "group",
        size("shingles").cast("bigint").alias("size"),
        explode("shingles"),
    )
    entries_df = entries_df.withColumnRenamed("col", "shingle")
    counts_df = entries_df.groupBy("shingle").agg(
        count("*").alias("uses"), (F.min("group") < F.max("group")).alias("shared")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("uses"), "shingle")
    return (
        entries_df.join(counts_df.filter("shared"), "shingle")
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .filter(100 * col("rest") >= percent * col("size"))
        .selectExpr(
            "shingle",
            "id",
            "group",
            "size",
            f"rest * {100 + percent} DIV {percent} - size AS largest",
        )
    )


def _build_tiles(prefixes_df: DataFrame) -> DataFrame:
    """Assign each shingle's texts to tiles (block pairs), skipping block pairs within its most central group."""
    in_main = col("group") == col("main")

    def count_blocks(condition: Column) -> Column:
        load = greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / TEXTS_PER_BLOCK))
        return ceil(F.sum(when(condition, load).otherwise(0)))

    main_group = F.max(struct("largest", "group"))["group"]
    stats_df = prefixes_df.groupBy("shingle").agg(
        F.min("size").alias("smallest"), main_group.alias("main")
    )
    candidates_df = checkpoint_dataframe(
        prefixes_df.join(stats_df, "shingle").filter(col("largest") >= col("smallest"))
    )
    block_counts_df = candidates_df.groupBy("shingle").agg(
        count_blocks(in_main).alias("main_blocks"),
        count_blocks(~in_main).alias("free_blocks"),
        F.max(when(~in_main, col("largest"))).alias("largest_wanted"),
    )
    num_other = col("free_blocks")
    num_main = col("main_blocks")
    id_hash = xxhash64("id")
    return (
        candidates_df.join(block_counts_df.filter(num_other > 0), "shingle")
        .filter(~in_main | (col("size") <= col("largest_wanted")))
        .withColumn(
            "block",
            when(in_main, num_other + pmod(id_hash, num_main)).otherwise(
                pmod(id_hash, num_other)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(in_main, num_other).otherwise(num_other + num_main) - 1
                )
            ),
        )
        .selectExpr(
            "id",
            "shingle",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    sizes = np.asarray(pc.list_value_length(tile["shingles"]), np.int64)
    _, shingle_ids, counts = np.unique(
        pc.list_flatten(tile["shingles"]), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]], _SHINGLES_AT_ONCE
    )

    overlap = np.zeros((len(tile), len(tile)), np.int64)
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros(
            (len(tile), columns[batch_ids == batch_id].max() + 1), np.float32
        )
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    a, b = np.nonzero(100 * overlap >= percent * (sizes[:, None] + sizes - overlap))
    groups = np.asarray(tile["group"])
    root_groups = groups[label_components(len(tile), a, b)]
    return pa.table(
        {"a": groups[groups != root_groups], "b": root_groups[groups != root_groups]}
    )
