"""LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted tables instead of tries.

Each tree sorts the texts by their MinHash signature, starting from a different offset.
A *region* is a bucket of texts with a common prefix. Each text's prefix is extended from ``min_depth`` until
its region holds at most ``region_size`` texts, so the depth adapts to local density and the candidate
count stays linear in the number of texts, even if a third of them are near-duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
)

from visitcast.llm.batches import binary_to_matrix, matrix_to_lists
from visitcast.llm.shingles import mixed, permutation_multipliers, minhash_signature
from visitcast.operators.ranking import with_global_row_index
from visitcast.workspace import materialize_table

ROWS_PER_BLOCK = 2048


@dataclass(frozen=True)
class LSHForestParams:
    """LSH forest parameters.

    Texts with similarity ``s`` share a region at ``min_depth`` in at least one tree with probability
    ``1 - (1 - s ** min_depth) ** trees``. The defaults miss 5 pairs per million at a similarity of 0.75.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 32
    region_size: int = 16
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_depth < self.max_depth <= self.hashes
            or not 2 <= self.region_size <= ROWS_PER_BLOCK
        ):
            raise ValueError(
                f"{self} needs rising depths within the signature, and regions of 2 to {ROWS_PER_BLOCK}."
            )

    @property
    def hashes(self) -> int:
        """The signature length. Trees use disjoint signature values up to ``min_depth``."""
        return self.trees * self.min_depth

    def describe(self, shingle_sets: list[np.ndarray]) -> dict[str, pa.Array]:
        """Compute each set's ``regions`` at ``min_depth`` and a ``sketch`` of one byte per signature value."""
        multipliers = permutation_multipliers(self.hashes, self.seed)
        signatures = np.stack(
            [minhash_signature(shingles, multipliers) for shingles in shingle_sets]
        )
        regions = np.arange(self.trees, dtype=np.uint64) << np.uint64(32)
        for level in range(self.min_depth):
            regions = mixed(
                regions, signatures[:, level :: self.min_depth].astype(np.uint64)
            )
        sketches = pa.array(
            [row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()
        )
        return {"regions": matrix_to_lists(regions.view(np.int64)), "sketch": sketches}

    def members(self, texts_df: DataFrame) -> DataFrame:
        """Return the texts that share a region with another text, usually a small fraction of the corpus.

        The input needs the columns from ``describe``. ``places`` lists the shared regions. ``centrality`` is
        their total size, and is highest for the original that the rest of a group was derived from.
        """
        entries_df = texts_df.select(
            "id", posexplode("regions").alias("tree", "region")
        )
        shared_regions_df = (
            entries_df.groupBy("region")
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        by_text = entries_df.join(shared_regions_df, "region").groupBy("id")
        memberships_df = by_text.agg(
            collect_list(struct("tree", "region", "size")).alias("places"),
            F.sum("size").alias("centrality"),
        )
        return materialize_table(
            texts_df.drop("regions").join(memberships_df, "id"), "forest_members"
        )

    def candidates(self, members_df: DataFrame) -> DataFrame:
        """Return distinct candidate pairs with ``a < b``.

        In each tree, a text is paired with the texts in its region at the adaptive depth and with its two neighbours,
        one of which has the longest common prefix. In an oversized region it is also paired with the most central
        text, since an edited copy may be similar to its original but not to any other copy.
        """
        entries_df = members_df.select(
            "id", "centrality", "copies", "sketch", inline("places")
        )
        pairs_df = (
            self._neighbours(entries_df)
            .union(self._centres(entries_df))
            .filter(col("a") != col("b"))
        )
        return pairs_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()

    def crowded(self, members_df: DataFrame) -> DataFrame:
        """Return the ids of members in any region that is too large to pair exhaustively at ``min_depth``."""
        return members_df.filter(array_max("places.size") > self.region_size).select(
            "id"
        )

    def _path(self) -> Column:
        """Return the path below ``min_depth``: the sketch bytes after the tree's own band, wrapping around."""
        start = (col("tree") + 1) * self.min_depth + 1
        return substring(
            concat("sketch", "sketch"), start, self.max_depth - self.min_depth
        )

    def _neighbours(self, entries_df: DataFrame) -> DataFrame:
        """Pair nearby rows of the sorted trees in blocks that overlap by a region, so boundaries lose no pairs."""
        paths_df = entries_df.select("region", self._path().alias("path"), "id")
        sorted_df = with_global_row_index(paths_df, paths_df.columns, "position")
        position = col("position")
        first_block = floor(
            greatest(position - self.region_size, lit(0)) / ROWS_PER_BLOCK
        )
        last_block = floor((position + self.region_size) / ROWS_PER_BLOCK)
        by_block = sorted_df.withColumn(
            "block", explode(sequence(first_block, last_block))
        ).groupBy("block")
        return by_block.applyInArrow(
            lambda block: self._block_pairs(block), "a BIGINT, b BIGINT"
        )

    def _block_pairs(self, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        ids = np.asarray(block["id"])
        regions = np.asarray(block["region"])
        paths = binary_to_matrix(block["path"])
        is_owned = np.asarray(block["position"]) // ROWS_PER_BLOCK == np.asarray(
            block["block"]
        )

        def common_prefix_length(distance: int) -> np.ndarray:
            extra_depth = np.logical_and.accumulate(
                paths[distance:] == paths[:-distance], axis=1
            ).sum(axis=1)
            return np.where(
                regions[distance:] == regions[:-distance],
                self.min_depth + extra_depth,
                0,
            )

        # A row's region is oversized at any depth where a window of ``region_size + 1`` rows around it shares a prefix.
        window_depths = np.pad(common_prefix_length(self.region_size), self.region_size)
        max_oversized_depth = sliding_window_view(
            window_depths, self.region_size + 1
        ).max(axis=1)[: len(ids)]
        depth = np.maximum(max_oversized_depth + 1, self.min_depth)

        a, b = [], []
        for distance in range(1, self.region_size):
            required_depth = self.min_depth if distance == 1 else depth[:-distance]
            rows = np.flatnonzero(
                is_owned[:-distance]
                & (common_prefix_length(distance) >= required_depth)
            )
            a.append(ids[rows])
            b.append(ids[rows + distance])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    def _centres(self, entries_df: DataFrame) -> DataFrame:
        oversized_df = entries_df.filter(col("size") > self.region_size)
        centres_df = oversized_df.groupBy("region").agg(
            F.min(representative_order())["id"].alias("b")
        )
        return (
            oversized_df.select("region", col("id").alias("a"))
            .join(centres_df, "region")
            .select("a", "b")
        )


def representative_order() -> Column:
    """Return a sort key that ranks the likeliest original first: highest centrality, most copies, then lowest id."""
    return struct(
        (-col("centrality")).alias("outlying"), (-col("copies")).alias("rare"), "id"
    )
