"""Near-duplicate vector detection with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Each vector is represented by its nearest pivots, ordered by distance. Similar vectors share many pivots, so
candidate pairs are retrieved from per-pivot posting lists by shared pivot count and then verified.

Posting lists store random-hyperplane sign bits (Charikar, 2002) instead of vectors, so their size is independent
of the dimension. A full vector is shuffled only to the tiles where it has a candidate with similar sign bits.

Candidate pairs are never shuffled: each posting list is processed in bounded tiles that return a per-vector edge
count and a spanning forest of their edges. A pair that appears in several lists is counted only in the first.

A *dense cluster* (the ``crowd`` column) is a large group of vectors within half the threshold angle of one centre.
By the triangle inequality all members match each other, so their edges are counted without pairwise comparison,
and members are compared only with vectors outside the cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from visitcast.llm.batches import (
    binary_to_matrix,
    lists_to_matrix,
    matrix_to_lists,
    iter_sorted_groups,
)
from visitcast.llm.components import label_components, with_connected_components
from visitcast.llm.frames import broadcast_if_small, column
from visitcast.workspace import (
    checkpoint_dataframe,
    get_shuffle_partitions,
    materialize_table,
)

MAX_DENSE_CLUSTERS = 1024
SIGN_BITS = 256

_POSTING_LIST_KEY = ["dimension", "pivot", "last_pivot"]
_TILE_KEY = [*_POSTING_LIST_KEY, "low_block", "high_block"]
_DIGEST_COLS = ["digest_high", "digest_low"]
_ENTRY_COLS = [*_DIGEST_COLS, *_TILE_KEY, "block"]
_MATCH_SCHEMA = (
    "digest_high BIGINT, digest_low BIGINT, id BIGINT, links BIGINT, joins BIGINT"
)
_LIST_STATS_COLS = ["main_kin", "kindred", "others"]
_ELEMENTS_PER_BATCH = 1 << 22
_TILES_PER_BATCH = 64
_ROUNDING_TOLERANCE = 1e-9
# Above this fraction of candidate pairs in a tile, one matrix product is cheaper than per-pair dot products.
_DENSITY_THRESHOLD = 0.25
# Prune a candidate without verification only if its Hamming distance is more than this many standard errors
# above the expected distance at the threshold.
_SIGN_MARGIN = 5


@dataclass(frozen=True)
class PivotIndex:
    """Configuration of the pivot-permutation index.

    Two vectors are candidates if they share at least ``min_shared`` of their ``nearest`` pivots. Pivots are seeded
    random directions, so recall depends only on the angle between a pair: about 0.99 at a cosine similarity of 0.9
    with the defaults. Pivots sampled from the data would concentrate in a cluster of near-duplicates and fragment it.
    Unless ``pivots`` is set, the pivot count grows with the square root of the row count, up to ``max_pivots``.
    """

    nearest: int = 12
    min_shared: int = 2
    pivots: int | None = None
    max_pivots: int = 32_768
    block_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.min_shared <= self.nearest <= (self.pivots or self.max_pivots):
            raise ValueError(f"{self} needs 2 <= min_shared <= nearest <= pivots.")

    def describe(self, vectors_df: DataFrame, row_count: int) -> DataFrame:
        """Add ``pivots`` (pivot ids, nearest first) and ``signs`` (packed sign bits) to ``row_count`` valid vectors."""
        num_pivots = self.pivots or min(
            max(16 * math.isqrt(row_count), 16 * self.nearest), self.max_pivots
        )

        def with_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pivots = np.empty((num_pivots, 0))
            for batch in batches:
                dimensions = np.asarray(pc.list_value_length(batch["vector"]))
                for dimension in np.unique(dimensions):
                    if pivots.shape[1] != dimension:
                        rng = np.random.default_rng(self.seed)
                        pivots = _normalize(
                            rng.standard_normal((num_pivots, dimension), np.float32)
                        )
                        hyperplanes = rng.standard_normal(
                            (dimension, SIGN_BITS), np.float32
                        )
                    same_dimension_rows = pa.table(
                        batch.filter(dimensions == dimension)
                    )
                    for chunk in same_dimension_rows.to_batches(
                        max(_ELEMENTS_PER_BATCH // num_pivots, 1)
                    ):
                        unit_vectors = _to_unit_vectors(chunk["vector"]).astype(
                            np.float32
                        )
                        nearest_pivots = matrix_to_lists(
                            self._nearest(unit_vectors, pivots)
                        )
                        signs = pa.array(
                            map(
                                bytes,
                                np.packbits(unit_vectors @ hyperplanes > 0, axis=1),
                            ),
                            pa.binary(),
                        )
                        yield chunk.append_column(
                            "pivots", nearest_pivots
                        ).append_column("signs", signs)

        schema = StructType(
            [*vectors_df.schema, *StructType.fromDDL("pivots ARRAY<INT>, signs BINARY")]
        )
        return vectors_df.mapInArrow(with_pivots, schema)

    def with_crowds(self, indexed_df: DataFrame, threshold: float) -> DataFrame:
        """Add the dense cluster id ``crowd``: the index of the first centre within half the threshold angle, or null.

        Vectors are grouped by nearest pivot, and each group larger than ``block_size`` supplies one candidate centre.
        Only the ``MAX_DENSE_CLUSTERS`` largest groups are used. This limit only affects performance, since a group
        without a centre falls back to tile-by-tile comparison.
        """
        cells_df = indexed_df.groupBy(col("pivots")[0]).agg(
            count("*").alias("size"), F.min("digest_low").alias("pick")
        )
        largest_cells = (
            cells_df.filter(col("size") > self.block_size)
            .orderBy(desc("size"), "pick")
            .take(MAX_DENSE_CLUSTERS)
        )
        if not largest_cells:
            return indexed_df.withColumn("crowd", lit(None).cast("int"))
        centre_digests = [cell.pick for cell in largest_cells]
        vectors_by_digest = dict(
            indexed_df.filter(col("digest_low").isin(centre_digests))
            .select("digest_low", "vector")
            .collect()
        )
        centres = pa.array(
            [vectors_by_digest[digest] for digest in centre_digests],
            pa.list_(pa.float64()),
        )

        @arrow_udf("int")
        def assign_cluster(vectors: pa.Array) -> pa.Array:
            return _assign_first_centre(
                vectors, centres, math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
            )

        return materialize_table(
            indexed_df.withColumn("crowd", assign_cluster("vector")), "crowds"
        )

    def tiles(self, indexed_df: DataFrame) -> DataFrame:
        """Explode vectors into posting lists, and partition each list into tiles of at most about two blocks.

        A pair's lowest shared pivot id is always followed by other shared pivots, so a vector's highest pivot ids
        need no entry. Long lists are split by the second shared pivot, which loses no candidates. Each pair of blocks
        in a list then forms a tile, unless both blocks belong to its largest exclusion group (see ``_exclusion_key``).
        """
        entries_df = indexed_df.withColumns(
            {"pivots": sort_array("pivots"), "dimension": size("vector")}
        )
        entries_df = entries_df.withColumn(
            "pivot", explode(F.slice("pivots", 1, self.nearest - self.min_shared + 1))
        )

        # Splitting a list multiplies its entries by ``nearest / 2``, while tiling multiplies them by its block count.
        list_stats_df = _posting_list_stats(
            entries_df.withColumn("last_pivot", col("pivot")), ["pivot"]
        )
        long_lists = list_stats_df.filter(
            col("others") > self.block_size * self.nearest // 2
        ).collect()
        higher_pivots = F.filter("pivots", lambda pivot_id: pivot_id > col("pivot"))
        second_pivots = when(
            col("pivot").isin([row.pivot for row in long_lists]), higher_pivots
        ).otherwise(array("pivot"))
        entries_df = entries_df.withColumn("last_pivot", explode(second_pivots))

        tiled_lists_df = checkpoint_dataframe(
            _posting_list_stats(entries_df, _POSTING_LIST_KEY).filter(
                col("kindred") + col("others") > self.block_size
            )
        )
        num_regular_blocks = coalesce(ceil(col("others") / self.block_size), lit(1))
        num_group_blocks = coalesce(ceil(col("kindred") / self.block_size), lit(0))
        in_largest_group = _exclusion_key() == col("main_kin")
        block = when(
            in_largest_group, num_regular_blocks + pmod("digest_low", num_group_blocks)
        ).otherwise(pmod("digest_low", num_regular_blocks))
        num_paired_blocks = when(in_largest_group, num_regular_blocks).otherwise(
            num_regular_blocks + num_group_blocks
        )
        return (
            entries_df.join(
                broadcast_if_small(tiled_lists_df), _POSTING_LIST_KEY, "left"
            )
            .withColumn("block", block)
            .withColumn(
                "other",
                explode(
                    when(num_paired_blocks > 0, sequence(lit(0), num_paired_blocks - 1))
                ),
            )
            .withColumns(
                {
                    "low_block": least("block", "other"),
                    "high_block": greatest("block", "other"),
                }
            )
            .drop("main_kin", "kindred", "others", "other")
        )

    def retrieve(self, indexed_df: DataFrame, threshold: float) -> DataFrame:
        """Return the tile entries with a candidate that passes the sign-bit prefilter, without shuffling vectors."""
        entries_df = self.tiles(indexed_df).select(
            *_ENTRY_COLS, "pivots", "crowd", "signs"
        )
        schema = entries_df.select(*_ENTRY_COLS).schema
        return _map_tiles(
            entries_df,
            lambda tile: _prefilter_by_sign_bits(tile, self.min_shared, threshold),
            schema,
        )

    def _nearest(self, unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        distances = -unit_vectors @ pivots.T
        nearest_pivots = np.argpartition(distances, self.nearest - 1, axis=1)[
            :, : self.nearest
        ]
        order = np.take_along_axis(distances, nearest_pivots, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest_pivots, order, axis=1).astype(np.int32)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    index: PivotIndex = PivotIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors that the index matches with a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per input row: the id, ``n_links`` (the number of other rows matched directly), ``component_id``
    (the smallest id in the connected component) and ``kept``. Other columns are ignored. Identical vectors are
    indexed once.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, match nothing. The same
    applies to rows with a null id. Vectors of different dimensions never match. Repeated rows count as exact
    duplicates, and rows with the same id belong to the same component.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be a cosine above 0, not {threshold}.")
    vectors_df = embeddings_df.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector")
    )
    is_valid = col("id").isNotNull() & _is_finite_nonzero(col("vector"))
    digests = {
        name: when(is_valid, xxhash64(lit(name), "vector")) for name in _DIGEST_COLS
    }
    vectors_df = vectors_df.withColumns(digests)

    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy(*_DIGEST_COLS, "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    indexed_df = index.with_crowds(
        materialize_table(
            index.describe(distinct_df, vectors_df.count()), "pivot_index"
        ),
        threshold,
    )
    candidates_df = broadcast_if_small(
        materialize_table(index.retrieve(indexed_df, threshold), "retrieved_entries")
    )
    entries_df = indexed_df.drop("signs").join(candidates_df, _DIGEST_COLS)
    verified_df = _map_tiles(
        entries_df,
        lambda tile: _verify_edges(tile, index.min_shared, threshold),
        _MATCH_SCHEMA,
    )

    matches_df = materialize_table(verified_df, "vector_links").union(
        _guaranteed_edges(indexed_df)
    )
    totals_df = matches_df.groupBy(*_DIGEST_COLS).agg(
        F.min("id").alias("first"), F.sum("links").alias("links")
    )
    degrees_df = checkpoint_dataframe(
        vectors_df.drop("vector")
        .join(totals_df, _DIGEST_COLS, "left")
        .drop(*_DIGEST_COLS)
    )

    edges_df = (
        matches_df.select("id", "joins")
        .union(degrees_df.select("id", "first"))
        .toDF("a", "b")
    )
    result_df = with_connected_components(
        degrees_df.select("id", coalesce("links", lit(0)).alias("n_links")), edges_df
    )
    return result_df.withColumnRenamed("id", id_col)


def _map_tiles(
    entries_df: DataFrame,
    transform: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each tile with at least two entries."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            transform(tile)
            for tile in iter_sorted_groups(batches, _TILE_KEY)
            if len(tile) > 1
        )
        while tables := list(islice(results, _TILES_PER_BATCH)):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    # Tiles are far more expensive to compute than their byte size suggests, so AQE must not coalesce partitions.
    partitioned_df = entries_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), *_TILE_KEY
    )
    return partitioned_df.sortWithinPartitions(*_TILE_KEY).mapInArrow(
        process_partition, schema
    )


def _guaranteed_edges(indexed_df: DataFrame) -> DataFrame:
    """Return ``_MATCH_SCHEMA`` rows for edges that need no search: among exact duplicates and within dense clusters."""
    by_cluster = indexed_df.filter(col("crowd").isNotNull()).groupBy("crowd")
    clusters_df = by_cluster.agg(
        F.sum("copies").alias("members"), F.min("id").alias("joins")
    )
    degree = (coalesce("members", "copies") - 1).alias("links")
    joined_df = indexed_df.join(broadcast(clusters_df), "crowd", "left")
    return joined_df.select(*_DIGEST_COLS, "id", degree, "joins").filter(
        col("links") > 0
    )


def _exclusion_key() -> Column:
    """Return a key shared by entries that need no comparison in their list: same dense cluster or earlier pivot."""
    lowest_other_pivot = when(
        col("pivots")[0] == col("pivot"), col("pivots")[1]
    ).otherwise(col("pivots")[0])
    return coalesce(
        -1 - col("crowd"),
        when(lowest_other_pivot < col("last_pivot"), lowest_other_pivot),
    )


def _posting_list_stats(entries_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each list's largest exclusion group ``main_kin``, its size ``kindred``, and the count of ``others``."""
    group_counts_df = entries_df.groupBy(
        *key_cols, _exclusion_key().alias("kin")
    ).count()
    group_size = when(col("kin").isNotNull(), col("count")).otherwise(0)
    remaining_count = F.sum("count") - F.max(group_size)
    return (
        group_counts_df.groupBy(*key_cols)
        .agg(max_by("kin", group_size), F.max(group_size), remaining_count)
        .toDF(*key_cols, *_LIST_STATS_COLS)
    )


def _assign_first_centre(
    vectors: pa.Array, centres: pa.Array, min_cosine: float
) -> pa.Array:
    cluster_ids = np.full(len(vectors), -1, np.int32)
    vector_dims, centre_dims = (
        np.asarray(pc.list_value_length(list_array))
        for list_array in (vectors, centres)
    )
    for dimension in np.intersect1d(vector_dims, centre_dims):
        rows = np.flatnonzero(vector_dims == dimension)
        centre_indices = np.flatnonzero(centre_dims == dimension)
        in_radius = (
            _to_unit_vectors(vectors.take(rows))
            @ _to_unit_vectors(centres.take(centre_indices)).T
            >= min_cosine
        )
        cluster_ids[rows] = np.where(
            in_radius.any(axis=1), centre_indices[in_radius.argmax(axis=1)], -1
        )
    return pa.array(cluster_ids, mask=cluster_ids < 0)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two, which is exact and keeps their squares in range."""
    vectors = lists_to_matrix(list_array).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(list_array: pa.Array) -> np.ndarray:
    return _normalize(_rescale_vectors(list_array))


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical if a block is paired with itself."""
    block_ids = np.asarray(tile["block"])
    return tuple(
        np.flatnonzero(block_ids == tile[block_col][0].as_py())
        for block_col in ("low_block", "high_block")
    )


def _prefilter_by_sign_bits(
    tile: pa.Table, min_shared: int, threshold: float
) -> pa.Table:
    """Return the entries that have a candidate close enough in Hamming distance to be a possible match.

    The probability that a random hyperplane separates two vectors is proportional to the angle between them.
    """
    left, right = _split_tile(tile)
    signs = (
        2 * np.unpackbits(binary_to_matrix(tile["signs"]), axis=1).astype(np.float32)
        - 1
    )
    hamming_distances = (SIGN_BITS - signs[left] @ signs[right].T) / 2
    expected_distance = SIGN_BITS * math.acos(threshold) / math.pi
    pair_mask = hamming_distances <= expected_distance + _SIGN_MARGIN * math.sqrt(
        expected_distance + 1
    )
    pair_mask &= left[:, None] != right

    # Most entries have no neighbour with similar sign bits, so drop them before counting shared pivots.
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    pair_mask = pair_mask[np.ix_(row_mask, column_mask)]
    if pair_mask.size:
        pair_mask &= _candidate_mask(tile, left, right, min_shared)
    return tile.select(_ENTRY_COLS).take(
        np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
    )


def _verify_edges(tile: pa.Table, min_shared: int, threshold: float) -> pa.Table:
    """Return each matched vector with its edge count in this tile and the id of its local component's root."""
    left, right = _split_tile(tile)
    is_candidate = _candidate_mask(tile, left, right, min_shared)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if np.array_equal(left, right) else is_candidate
    )
    is_match = (
        _cosine_similarities(
            _rescale_vectors(tile["vector"]), left, right, rows, columns
        )
        >= threshold
    )

    src = left[rows[is_match]]
    dst = right[columns[is_match]]
    duplicate_counts = np.asarray(tile["copies"])
    degrees = (
        np.bincount(src, duplicate_counts[dst], len(tile))
        + np.bincount(dst, duplicate_counts[src], len(tile))
    ).astype(np.int64)
    root_ids = np.asarray(tile["id"])[label_components(len(tile), src, dst)]
    matches = (
        tile.select([*_DIGEST_COLS, "id"])
        .append_column("links", [degrees])
        .append_column("joins", [root_ids])
    )
    return matches.filter(degrees > 0)


def _candidate_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, min_shared: int
) -> np.ndarray:
    """Return a boolean mask of the candidate pairs in a tile.

    A pair qualifies if it shares at least ``min_shared`` pivots, its lowest shared pivots are those of this posting
    list, and its vectors are not in the same dense cluster.
    """
    first_pivot = tile["pivot"][0].as_py()
    last_pivot = tile["last_pivot"][0].as_py()
    pivots = lists_to_matrix(tile["pivots"])
    pivot_ids, inverse_indices, pivot_counts = np.unique(
        pivots, return_inverse=True, return_counts=True
    )
    has_pivot = np.zeros((len(tile), len(pivot_ids)), bool)
    np.put_along_axis(has_pivot, inverse_indices.reshape(pivots.shape), True, axis=1)

    def count_shared_pivots(pivot_mask: np.ndarray) -> np.ndarray:
        indicators = has_pivot[:, pivot_mask & (pivot_counts > 1)].astype(np.float32)
        return indicators[left] @ indicators[right].T

    prefix_overlap = count_shared_pivots(pivot_ids <= last_pivot)
    cluster_ids = np.asarray(tile["crowd"].fill_null(-1))
    not_same_cluster = (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] < 0
    )
    return (
        not_same_cluster
        & (prefix_overlap == len({first_pivot, last_pivot}))
        & (prefix_overlap + count_shared_pivots(pivot_ids > last_pivot) >= min_shared)
    )


def _cosine_similarities(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    src = left[rows]
    dst = right[columns]
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    if len(src) > _DENSITY_THRESHOLD * len(left) * len(right):
        dot_products = (vectors[left] @ vectors[right].T)[rows, columns]
    else:
        chunks = np.array_split(
            np.arange(len(src)), len(src) * vectors.shape[1] // _ELEMENTS_PER_BATCH + 1
        )
        dot_products = np.concatenate(
            [
                np.einsum("ij,ij->i", vectors[src[chunk]], vectors[dst[chunk]])
                for chunk in chunks
            ]
        )
    return dot_products / np.sqrt(squared_norms[src] * squared_norms[dst])
