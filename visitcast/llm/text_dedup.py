"""Near-duplicate detection: MinHash candidates from an LSH forest, verified against the full shingle sets.

Where an LSH bucket is too large to generate all pairs, an exact search finds the remaining edges.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from visitcast.llm.batches import binary_to_matrix, slice_by_text_size
from visitcast.llm.components import with_connected_components
from visitcast.llm.frames import broadcast_if_small, column, text_or_empty
from visitcast.llm.lsh_forest import LSHForestParams, representative_order
from visitcast.llm.prefix_filter import find_cross_group_edges
from visitcast.llm.shingles import SHINGLE_WORDS, shingle_sets
from visitcast.workspace import (
    checkpoint_dataframe,
    materialize_table,
    make_unique_name,
)

PARTNERS_PER_CHUNK = 128

# Prune a pair without verification only if its estimated similarity is this many standard errors below the threshold.
_SKETCH_MARGIN = 5


def find_near_duplicates(
    documents: DataFrame,
    percent: int = 75,
    width: int = SHINGLE_WORDS,
    forest: LSHForestParams = LSHForestParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept``. Other columns are ignored. Identical sets are deduplicated first, so exact duplicates
    add no comparisons, and full texts are compared only for plausible candidates.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing, and are kept
    with a null component. Rows that share an id share a component.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity must be a percentage above 0, not {percent}.")
    texts = documents.select(
        column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    signatures = materialize_table(
        compute_text_signatures(texts, width, forest), "signatures"
    )
    valid_signatures = signatures.filter(
        col("id").isNotNull() & (col("n_shingles") > 0)
    )

    digest_counts = valid_signatures.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    duplicate_digests = broadcast_if_small(
        checkpoint_dataframe(digest_counts.filter(col("copies") > 1))
    )
    exact_duplicates = valid_signatures.join(duplicate_digests, "digest")
    singletons = valid_signatures.join(
        duplicate_digests, "digest", "left_anti"
    ).withColumn("copies", lit(1))
    representatives = (
        exact_duplicates.filter(col("id") == col("first"))
        .drop("first")
        .dropDuplicates(["digest"])
    )

    members = forest.members(singletons.unionByName(representatives).drop("digest"))
    pairs = checkpoint_dataframe(
        _filter_candidate_pairs(
            forest.candidates(members), members, percent, forest.hashes
        )
    )
    edges = _find_duplicate_edges(pairs, texts, percent, width).union(
        exact_duplicates.select("id", "first")
    )
    groups = with_connected_components(signatures.select("id", "n_shingles"), edges)
    return _refine_groups_with_exact_search(
        groups, forest.crowded(members), texts, percent, width
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` group, with all its columns.

    If several rows share that id, keep the one whose text sorts first. All rows with a null id are kept.
    """
    groups = find_near_duplicates(
        documents, id_col=id_col, text_col=text_col, **options
    )
    key_col = make_unique_name("id")
    kept_col = make_unique_name("kept")
    id_summary = groups.groupBy(column(id_col).alias(key_col)).agg(
        F.max("kept").alias(kept_col), count("*").alias("rows")
    )
    affected_ids = checkpoint_dataframe(
        id_summary.filter(~col(kept_col) | (col("rows") > 1)).drop("rows")
    )
    join_condition = column(id_col) == col(key_col)

    unaffected_df = documents.join(
        broadcast_if_small(affected_ids), join_condition, "left_anti"
    )
    if not affected_ids.filter(kept_col).count():
        return unaffected_df
    duplicate_id_df = documents.join(
        broadcast_if_small(affected_ids.filter(kept_col)), join_condition, "left_semi"
    )
    first_row = min_by(struct(*map(column, documents.columns)), text_or_empty(text_col))
    return unaffected_df.union(
        duplicate_id_df.groupBy(column(id_col).alias(key_col))
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def compute_text_signatures(
    texts: DataFrame, width: int, forest: LSHForestParams
) -> DataFrame:
    """Compute the shingle count, shingle set digest, LSH buckets and MinHash sketch for each ``(id, text)``."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, "text"):
            shingles = shingle_sets(batch["text"], width)
            sizes = pa.array(map(len, shingles), pa.int64())
            digests = pa.array(map(xxhash.xxh3_128_digest, shingles), pa.binary())
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    **forest.describe(shingles),
                }
            )

    schema = "id BIGINT, n_shingles BIGINT, digest BINARY, regions ARRAY<BIGINT>, sketch BINARY"
    return texts.mapInArrow(compute_signatures, schema)


def _filter_candidate_pairs(
    candidates: DataFrame, members: DataFrame, percent: int, num_hashes: int
) -> DataFrame:
    """Filter pairs by set size and sketch similarity, and orient each so that ``b`` is the likelier representative."""
    threshold = percent / 100
    min_similarity = threshold - _SKETCH_MARGIN * math.sqrt(
        threshold * (1 - threshold) / num_hashes
    )

    def filter_by_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            similarity = (
                binary_to_matrix(batch["a_sketch"])
                == binary_to_matrix(batch["b_sketch"])
            ).mean(axis=1)
            yield batch.select(["a", "b"]).filter(similarity >= min_similarity)

    signatures = members.select("id", "n_shingles", "sketch", representative_order())
    for side in "ab":
        candidates = candidates.join(
            signatures.toDF(side, f"{side}_size", f"{side}_sketch", f"{side}_rank"),
            side,
        )
    size_filtered = candidates.filter(
        100 * least("a_size", "b_size") >= percent * greatest("a_size", "b_size")
    )
    oriented_ids = greatest("a_rank", "b_rank")["id"].alias("a"), least(
        "a_rank", "b_rank"
    )["id"].alias("b")
    return size_filtered.select(*oriented_ids, "a_sketch", "b_sketch").mapInArrow(
        filter_by_sketch, "a BIGINT, b BIGINT"
    )


def _find_duplicate_edges(
    pairs: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Verify enough candidate pairs to produce the same connected components as verifying them all.

    Each text is first compared only with its highest in-degree candidate. Pairs that this connects to the same
    text are redundant, and skipping them saves most comparisons in a large group. All other pairs are verified.
    """
    endpoints = pairs.selectExpr("stack(2, a, 0, b, 1) AS (id, votes)")
    in_degrees = broadcast_if_small(
        checkpoint_dataframe(endpoints.groupBy("id").agg(F.sum("votes").alias("votes")))
    )
    candidate_texts = materialize_table(
        texts.join(in_degrees, "id").distinct(), "candidate_texts"
    )

    pairs = pairs.join(in_degrees.withColumnRenamed("id", "b"), "b")
    top_pairs = (
        pairs.groupBy("a")
        .agg(F.max(struct("votes", "b")).alias("best"))
        .select("a", "best.*")
    )
    initial_edges = checkpoint_dataframe(
        _verify_pairs(top_pairs, candidate_texts, percent, width)
    )

    for side in "ab":
        pairs = pairs.join(initial_edges.toDF(side, f"{side}_joined"), side, "left")
    unconnected_pairs = pairs.filter(
        coalesce("a_joined", "a") != coalesce("b_joined", "b")
    )
    remaining_pairs = unconnected_pairs.filter(~col("a_joined").eqNullSafe(col("b")))
    # Without a checkpoint, this step and the next would each need a Python worker in the same task.
    return initial_edges.union(
        checkpoint_dataframe(
            _verify_pairs(remaining_pairs, candidate_texts, percent, width)
        )
    )


def _refine_groups_with_exact_search(
    groups: DataFrame,
    overflow_ids: DataFrame,
    texts: DataFrame,
    percent: int,
    width: int,
) -> DataFrame:
    """Run an exact search on texts from oversized LSH buckets, and merge groups along any edges the forest missed."""
    overflow_groups = checkpoint_dataframe(
        groups.join(overflow_ids, "id", "left_semi").selectExpr(
            "id", "component_id AS group"
        )
    )
    if not overflow_groups.agg(F.min("group") < F.max("group")).first()[0]:
        return groups
    missed_edges = checkpoint_dataframe(
        find_cross_group_edges(
            texts.join(broadcast_if_small(overflow_groups), "id"), percent, width
        )
    )
    if not missed_edges.count():
        return groups
    return with_connected_components(
        groups.select("id", "n_shingles"),
        missed_edges.union(groups.select("id", "component_id")),
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    def is_near_duplicate(a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return intersection_size > 0 and 100 * intersection_size >= percent * (
            len(a) + len(b) - intersection_size
        )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, "a_text", "b_text"):
            is_match = map(
                is_near_duplicate,
                shingle_sets(batch["a_text"], width),
                shingle_sets(batch["b_text"], width),
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    # A representative may pair with a third of all texts. Salt the join and replicate it per salt to limit skew.
    num_salts = ceil(col("votes") / PARTNERS_PER_CHUNK)
    replicated_texts = texts.filter(num_salts > 0).select(
        "id", "text", explode(sequence(lit(0), num_salts - 1))
    )
    salted_pairs = pairs.select("a", "b", pmod(xxhash64("a"), num_salts).alias("share"))
    pairs_with_texts = salted_pairs.join(
        replicated_texts.toDF("b", "b_text", "share"), ["b", "share"]
    )
    pairs_with_texts = pairs_with_texts.join(
        texts.selectExpr("id AS a", "text AS a_text"), "a"
    )
    return pairs_with_texts.mapInArrow(verify_batches, "a BIGINT, b BIGINT")
