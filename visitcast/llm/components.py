"""Connected components of an edge list, using alternating small-star and large-star steps (Kiveris et al., 2014).

Every edge points from a node to a parent with a smaller id. The small-star step runs union-find over each task's
edges, which resolves most components in one pass. Edges are partitioned by their larger endpoint to avoid skew:
the root of a component containing a third of all nodes is never used as the partition key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from visitcast.workspace import checkpoint_dataframe

LINKS_PER_CHUNK = 1_000_000

_LINKS = "node BIGINT, parent BIGINT"


def with_connected_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from a row's ``id`` via edges ``(a, b)``, and a ``kept`` flag.

    ``kept`` is true for rows whose id equals their component id. Rows with a null id are isolated and always kept.
    """
    labelled_df = rows.join(_find_roots(links), "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )
    return labelled_df.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. size - 1`` with the smallest node reachable via the edges ``(a, b)``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _find_roots(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for every linked node except the root (smallest id) of each component."""
    directed_df = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    # Contract before the first shuffle so that each node emits one parent per chunk, regardless of its degree.
    edges_df = _contract_edges(directed_df, whole_nodes=False)
    while True:
        edges_df = checkpoint_dataframe(
            _contract_edges(
                edges_df.repartition("node").sortWithinPartitions("node"),
                whole_nodes=True,
            )
        )
        unconverged_df = checkpoint_dataframe(_find_unconverged_nodes(edges_df))
        if not unconverged_df.count():
            return edges_df.distinct().toDF("id", "component_id")
        edges_df = edges_df.join(unconverged_df, "parent", "left").select(
            "node", coalesce("above", "parent").alias("parent")
        )


def _contract_edges(edges_df: DataFrame, whole_nodes: bool) -> DataFrame:
    """Contract each bounded chunk of edges into stars. With ``whole_nodes``, a node's edges stay in one chunk."""
    return edges_df.mapInArrow(
        lambda batches: map(_to_star_edges, _chunk_edges(batches, whole_nodes)), _LINKS
    )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and a child, with their smallest parent as ``above``."""
    child_nodes_df = edges_df.select("node", "parent", lit(False).alias("has_child"))
    parent_nodes_df = edges_df.select("parent", lit(None), lit(True))
    node_stats = child_nodes_df.union(parent_nodes_df).groupBy("node")
    node_stats = node_stats.agg(
        F.min("parent").alias("above"),
        F.max("parent").alias("last"),
        F.max("has_child").alias("inner"),
    )
    is_unconverged = col("above").isNotNull() & (
        col("inner") | (col("above") != col("last"))
    )
    return node_stats.filter(is_unconverged).select(
        col("node").alias("parent"), "above"
    )


def _chunk_edges(
    batches: Iterable[pa.RecordBatch], whole_nodes: bool
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        if buffered_rows >= LINKS_PER_CHUNK:
            split_index = (
                int(
                    np.searchsorted(
                        batch["node"], buffer[-1]["node"][-1].as_py(), "right"
                    )
                )
                if whole_nodes
                else 0
            )
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
                buffer = []
                buffered_rows = 0
                batch = batch.slice(split_index)
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([links["node"], links["parent"]]), return_inverse=True
    )
    parents = nodes[
        label_components(len(nodes), endpoints[: len(links)], endpoints[len(links) :])
    ]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )
