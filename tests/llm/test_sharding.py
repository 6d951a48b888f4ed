"""Tests for balanced sharding and slot map rebalancing with minimal data movement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, read
from tests.support import assert_rows, collect_rows, stop_before_publishing
from visitcast.llm import jobs
from visitcast.llm.sharding import SlotMap, SlotMapStore, assign_shards


def shard_bytes(sharded_df, position_col="position"):
    """Return the total bytes per shard, asserting that each shard's positions are contiguous from zero."""
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for shard, position, size in collect_rows(
        sharded_df.select("shard", position_col, "size")
    ):
        sizes[shard] += size
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return sizes


def test_job_balances_bytes_colocates_duplicates_and_writes_assignments(
    spark, small_dir, tmp_path
):
    sharded_df = jobs.document_shards(spark, small_dir, folder=f"{tmp_path}/shards")
    texts = {
        row["doc_id"]: row["text"].encode() for row in read(small_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = shard_bytes(sharded_df, "slot")
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) <= 1.005 * min(sizes.values())

    assignments = collect_rows(sharded_df.select("doc_id", "shard"))
    assert len({(texts[doc_id], shard) for doc_id, shard in assignments}) == len(
        set(texts.values())
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard"), assignments
    )


def test_heavily_duplicated_text_is_spread_across_shards(spark, tmp_path):
    texts = [generate_prose(seed if seed % 3 else 0, 30) for seed in range(3000)]
    store = SlotMapStore(spark, str(tmp_path))
    sizes = shard_bytes(assign_shards(documents(spark, texts), 8, store))
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    assert len(store.load().spread) == 1


@pytest.mark.parametrize("shards", [9, 6])
def test_resharding_keeps_data_movement_near_minimum(shards):
    sizes = np.random.default_rng(0).integers(0, 1000, 4096)
    before = SlotMap.even(8).rebalanced(sizes, 8)
    after = before.rebalanced(sizes, shards)
    loads = np.bincount(after.shard_of, sizes)
    assert len(loads) == shards
    assert np.ptp(loads) <= 0.002 * loads.mean()
    moved_bytes = sizes[np.not_equal(before.shard_of, after.shard_of)].sum()
    assert moved_bytes <= 1.01 * sizes.sum() * abs(shards - 8) / max(shards, 8)
    assert after.rebalanced(sizes, shards) == after


def test_slot_map_versions_persist_across_runs_and_failed_updates(spark, tmp_path):
    docs_df = documents(spark, [generate_prose(seed, 9) for seed in range(300)])
    store = SlotMapStore(spark, str(tmp_path))
    initial_assignments = sorted(collect_rows(assign_shards(docs_df, 3, store)))
    with stop_before_publishing():
        assign_shards(docs_df, 4, store)
    reopened_store = SlotMapStore(spark, str(tmp_path))
    assert (
        sorted(collect_rows(assign_shards(docs_df.repartition(7), 3, reopened_store)))
        == initial_assignments
    )
    assert reopened_store.version == 1
    assign_shards(docs_df, 4, reopened_store)
    assert (
        reopened_store.version,
        reopened_store.load(1).shards,
        reopened_store.load().shards,
    ) == (2, 3, 4)


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000, "same", "same", "same"]
    ids = [*range(7), 7, 7, None]
    sharded_df = assign_shards(
        documents(spark, texts, ids), 8, SlotMapStore(spark, str(tmp_path))
    )
    assert sum(shard_bytes(sharded_df).values()) == sum(
        len((text or "").encode()) + 1 for text in texts
    )
    assert_rows(sharded_df.select("doc_id"), [(doc_id,) for doc_id in ids])
    with pytest.raises(ValueError, match="shards"):
        SlotMap.even(0)
