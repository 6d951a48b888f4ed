"""Tests for connected components, global row indexing, and running every job on empty tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, least, lit

from tests.llm.support import connected_components, write_corpus
from tests.support import get_physical_plan, collect_rows, settings
from visitcast.cli import get_module_jobs, main
from visitcast.llm import components as components_module
from visitcast.llm import frames, jobs
from visitcast.llm.batches import split_words
from visitcast.llm.components import label_components, with_connected_components
from visitcast.operators.ranking import with_global_row_index
from visitcast.workspace import create_small_dataframe

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_match_union_find(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(label_components(30, src, dst).tolist())
    ) == connected_components(range(30), edges)


@given(st.lists(st.text(" \t\n\x0b\x1fab é", max_size=12), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    vocabulary, codes, offsets = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_components_of_chain_and_star_graphs_across_partitions_and_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(components_module, "LINKS_PER_CHUNK", 60)
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (900, 900),
        (500, 999),
    ]
    node_ids = sorted({node_id for edge in edges for node_id in edge} | {901})
    with settings(
        spark,
        NO_PARTITION_COALESCING
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"},
    ):
        nodes_df = create_small_dataframe(
            spark, [(node_id,) for node_id in node_ids], "id BIGINT"
        )
        components_df = with_connected_components(
            nodes_df,
            create_small_dataframe(spark, edges, "a BIGINT, b BIGINT").repartition(5),
        )
        assert {
            node_id: root for node_id, root, _ in collect_rows(components_df)
        } == connected_components(node_ids, edges)


def test_global_row_index_is_contiguous_with_skewed_key(spark):
    skewed_df = spark.range(3000).withColumn("key", least(col("id") % 9, lit(2)))
    with settings(spark, NO_PARTITION_COALESCING):
        indexed_rows = collect_rows(
            with_global_row_index(skewed_df, ["key", desc("id")], "place")
        )
    assert [
        index for _, _, index in sorted(indexed_rows, key=lambda row: (row[1], -row[0]))
    ] == list(range(3000))


def test_broadcasts_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_NUMBERS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_physical_plan(
                spark.range(99).join(frames.broadcast_if_small(spark.range(size)), "id")
            )
            for size in (10, 11)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("job", get_module_jobs(jobs).values())
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, str(doc_id)) for doc_id in range(30)]
    )
    output = f"{tmp_path}/placed"
    assert (
        main(
            ["document_shards", data_dir, "--shards", "3", "--output", output],
            get_module_jobs(jobs),
        )
        == 0
    )
    assert set(collect_rows(spark.read.parquet(output).select("shard"))) == {
        (0,),
        (1,),
        (2,),
    }
