"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

import re
from itertools import combinations

import duckdb
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import assert_rows, collect_rows, settings
from visitcast.llm import frames, jobs, jobs_sql, lsh_forest, prefix_filter, text_dedup
from visitcast.llm.lsh_forest import LSHForestParams
from visitcast.llm.text_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def test_job_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    assert_rows(
        jobs.document_groups(spark, small_dir),
        connection.sql(jobs_sql.DOCUMENT_GROUPS).fetchall(),
    )


def test_matches_brute_force_on_edge_cases_thresholds_chains_and_star_cluster(spark):
    words = generate_prose(1, 84).split()
    original = generate_prose(2, 160)
    long_text = generate_prose(3, 60_000)
    at_and_below_threshold = [
        " ".join(words),
        " ".join(words[:64]),
        " ".join(words[21:]),
    ]
    chain = [
        " ".join(generate_prose(4, 400).split()[start : start + 104])
        for start in range(0, 200, 10)
    ]
    # Each variant is a near-duplicate of the original, but rarely of another variant.
    star_cluster = [
        *(replace_random_words(original, seed, 4) for seed in range(150)),
        original,
    ]
    shared_prefix_texts = [
        long_text,
        replace_random_words(long_text, 0, 50),
        f"{long_text[:30_000]} {generate_prose(5, 50_000)}",
    ]
    short_texts = [
        "ONE",
        "one two",
        "One\ttwo\n",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        *at_and_below_threshold,
        *chain,
        *star_cluster,
    ]
    expected = brute_force_dedup(texts)
    assert [root for *_, root, _ in expected[19:22]] == [19, 19, 21]
    expected += [
        (len(texts) + doc_id, size, len(texts) + root, is_kept)
        for doc_id, size, root, is_kept in brute_force_dedup(shared_prefix_texts)
    ]
    assert_rows(
        find_near_duplicates(documents(spark, texts + shared_prefix_texts)), expected
    )


def test_finds_duplicates_with_shared_boilerplate_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_NUMBERS", -1)
    texts = [
        f"{generate_prose(0, 90)} {generate_prose(seed, 40)}" for seed in range(1, 200)
    ]
    texts += [
        replace_random_words(text, seed, 2) for seed, text in enumerate(texts[:20])
    ] + [texts[50]] * 100
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            find_near_duplicates(documents(spark, texts)), brute_force_dedup(texts)
        )


def test_matches_brute_force_on_clusters_without_original_document(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "TEXTS_PER_BLOCK", 100)
    cluster_specs = [
        (generate_prose(1, 160), 4, range(700)),
        (generate_prose(3, 160), 3, range(3000, 3200)),
    ]
    texts = [
        replace_random_words(original, seed, num_changes)
        for original, num_changes, seeds in cluster_specs
        for seed in seeds
    ]
    assert_rows(find_near_duplicates(documents(spark, texts)), brute_force_dedup(texts))


def test_candidate_pairs_scale_linearly_and_are_independent_of_block_size(
    spark, monkeypatch
):
    forest = LSHForestParams(trees=8)
    texts = [
        replace_random_words(generate_prose(7, 200), seed, 1) for seed in range(1200)
    ]
    signatures_df = text_dedup.compute_text_signatures(
        documents(spark, texts).selectExpr("doc_id AS id", "text"), 5, forest
    )
    members_df = forest.members(signatures_df.selectExpr("*", "1 AS copies"))
    baseline_pairs = set(collect_rows(forest.candidates(members_df)))
    monkeypatch.setattr(lsh_forest, "ROWS_PER_BLOCK", 50)
    assert set(collect_rows(forest.candidates(members_df))) == baseline_pairs
    assert len(texts) <= len(baseline_pairs) < 12 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    first = generate_prose(1)
    second = generate_prose(2)
    docs_df = documents(
        spark,
        [first, first, first, second, second, first, None],
        ids=[None, 3, 3, 3, 4, None, 9],
    )
    actual = [
        (doc_id, root, is_kept)
        for doc_id, _, root, is_kept in collect_rows(find_near_duplicates(docs_df))
    ]
    assert_rows(
        actual,
        [(None, None, True)] * 2 + [(3, 3, True)] * 3 + [(4, 3, False), (9, 9, True)],
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(None, first), (None, first), (3, min(first, second)), (9, None)],
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="percentage"):
        find_near_duplicates(documents(spark, []), percent=0)
    with pytest.raises(ValueError, match="depths"):
        LSHForestParams(trees=2)
