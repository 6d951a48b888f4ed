"""Tests that salted joins, side tables and rankings match naive results and distribute work as intended."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    settings,
)
from visitcast.operators import joins
from visitcast.operators.joins import SideTable, find_hot_keys, skewed_join
from visitcast.operators.ranking import (
    top_groups_by_flag_count,
    top_rows_per_group,
    with_rows_above,
)
from visitcast.operators.sampling import sample_rows
from visitcast.plans import names, names_sql, words, words_sql

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JOIN_STRATEGY_LIMITS = {
    "inline": {},
    "broadcast": {"MAX_INLINE_ROWS": 1},
    "shuffled": {"MAX_HELD_ROWS": 1},
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with one hot key, and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN NULL ELSE string(id) END AS key"
    return spark.range(0, 24_000, numPartitions=32).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_unsalted_join(spark, lopsided, how):
    right_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('2', 3), (NULL, 4), ('absent', 5) AS facts(key, fact)"
    )
    expected_df = lopsided.join(
        right_df.toDF("other", "fact"), expr("key <=> other"), how
    ).drop("other")
    assert_rows(skewed_join(lopsided, right_df, "key", how), collect_rows(expected_df))


def test_skewed_join_distributes_duplicate_rows_across_partitions(spark, lopsided):
    with settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skewed_join(lopsided, lopsided.select("key").distinct(), "key")
        hot_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("key = 'hot'")
            .groupBy("task")
            .count()
        )
        partition_counts = [count for _, count in collect_rows(hot_counts_df)]
    assert sum(partition_counts) == 8000
    assert max(partition_counts) <= 8000 / 3


def test_skewed_join_rejects_join_types_that_expose_replicated_rows(lopsided):
    with pytest.raises(ValueError, match="salted join"):
        skewed_join(lopsided, lopsided, "key", "full", hot=[])


def test_find_hot_keys_returns_bounded_list_including_skewed_key(lopsided):
    hot_keys = find_hot_keys(lopsided, "key")
    assert "hot" in hot_keys
    assert len(hot_keys) <= 100
    assert find_hot_keys(lopsided.filter("value < 0"), "key") == []


@pytest.mark.parametrize("way", JOIN_STRATEGY_LIMITS)
def test_look_up_returns_same_result_for_every_join_strategy(spark, monkeypatch, way):
    for limit_name, value in JOIN_STRATEGY_LIMITS[way].items():
        monkeypatch.setattr(joins, limit_name, value)
    lookup_df = spark.sql(
        """VALUES (NULL, 1, 1D), ('', 1, 2D), ('-', NULL, 3D), ('1:a', 1, 4D), ('é𝒳', 11, 5D), ('é𝒳1', 1, 6D)
           AS terms(level, member, weight)"""
    )
    input_df = lookup_df.toDF("text", "group", "wanted").union(
        spark.sql("VALUES ('unknown', 1, NULL)")
    )
    for join_keys in ({"level": "text"}, {"level": "text", "member": "group"}):
        with settings(spark, NO_AUTOMATIC_BROADCAST):
            result_df = SideTable.of(lookup_df).look_up(
                input_df.repartition(2), join_keys, ["weight"], "term"
            )
            assert (
                collect_rows(result_df.selectExpr("term.weight <=> wanted"))
                == [(True,)] * 7
            )
            plan = get_physical_plan(result_df)
        is_literal = way == "inline" and len(join_keys) == 1
        assert ("Join" in plan, "Broadcast" in plan) == (
            not is_literal,
            not is_literal and way != "shuffled",
        )


def test_look_up_distinguishes_null_from_empty_string_in_every_key(spark):
    lookup_df = spark.sql(
        "VALUES (NULL, NULL, 1), (NULL, '', 2), ('', NULL, 3), ('', '', 4) AS terms(a, b, number)"
    )
    result_df = SideTable.of(lookup_df).look_up(
        lookup_df, {"a": "a", "b": "b"}, ["number"], "match"
    )
    assert collect_rows(result_df.select("match.number")) == [(1,), (2,), (3,), (4,)]


def test_side_table_checks_byte_size_before_collecting_rows(spark, monkeypatch):
    df = spark.range(3).selectExpr(
        "repeat('x', 1000) AS text", "array(repeat('y', 1000)) AS nested"
    )
    assert_rows(SideTable.of(df).held, collect_rows(df))

    original_to_arrow = type(df).toArrow
    collected = []
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(original_to_arrow(self)) or collected[-1],
    )
    monkeypatch.setattr(joins, "MAX_HELD_BYTES", 5000)
    assert SideTable.of(df).held is None
    assert sum(table.nbytes for table in collected) < 200


def test_large_side_table_caches_subsets_and_collects_small_ones(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HELD_ROWS", 5)
    table = SideTable.of(
        spark.range(20).selectExpr("IF(id < 2, 'few', 'many') AS kind", "-id AS value")
    ).numbered("n")
    small_subset, large_subset, empty_subset = (
        table.where_equal("kind", kind) for kind in ("few", "many", "absent")
    )
    assert_rows(small_subset.held, [("few", -1, 0), ("few", 0, 1)])
    assert (
        large_subset.held,
        large_subset.frame.count(),
        empty_subset.frame.count(),
    ) == (None, 18, 0)
    assert table.where_equal("kind", "few") is small_subset


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (words.word_batch_search, words_sql.WORD_BATCH_SEARCH),
        (names.names_top_by_year, names_sql.NAMES_TOP_BY_YEAR),
    ],
    ids=["searches", "leaders"],
)
def test_jobs_match_sql_when_side_tables_are_too_large_to_collect(
    spark, odd_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(joins, "MAX_HELD_ROWS", 1)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_top_rows_per_group_applies_partial_limit_before_shuffle(lopsided):
    plan = get_physical_plan(top_rows_per_group(lopsided, ["key"], [desc("value")], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_rows_per_group(lopsided, ["key"], [desc("value")], 1_000_000)


def test_groups_without_flagged_rows_rank_last(spark):
    df = spark.sql(
        "VALUES ('c', true), ('c', true), ('b', true), ('a', false), (NULL, false) AS rows(name, hit)"
    )
    expected = [("c", 2, 1), ("b", 1, 2), (None, 0, 3), ("a", 0, 4)]
    for k in (2, 3, 9):
        for low_cardinality in (False, True):
            assert (
                collect_rows(
                    top_groups_by_flag_count(df, "name", col("hit"), k, low_cardinality)
                )
                == expected[:k]
            )


def test_with_rows_above_matches_global_running_total(spark):
    counts_df = spark.range(2000).selectExpr("id * id * 2500 AS score", "id % 7 AS n")
    running_total = F.sum("n").over(Window.orderBy(desc("score"))) - col("n")
    expected_df = counts_df.select(
        "score", running_total, F.sum("n").over(Window.partitionBy())
    )
    assert_rows(
        with_rows_above(counts_df, "score", "n").select(
            "score", "rows_above", "all_rows"
        ),
        collect_rows(expected_df),
    )


def test_sample_rows_returns_exact_size_unbiased_sample_without_replacement(spark):
    sample_df, total_rows = sample_rows(spark.range(100_000), 1000)
    ids = [row_id for (row_id,) in collect_rows(sample_df)]
    assert (total_rows, len(ids), len(set(ids))) == (100_000, 1000, 1000)
    assert 45_000 < sum(ids) / 1000 < 55_000
    assert sample_rows(spark.range(5), 1000)[0].count() == 5
