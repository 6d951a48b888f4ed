"""Test behaviour not covered by the SQL comparison: empty input, row order, output tables and scan pruning."""

import re
from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from visitcast.operators.profiling import describe, profile_columns
from visitcast.plans import (
    catalog,
    catalog_sql,
    explore,
    features,
    monitoring,
    names,
    names_sql,
    purchase,
    purchase_sql,
    quality,
    quality_sql,
    return_studies,
    shards,
    streams,
    traffic,
    traffic_sql,
    visitors,
    words,
    words_sql,
)
from visitcast.sources.tables import read_table

EMPTY_INPUT_SQL = {
    catalog.describe_table: catalog_sql.DESCRIBE_TABLE,
    quality.session_column_profile: quality_sql.SESSION_COLUMN_PROFILE,
    quality.session_validation: quality_sql.SESSION_VALIDATION,
    traffic.conversion_by_segment: traffic_sql.CONVERSION_BY_SEGMENT,
    traffic.approx_visitors_by_country: traffic_sql.EXACT_VISITORS_BY_COUNTRY,
    words.word_batch_search: words_sql.WORD_BATCH_SEARCH,
}
EMPTY_INPUT_ROW_COUNTS = {
    features.feature_auc_grades: 4,
    features.feature_drift: 4,
    features.funnel_features: 0,
    features.return_labels_upsert: 0,
    monitoring.approx_roc_auc: 1,
    monitoring.purchase_threshold_curve: 99,
    monitoring.return_lift_deciles: 0,
    monitoring.stored_model_evaluate: 2,
    names.load_csv: 0,
    names.names_load_and_rank: 0,
    names.names_top_by_year: 0,
    return_studies.return_monthly_backtest: 7,
    shards.scan_wildcard: 0,
    shards.session_upsert: 0,
    shards.shard_daily_refresh: 0,
    streams.stream_archive_load: 0,
    streams.stream_shard_ingest: 0,
    words.approx_frequent_words: 0,
}
RANKINGS = {
    names.names_most_common: names_sql.NAMES_MOST_COMMON,
    names.names_least_common: names_sql.NAMES_LEAST_COMMON,
    purchase.purchases_by_country: purchase_sql.PURCHASES_BY_COUNTRY,
}


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the plans of checkpointed DataFrames, since checkpointing removes them from a job's final plan."""
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_and_checkpoint)
    return plans


@pytest.mark.parametrize("job", EMPTY_INPUT_SQL)
def test_empty_input_matches_sql(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, EMPTY_INPUT_SQL[job])


@pytest.mark.parametrize("job", EMPTY_INPUT_ROW_COUNTS)
def test_empty_input_returns_expected_row_count(spark, empty_dir, job):
    assert len(collect_rows(job(spark, empty_dir))) == EMPTY_INPUT_ROW_COUNTS[job]


@pytest.mark.parametrize("job", RANKINGS)
def test_rankings_match_sql_row_order(spark, odd_dir, job):
    assert collect_rows(job(spark, odd_dir)) == collect_rows(
        run_sql(odd_dir, RANKINGS[job])
    )


def test_sessions_are_sorted_by_time_on_site_descending(spark, odd_dir):
    durations = [
        row.time_on_site
        for row in explore.sessions_by_time_on_site(spark, odd_dir).collect()
    ]
    assert durations == sorted(
        durations, key=lambda value: -1 if value is None else value, reverse=True
    )


def test_sample_is_subset_of_source_table(spark, small_dir):
    statement = "SELECT full_visitor_id, visit_id, session_date, channel_grouping, totals.* FROM web_sessions"
    sample = Counter(collect_rows(explore.session_sample(spark, small_dir)))
    assert sample.total() == 1000
    assert sample <= Counter(collect_rows(run_sql(small_dir, statement)))


def test_validation_routes_each_session_to_exactly_one_table(spark, odd_dir, dataset):
    quality.session_validation(spark, odd_dir, dataset)
    clean_df = dataset.table(quality.CLEAN)
    quarantined_df = dataset.table(quality.QUARANTINE)
    assert_rows(
        clean_df.union(quarantined_df.drop("failed_rules")),
        collect_rows(read_table(spark, odd_dir, "web_sessions")),
    )
    assert quarantined_df.filter("size(failed_rules) = 0").isEmpty()


def test_nested_arrays_are_described_and_profiled(spark):
    df = spark.sql(
        """SELECT array(array(9, 10), NULL, array(NULL)) AS grid, DATE '2017-01-02' AS `the day`,
                  array(named_struct('items', array(named_struct('sku', 'b'), named_struct('sku', 'a')))) AS hits"""
    )
    leaf_fields = [
        ("grid", 1, "int", True, 1),
        ("the day", 2, "date", False, 1),
        ("hits.items.sku", 3, "string", True, 1),
    ]
    assert_rows(describe(df), leaf_fields)
    expected = [
        ("grid", 3, 1, 2, "9", "10"),
        ("the day", 1, 0, 1, "2017-01-02", "2017-01-02"),
    ]
    assert_rows(profile_columns(df), [*expected, ("hits.items.sku", 2, 0, 2, "a", "b")])


@pytest.mark.parametrize(
    "job",
    [
        features.feature_auc_grades,
        features.funnel_features,
        monitoring.purchase_quality_by_country,
        monitoring.return_audience_by_channel,
        monitoring.return_lift_deciles,
        purchase.purchases_by_visitor,
        traffic.action_transitions,
        traffic.approx_engagement_quantiles,
        traffic.approx_visitors_by_country,
        traffic.conversion_by_segment,
        traffic.funnel_dropoff,
        visitors.days_to_return_purchase,
        visitors.visitor_profiles,
        words.word_batch_search,
    ],
)
def test_plans_prune_columns_and_avoid_cross_joins_and_python_udfs(
    spark, odd_dir, checkpointed_plans, job
):
    plan = "\n".join([get_physical_plan(job(spark, odd_dir)), *checkpointed_plans])
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert read_schemas
    assert not re.search(
        r"\.\.\.|page_path|hit_number|browser|city|campaign|corpus_date", read_schemas
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_training_prunes_partitions_outside_its_period(spark, odd_dir, tmp_path):
    table_path = tmp_path / "session_shards.parquet"
    read_table(spark, odd_dir, "session_shards").write.partitionBy(
        "table_suffix"
    ).parquet(str(table_path))
    # Add a deliberately corrupt Parquet file so that scanning this partition would fail.
    (table_path / "table_suffix=20170201" / "part-corrupt.parquet").write_text(
        "corrupt"
    )
    assert_matches_sql(
        purchase.purchase_train(spark, str(tmp_path)),
        odd_dir,
        purchase_sql.PURCHASE_TRAIN,
    )
