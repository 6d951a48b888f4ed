"""DuckDB SQL equivalents of the ``streams`` jobs, computing their final results in a single batch over all rows."""

from visitcast.plans import shared_sql as sql
from visitcast.plans.monitoring_sql import LIVE_SCORES

STREAM_SHARD_INGEST = """
    SELECT table_suffix, count(*) AS sessions, count(totals.transactions) AS purchases,
           coalesce(sum(totals.pageviews), 0)::BIGINT AS pageviews, coalesce(sum(len(stored.hits)), 0)::BIGINT AS hits
    FROM (SELECT DISTINCT * FROM session_shards) stored GROUP BY table_suffix"""

STREAM_HOURLY_CONVERSIONS = """
    SELECT floor(visit_start_time / 3600)::BIGINT * 3600 AS hour_start, channel_grouping, count(*) AS sessions,
           count(*) FILTER (totals.new_visits = 1) AS first_visits, count(totals.transactions) AS purchases,
           coalesce(sum(totals.transaction_revenue), 0)::BIGINT AS revenue
    FROM web_sessions WHERE visit_start_time IS NOT NULL GROUP BY ALL"""

STREAM_RETURN_BUYERS = f"""
    SELECT full_visitor_id, min(visit_start_time) FILTER (totals.new_visits = 1) AS first_visit_time,
           min(visit_start_time) FILTER ({sql.IS_RETURN_PURCHASE}) AS first_purchase_time,
           count(DISTINCT visit_start_time) FILTER ({sql.IS_RETURN_PURCHASE}) AS return_purchases
    FROM web_sessions WHERE full_visitor_id IS NOT NULL GROUP BY full_visitor_id
    HAVING first_visit_time IS NOT NULL AND first_purchase_time IS NOT NULL"""

STREAM_PURCHASE_SCORING = f"""
    SELECT country, count(*) AS sessions, count(*) FILTER (p > 0.5) AS predicted_purchases, sum(p) AS expected_purchases
    FROM {LIVE_SCORES} GROUP BY country"""

_LATEST_SHARDS_FILTER = f"""table_suffix IN (
    SELECT DISTINCT table_suffix FROM session_shards WHERE {sql.IS_FINAL_SHARD} ORDER BY table_suffix DESC LIMIT 31)"""

STREAM_PURCHASE_RETRAIN = f"""
    SELECT feature, feature_level, weight, train_rows
    FROM {sql.build_gradient_descent_sql(sql.build_purchase_features_sql("session_shards", _LATEST_SHARDS_FILTER))}"""
