"""DuckDB SQL equivalent of the ``next_purchase`` features. The model is omitted because its weights require a solver."""

from visitcast.plans import shared_sql as sql

VISITOR_HISTORY_FEATURES = f"""
    WITH visits AS (
        SELECT full_visitor_id, visit_start_time AS start, max(coalesce(totals.pageviews, 0)) AS pageviews,
               bool_or(totals.transactions > 0) AS buys, bool_or({sql.IS_RETURN_PURCHASE}) AS returns_to_buy
        FROM web_sessions WHERE full_visitor_id IS NOT NULL AND visit_start_time IS NOT NULL GROUP BY ALL)
    SELECT full_visitor_id, start AS visit_start_time, pageviews,
           count(*) OVER earlier AS prior_visits, count(*) FILTER (buys) OVER earlier AS prior_purchases,
           start - max(start) OVER earlier AS seconds_since_visit,
           start - max(start) FILTER (buys) OVER earlier AS seconds_since_purchase,
           count(*) OVER recent AS visits_30d, coalesce(sum(pageviews) OVER recent, 0)::BIGINT AS pageviews_30d,
           CASE WHEN start + 2592000 <= max(start) OVER ()
                THEN (count(*) FILTER (returns_to_buy) OVER coming > 0)::BIGINT END AS buys_within_30d
    FROM visits
    WINDOW earlier AS (PARTITION BY full_visitor_id ORDER BY start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           recent AS (PARTITION BY full_visitor_id ORDER BY start RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING),
           coming AS (PARTITION BY full_visitor_id ORDER BY start RANGE BETWEEN 1 FOLLOWING AND 2592000 FOLLOWING)"""
