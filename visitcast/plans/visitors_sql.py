"""DuckDB SQL equivalents of the ``visitors`` reports."""

from visitcast.plans.shared_sql import (
    FIRST_VISITS,
    FUNNEL_PROGRESS,
    IS_REAL_DATE,
    IS_RETURN_PURCHASE,
)

VISITOR_PROFILES = f"""
    SELECT full_visitor_id, count(*) AS sessions, count(DISTINCT visit_id) AS visits,
           min(visit_start_time) AS first_start, max(visit_start_time) AS last_start,
           nullif(max(gap), 0) AS longest_gap,
           coalesce(sum(totals.pageviews), 0)::BIGINT AS pageviews,
           coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
           max(progress) AS best_progress, first(country ORDER BY country_rows DESC, country) AS main_country
    FROM (SELECT full_visitor_id, visit_id, visit_start_time, totals, {FUNNEL_PROGRESS} AS progress,
                 coalesce(geo_network.country, '') AS country,
                 count(*) OVER (PARTITION BY full_visitor_id, country) AS country_rows,
                 visit_start_time - lag(visit_start_time) OVER (
                     PARTITION BY full_visitor_id ORDER BY visit_start_time) AS gap
          FROM web_sessions WHERE full_visitor_id IS NOT NULL)
    GROUP BY full_visitor_id"""

DAYS_TO_RETURN_PURCHASE = f"""
    WITH beginnings AS (
        SELECT full_visitor_id, min(visit_start_time) AS began
        FROM web_sessions WHERE totals.new_visits = 1 GROUP BY ALL),
    purchases AS (
        SELECT full_visitor_id, began, min(visit_start_time) AS bought
        FROM web_sessions JOIN beginnings USING (full_visitor_id)
        WHERE {IS_RETURN_PURCHASE} AND visit_start_time >= began GROUP BY ALL),
    journeys AS (
        SELECT full_visitor_id, (bought - began) // 86400 AS days, count(DISTINCT visit_start_time) AS visits
        FROM web_sessions JOIN purchases USING (full_visitor_id)
        WHERE visit_start_time BETWEEN began AND bought GROUP BY ALL)
    SELECT days, count(*) AS buyers, avg(visits) AS mean_visits,
           sum(count(*)) OVER (ORDER BY days) / sum(count(*)) OVER () AS cumulative_share
    FROM journeys GROUP BY days"""

COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT full_visitor_id, {IS_RETURN_PURCHASE} AS bought,
               date_trunc('month', try_strptime(session_date, '%Y%m%d')) AS month,
               min(month) FILTER (totals.new_visits = 1) OVER (PARTITION BY full_visitor_id) AS cohort
        FROM web_sessions WHERE full_visitor_id IS NOT NULL AND {IS_REAL_DATE}),
    sizes AS (SELECT cohort, count(DISTINCT full_visitor_id) AS cohort_size FROM dated GROUP BY cohort)
    SELECT strftime(cohort, '%Y%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_later,
           cohort_size, count(DISTINCT full_visitor_id) AS active_visitors,
           count(DISTINCT full_visitor_id) FILTER (bought) AS return_buyers, active_visitors / cohort_size AS retention
    FROM dated JOIN sizes USING (cohort) WHERE month >= cohort GROUP BY cohort, month, cohort_size"""

PURCHASES_BY_FIRST_CHANNEL = f"""
    WITH first_touch AS (
        SELECT full_visitor_id, true AS found, channel_grouping AS first_channel FROM web_sessions
        WHERE totals.new_visits = 1 AND visit_start_time IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY full_visitor_id ORDER BY visit_start_time, channel_grouping NULLS FIRST) = 1)
    SELECT coalesce(found, false) AS has_first_visit, first_channel, channel_grouping AS purchase_channel,
           count(*) AS purchases, count(DISTINCT full_visitor_id) AS buyers,
           coalesce(sum(totals.transaction_revenue), 0)::BIGINT AS revenue
    FROM web_sessions LEFT JOIN first_touch USING (full_visitor_id)
    WHERE {IS_RETURN_PURCHASE} AND full_visitor_id IS NOT NULL GROUP BY ALL"""

RETURN_RATE_BY_FIRST_VISIT = f"""
    SELECT channel_grouping, latest_ecommerce_progress, count(*) AS first_visits,
           sum(will_buy_on_return_visit)::BIGINT AS return_buyers, avg(will_buy_on_return_visit) AS return_rate
    FROM {FIRST_VISITS} WHERE has_hits GROUP BY ALL"""
