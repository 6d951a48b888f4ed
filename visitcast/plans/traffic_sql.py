"""DuckDB SQL equivalents of the ``traffic`` reports. ``EXACT_`` queries compute the values the sketches estimate."""

from visitcast.plans.shared_sql import (
    ACTION_CODES,
    FUNNEL_PROGRESS,
    IS_FINAL_SHARD,
    IS_REAL_DATE,
)

CONVERSION_BY_SEGMENT = """
    SELECT (3 - bit_count(grouping(channel_grouping, device_category, country)))::INT AS depth,
           channel_grouping, device_category, country, count(*) AS sessions, count(totals.transactions) AS purchases,
           count(DISTINCT full_visitor_id) AS visitors,
           count(DISTINCT full_visitor_id) FILTER (totals.transactions IS NOT NULL) AS buyers,
           coalesce(sum(totals.transaction_revenue), 0)::BIGINT AS revenue,
           buyers / nullif(visitors, 0) AS conversion_rate
    FROM (SELECT *, device.device_category, coalesce(geo_network.country, '') AS country FROM web_sessions)
    GROUP BY ROLLUP (channel_grouping, device_category, country)"""

FUNNEL_DROPOFF = f"""
    SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY device_category ORDER BY stage), 0) AS kept_share
    FROM (SELECT device_category, stage, count(*) FILTER (progress >= stage) AS sessions,
                 count(DISTINCT full_visitor_id) FILTER (progress >= stage) AS visitors
          FROM (SELECT device.device_category, full_visitor_id, coalesce({FUNNEL_PROGRESS}, 0) AS progress,
                       unnest([0, 1, 2, 3, 5, 6]) AS stage
                FROM web_sessions WHERE len(hits) > 0)
          GROUP BY ALL)"""

ACTION_TRANSITIONS = f"""
    SELECT codes[place] AS from_action, codes[place + 1] AS to_action, count(*) AS transitions,
           count(DISTINCT row_id) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share
    FROM (SELECT *, unnest(range(1, len(codes) + 1)) AS place
          FROM (SELECT row_number() OVER () AS row_id, {ACTION_CODES} AS codes FROM web_sessions))
    GROUP BY from_action, to_action"""

EXACT_VISITORS_BY_COUNTRY = f"""
    SELECT shard_month, country, count(*) AS sessions, count(DISTINCT full_visitor_id) AS visitors,
           count(DISTINCT full_visitor_id) FILTER (totals.transactions IS NOT NULL) AS buyers
    FROM (SELECT *, left(table_suffix, 6) AS shard_month, coalesce(geo_network.country, '') AS country
          FROM session_shards WHERE full_visitor_id IS NOT NULL AND {IS_FINAL_SHARD})
    GROUP BY ROLLUP (country, shard_month)"""

EXACT_ROLLING_VISITORS = f"""
    WITH visits AS (
        SELECT session_date, try_strptime(session_date, '%Y%m%d')::DATE AS day, full_visitor_id
        FROM web_sessions WHERE full_visitor_id IS NOT NULL AND {IS_REAL_DATE})
    SELECT days.session_date, count(*) FILTER (visits.day = days.day) AS sessions,
           count(DISTINCT full_visitor_id) FILTER (visits.day = days.day) AS visitors_1d,
           count(DISTINCT full_visitor_id) FILTER (visits.day > days.day - 7) AS visitors_7d,
           count(DISTINCT full_visitor_id) AS visitors_28d
    FROM (SELECT DISTINCT session_date, day FROM visits) days
    JOIN visits ON visits.day BETWEEN days.day - 27 AND days.day
    GROUP BY days.session_date"""
