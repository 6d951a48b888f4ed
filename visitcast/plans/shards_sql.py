"""DuckDB SQL equivalents of the ``shards`` jobs."""

from visitcast.plans.shared_sql import IS_FINAL_SHARD, SCORED_SHARDS

SCAN_WILDCARD = """
    SELECT table_suffix, count(*) AS sessions, count(DISTINCT full_visitor_id) AS visitors,
           count(totals.transactions) AS purchases, coalesce(sum(len(session_shards.hits)), 0)::BIGINT AS hits,
           count(*) FILTER (session_date IS DISTINCT FROM right(table_suffix, 8)) AS other_day_rows
    FROM session_shards GROUP BY table_suffix"""

SCAN_SUFFIX_RANGE = f"""
    SELECT table_suffix, full_visitor_id, visit_id, session_date, totals.pageviews, totals.transactions
    FROM session_shards WHERE {SCORED_SHARDS}"""

SHARD_DAILY_REFRESH = f"""
    SELECT shard_day, if(day_is_final, 'daily', 'intraday') AS origin,
           count(*) FILTER (is_final = day_is_final) AS sessions,
           count(totals.transactions) FILTER (is_final = day_is_final) AS purchases,
           count(*) FILTER (is_final != day_is_final) AS replaced_rows
    FROM (SELECT totals, right(table_suffix, 8) AS shard_day, {IS_FINAL_SHARD} AS is_final,
                 bool_or(is_final) OVER (PARTITION BY shard_day) AS day_is_final FROM session_shards)
    GROUP BY ALL"""

SESSION_UPSERT = f"""
    SELECT full_visitor_id, visit_id, session_date, table_suffix,
           totals.pageviews, totals.time_on_site, totals.transactions
    FROM session_shards WHERE full_visitor_id IS NOT NULL AND visit_id IS NOT NULL AND session_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY full_visitor_id, visit_id, session_date
        ORDER BY {IS_FINAL_SHARD} DESC, table_suffix DESC, totals.pageviews DESC NULLS LAST,
                 totals.time_on_site DESC NULLS LAST, totals.transactions DESC NULLS LAST) = 1"""
