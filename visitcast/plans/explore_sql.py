"""DuckDB SQL equivalents of the ``explore`` queries, excluding the random sample."""

from visitcast.plans.shared_sql import (
    EVALUATION_DATES,
    FUNNEL_PROGRESS,
    IS_RETURN_PURCHASE,
    RETURN_BUYERS,
)

_SESSION_KEY = "full_visitor_id, visit_id, session_date"
_HITS = "(SELECT unnest(hits) AS hit FROM web_sessions)"

WORD_USAGE = "SELECT word, word_count AS uses, corpus AS work, nullif(corpus_date, 0) AS year FROM word_counts"

ANONYMOUS_VISITS = (
    "SELECT visit_number, session_date, channel_grouping, totals.* FROM web_sessions"
)

SESSION_ORIGINS = f"""
    SELECT {_SESSION_KEY}, traffic_source.source, traffic_source.medium, device.device_category, geo_network.*
    FROM web_sessions"""

FIRST_VISIT_LIST = f"SELECT {_SESSION_KEY}, channel_grouping FROM web_sessions WHERE totals.new_visits = 1"

WORDS_LIKE = "SELECT word, word_count, corpus, corpus_date FROM word_counts WHERE word LIKE '%rais_n%'"

SESSIONS_OF_PERIOD = f"SELECT {_SESSION_KEY}, totals.pageviews FROM web_sessions WHERE {EVALUATION_DATES}"

RETURN_VISIT_LIST = f"SELECT {_SESSION_KEY}, visit_number FROM web_sessions WHERE totals.new_visits IS NULL"

PAID_SESSIONS = f"""
    SELECT {_SESSION_KEY}, totals.transactions, totals.transaction_revenue FROM web_sessions WHERE totals.transactions > 0"""

RETURN_PURCHASE_LIST = f"SELECT {_SESSION_KEY}, totals.transactions FROM web_sessions WHERE {IS_RETURN_PURCHASE}"

VISIT_FREQUENCY = """
    SELECT sessions, count(*) AS visitors
    FROM (SELECT count(*) AS sessions FROM web_sessions WHERE full_visitor_id IS NOT NULL GROUP BY full_visitor_id)
    GROUP BY sessions"""

LABEL_BALANCE = f"""
    SELECT is_return_buyer, count(DISTINCT full_visitor_id) AS visitors, count(*) AS sessions
    FROM (SELECT full_visitor_id, full_visitor_id IN ({RETURN_BUYERS}) AS is_return_buyer FROM web_sessions)
    WHERE full_visitor_id IS NOT NULL GROUP BY is_return_buyer"""

LABELLED_SESSIONS = f"""
    SELECT {_SESSION_KEY}, (full_visitor_id IN ({RETURN_BUYERS}))::BIGINT AS will_buy_on_return_visit
    FROM web_sessions WHERE full_visitor_id IS NOT NULL"""

PAGE_HITS = f"SELECT hit.page.page_path, count(*) AS hits FROM {_HITS} GROUP BY ALL"

WORK_LENGTHS = (
    "SELECT corpus, sum(word_count)::BIGINT AS words FROM word_counts GROUP BY corpus"
)

RETURN_PURCHASES_BY_DATE = f"""
    SELECT session_date, count(*) FILTER (totals.new_visits = 1) AS first_visits,
           count(*) FILTER ({IS_RETURN_PURCHASE}) AS return_purchases
    FROM web_sessions GROUP BY session_date"""

FURTHEST_PROGRESS_BY_SOURCE = f"""
    SELECT traffic_source.source, max({FUNNEL_PROGRESS}) AS furthest_progress FROM web_sessions GROUP BY ALL"""

TRAFFIC_MIX = """
    SELECT channel_grouping, traffic_source.medium, device.device_category,
           coalesce(geo_network.country, '') AS country, coalesce(totals.bounces, 0) AS bounces, count(*) AS sessions
    FROM web_sessions GROUP BY ALL"""

LARGEST_ORDERS = f"""
    SELECT {_SESSION_KEY}, totals.transaction_revenue,
           (row_number() OVER (ORDER BY totals.transaction_revenue DESC, full_visitor_id NULLS FIRST,
                                        visit_id NULLS FIRST, session_date NULLS FIRST))::INT AS place
    FROM web_sessions WHERE totals.transaction_revenue IS NOT NULL QUALIFY place <= 10"""

SHORTEST_WORKS = f"""
    SELECT *, (row_number() OVER (ORDER BY words NULLS FIRST, corpus NULLS FIRST))::INT AS place
    FROM ({WORK_LENGTHS}) QUALIFY place <= 10"""

SESSIONS_BY_TIME_ON_SITE = f"""
    SELECT {_SESSION_KEY}, totals.time_on_site FROM web_sessions ORDER BY totals.time_on_site DESC NULLS LAST"""

PURCHASES_BY_SCREEN = """
    SELECT if(device.is_mobile, 'mobile', 'other') AS screen,
           count(*) AS sessions, count(totals.transactions) AS purchases
    FROM web_sessions GROUP BY screen"""

SESSIONS_BY_BEST_KNOWN_PLACE = """
    SELECT coalesce(geo_network.city, geo_network.country, '') AS place, count(*) AS sessions
    FROM web_sessions GROUP BY place"""

ENGAGEMENT_BY_CHANNEL = """
    SELECT channel_grouping, avg(ifnull(totals.bounces, 0)) AS bounces,
           avg(ifnull(totals.time_on_site, 0)) AS time_on_site, avg(ifnull(totals.pageviews, 0)) AS pageviews
    FROM web_sessions GROUP BY channel_grouping"""

PURCHASES_BY_VISIT_LENGTH = """
    SELECT CASE WHEN totals.time_on_site > 600 THEN 'long' WHEN totals.time_on_site > 60 THEN 'medium'
                WHEN totals.time_on_site > 0 THEN 'short' ELSE 'instant' END AS length,
           count(*) AS sessions, count(totals.transactions) AS purchases
    FROM web_sessions GROUP BY ALL"""

SESSION_IDS = f"SELECT {_SESSION_KEY}, full_visitor_id || '-' || visit_id AS unique_session_id FROM web_sessions"

VISIT_ID_LENGTHS = """
    SELECT length(visit_id::VARCHAR)::INT AS digits, count(*) AS sessions FROM web_sessions GROUP BY ALL"""

ACTION_CODES = f"""
    SELECT hit.ecommerce_action.action_type AS action_type,
           try_cast(regexp_extract(action_type, '^[0-9]{{1,18}}$') AS BIGINT) AS action, count(*) AS hits
    FROM {_HITS} GROUP BY action_type"""
