"""DuckDB SQL equivalents of the ``quality`` jobs."""

from visitcast.plans.catalog_sql import SESSION_LEAF_TYPES
from visitcast.plans.shared_sql import IS_REAL_DATE

SESSION_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{path}' AS column_path, count(*) AS value_count, count(*) - count({path}) AS null_count,
               count(DISTINCT {path}) AS distinct_count,
               min({path})::VARCHAR AS min_value, max({path})::VARCHAR AS max_value
        FROM {"(SELECT unnest(hits) AS hits FROM web_sessions)" if path.startswith("hits.") else "web_sessions"}"""
    for path in SESSION_LEAF_TYPES
)

_RULES = {
    "missing_visitor": "full_visitor_id IS NULL",
    "missing_visit": "visit_id IS NULL",
    "bad_date": f"NOT coalesce({IS_REAL_DATE}, false)",
    "no_hits": "coalesce(len(hits), 0) = 0",
    "bad_action": """len([1 FOR hit IN hits
        IF NOT regexp_full_match(hit.ecommerce_action.action_type, '[0-9]{1,18}')]) > 0""",
    "odd_transactions": "totals.transactions <= 0",
    "odd_new_visits": "totals.new_visits != 1",
}

SESSION_VALIDATION = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER ({condition}) AS failed_rows, count(*) AS total_rows FROM web_sessions"
    for rule, condition in (
        _RULES | {"any": " OR ".join(f"({condition})" for condition in _RULES.values())}
    ).items()
)

SESSION_KEY_AUDIT = """
    SELECT full_visitor_id || visit_id AS unique_session_id, count(*) AS row_count,
           count(DISTINCT (full_visitor_id, visit_id)) AS pair_count, count(DISTINCT session_date) AS date_count,
           CASE WHEN pair_count > 1 THEN 'collision' WHEN date_count > 1 THEN 'split' ELSE 'repeat' END AS cause
    FROM web_sessions WHERE unique_session_id IS NOT NULL GROUP BY unique_session_id HAVING count(*) > 1"""
