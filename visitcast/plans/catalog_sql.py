"""DuckDB reference queries for ``catalog``."""

# Leaf columns and data types of the described tables, in schema order.
WORD_LEAF_TYPES = {
    "word": "string",
    "word_count": "bigint",
    "corpus": "string",
    "corpus_date": "bigint",
}
SESSION_LEAF_TYPES = {
    "full_visitor_id": "string",
    "visit_id": "bigint",
    "visit_number": "bigint",
    "visit_start_time": "bigint",
    "session_date": "string",
    "channel_grouping": "string",
    "totals.new_visits": "bigint",
    "totals.bounces": "bigint",
    "totals.time_on_site": "bigint",
    "totals.pageviews": "bigint",
    "totals.transactions": "bigint",
    "totals.transaction_revenue": "bigint",
    "device.operating_system": "string",
    "device.is_mobile": "boolean",
    "device.device_category": "string",
    "device.browser": "string",
    "geo_network.country": "string",
    "geo_network.city": "string",
    "traffic_source.source": "string",
    "traffic_source.medium": "string",
    "traffic_source.campaign": "string",
    "hits.hit_number": "bigint",
    "hits.time_ms": "bigint",
    "hits.hit_type": "string",
    "hits.page.page_path": "string",
    "hits.ecommerce_action.action_type": "string",
}

DESCRIBE_TABLE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{path}' AS column_path, {position} AS position, '{data_type}' AS data_type,
               {path.startswith("hits.")} AS repeated, count(*) AS row_count FROM {table}"""
    for table, leaf_types in {
        "word_counts": WORD_LEAF_TYPES,
        "web_sessions": SESSION_LEAF_TYPES,
    }.items()
    for position, (path, data_type) in enumerate(leaf_types.items(), start=1)
)

PUBLISH_WORD_COUNTS = "SELECT word, word_count, corpus, corpus_date FROM word_counts"

CREATE_NAMES_DATASET = """
    SELECT true AS dataset_exists, 'Name counts' AS description, 1::BIGINT AS table_count, count(*) AS row_count
    FROM name_counts"""

DROP_FILLED_DATASET = """
    SELECT 'before' AS moment, true AS dataset_exists, 'Working copies' AS description, 2::BIGINT AS table_count,
           (SELECT count(*) FROM name_counts) + (SELECT count(*) FROM word_counts) AS row_count
    UNION ALL SELECT 'after', false, NULL, 0, 0"""

DATASET_LIFECYCLE = """
    SELECT step::INT AS step, step != 4 AS succeeded, step < 5 AS dataset_exists,
           if(step < 5, 'Name counts', NULL) AS description, (step BETWEEN 2 AND 4)::BIGINT AS table_count,
           table_count * (SELECT count(*) FROM name_counts) AS row_count
    FROM range(1, 6) steps(step)"""
