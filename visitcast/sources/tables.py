"""Input table schemas and readers.

Each table is stored in the data folder as ``<name>.parquet``, either a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

from visitcast.sources.filesystem import Folder

_SESSION_SCHEMA = """
    full_visitor_id STRING, visit_id BIGINT, visit_number BIGINT, visit_start_time BIGINT,
    session_date STRING, channel_grouping STRING,
    totals STRUCT<new_visits: BIGINT, bounces: BIGINT, time_on_site: BIGINT, pageviews: BIGINT,
                  transactions: BIGINT, transaction_revenue: BIGINT>,
    device STRUCT<operating_system: STRING, is_mobile: BOOLEAN, device_category: STRING, browser: STRING>,
    geo_network STRUCT<country: STRING, city: STRING>,
    traffic_source STRUCT<source: STRING, medium: STRING, campaign: STRING>,
    hits ARRAY<STRUCT<hit_number: BIGINT, time_ms: BIGINT, hit_type: STRING, page: STRUCT<page_path: STRING>,
                      ecommerce_action: STRUCT<action_type: STRING>>>
"""

SCHEMAS = {
    "web_sessions": _SESSION_SCHEMA,
    "session_shards": f"table_suffix STRING, {_SESSION_SCHEMA}",
    "word_counts": "word STRING, word_count BIGINT, corpus STRING, corpus_date BIGINT",
    "word_searches": "search_id BIGINT, match_kind STRING, term STRING",
    "name_archives": "archive_id BIGINT, archive_path STRING, fetched_at TIMESTAMP, content BINARY",
    "name_lines": "file_path STRING, line_no BIGINT, line_text STRING",
    "name_counts": "name STRING, gender STRING, name_count BIGINT, birth_year BIGINT, district_id BIGINT",
    "stored_models": """term_id BIGINT, model_name STRING, kind STRING, feature STRING, feature_level STRING,
                        weight DOUBLE, feature_mean DOUBLE, feature_stddev DOUBLE""",
}

# Process a backlog in micro-batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 10_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its declared schema.

    This skips schema inference and keeps date partition values as strings.
    """
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's files in arrival order using its declared schema."""
    path = get_table_path(data_dir, table)
    if Folder(spark, path).is_file():
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        path = get_table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)
