"""Column expressions for interpreting session fields.

Nulls are meaningful: null ``transactions`` indicates a visit without a purchase, and null
``new_visits`` indicates a return visit. Do not fill these nulls before applying the expressions.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    concat,
    expr,
    isnotnull,
    left,
    lit,
    ltrim,
    octet_length,
    right,
    startswith,
    transform,
    when,
)

VISITOR_COL = "full_visitor_id"
SESSION_KEY = (VISITOR_COL, "visit_id", "session_date")
START_TIME_COL = "visit_start_time"
TABLE_SUFFIX_COL = "table_suffix"
INTRADAY_PREFIX = "intraday_"

# A field path allows nested column pruning in Parquet; a lambda over ``hits`` would read every leaf column.
ACTION_TYPES = "hits.ecommerce_action.action_type"


def has_visitor() -> Column:
    """Return true if the session has a non-null visitor ID."""
    return isnotnull(VISITOR_COL)


def is_first_visit() -> Column:
    """Return true if the session is the visitor's first visit."""
    return expr("totals.new_visits = 1")


def is_purchase() -> Column:
    """Return true if the session's transaction count is non-null, even if it is 0."""
    return isnotnull("totals.transactions")


def is_return_purchase() -> Column:
    """Return true for a return visit with at least one transaction. Stricter than ``is_purchase``."""
    return expr("totals.transactions > 0 AND totals.new_visits IS NULL")


def filled_total(name: str) -> Column:
    """Return a field of ``totals``, replacing null with 0."""
    return coalesce(f"totals.{name}", lit(0)).alias(name)


def country() -> Column:
    """Return the session's country, replacing null with an empty string."""
    return coalesce("geo_network.country", lit("")).alias("country")


def hit_count() -> Column:
    """Return the number of hits, or 0 for a null array."""
    return coalesce(array_size(ACTION_TYPES), lit(0))


def has_hits() -> Column:
    """Return true if the session has at least one hit."""
    return hit_count() > 0


def is_action_code(action_type: Column) -> Column:
    """Return true if the string is 1 to 18 ASCII digits, which always fits in a 64-bit integer."""
    # Evaluated once per hit; this check is twice as fast as a regex.
    return octet_length(action_type).between(1, 18) & (
        ltrim(action_type, lit(string.digits)) == ""
    )


def action_code(action_type: Column) -> Column:
    """Cast an action type to BIGINT, returning null for invalid codes such as '(not set)'."""
    return when(is_action_code(action_type), action_type.try_cast("bigint"))


def funnel_progress() -> Column:
    """Return the session's maximum action code regardless of hit order, or null if there is none."""
    return array_max(transform(ACTION_TYPES, action_code))


def session_day() -> Column:
    """Parse ``session_date``, returning null unless it is a valid YYYYMMDD date."""
    return expr(r"""CASE WHEN session_date RLIKE r'\A(?!0000)[0-9]{8}\z' THEN try_cast(
                concat_ws('-', left(session_date, 4), substr(session_date, 5, 2), substr(session_date, 7))
                AS DATE) END""")


def session_id(separator: Column | str) -> Column:
    """Concatenate the visitor ID and visit ID, returning null if either is null.

    IDs can collide with an empty separator, e.g. visitor 1 with visit 23 and visitor 12 with visit 3.
    """
    return concat(VISITOR_COL, lit(separator), expr("CAST(visit_id AS STRING)")).alias(
        "unique_session_id"
    )


def is_intraday() -> Column:
    """Return true for rows from a provisional shard exported before the end of the day."""
    return startswith(TABLE_SUFFIX_COL, lit(INTRADAY_PREFIX))


def shard_day() -> Column:
    """Return the date of a daily or intraday shard as YYYYMMDD."""
    return right(TABLE_SUFFIX_COL, lit(8))


def shard_month() -> Column:
    """Return the month of a daily shard as YYYYMM."""
    return left(TABLE_SUFFIX_COL, lit(6)).alias("shard_month")
