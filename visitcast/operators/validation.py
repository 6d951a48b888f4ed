"""Data quality checks for sessions that would cause the model jobs to drop or mislabel rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    when,
)

from visitcast.functions import sessions as S
from visitcast.functions.sessions import VISITOR_COL

FAILED_RULES = "failed_rules"


def build_session_rules() -> dict[str, Column]:
    """Return a mapping from each validation rule's name to its failure condition."""
    return {
        "missing_visitor": isnull(VISITOR_COL),
        "missing_visit": isnull("visit_id"),
        "bad_date": isnull(S.session_day()),
        "no_hits": ~S.has_hits(),
        "bad_action": exists(S.ACTION_TYPES, lambda action: ~S.is_action_code(action)),
        "odd_transactions": expr("totals.transactions <= 0"),
        "odd_new_visits": expr("totals.new_visits != 1"),
    }


def with_failed_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``failed_rules``, the names of the rules each row fails. A null condition counts as a pass."""
    failures = (when(condition, name) for name, condition in rules.items())
    return df.withColumn(FAILED_RULES, array_compact(array(*failures)))


def count_failures(
    valid_df: DataFrame, invalid_df: DataFrame, rule_names: list[str]
) -> DataFrame:
    """Return failed and total row counts per rule, plus an 'any' row counting rows that fail at least one."""
    counts = {
        rule: count_if(array_contains(FAILED_RULES, rule)) for rule in rule_names
    } | {"any": F.count(FAILED_RULES)}
    return (
        invalid_df.select(FAILED_RULES)
        .unionByName(valid_df.select(), allowMissingColumns=True)
        .agg(
            F.count("*").alias("total_rows"),
            *(count.alias(rule) for rule, count in counts.items())
        )
        .unpivot("total_rows", list(counts), "rule", "failed_rows")
        .select("rule", "failed_rows", "total_rows")
    )


def find_duplicate_session_ids(sessions: DataFrame) -> DataFrame:
    """Find duplicate session IDs (concatenated without a separator) and classify each by ``cause``.

    A 'collision' means different visits produce the same ID, a 'split' is one visit spanning multiple dates,
    and any other duplicate is a 'repeat'.
    """
    # (visitor, visit) pairs with the same session ID differ only in where the visit ID starts, so its length
    # identifies the pair. There are at most 20 possible lengths, which fit in a single integer bitmask.
    per_date_df = (
        sessions.filter(S.has_visitor() & isnotnull("visit_id"))
        .groupBy(S.session_id(""), "session_date")
        .agg(
            F.count("*").alias("rows"),
            expr("bit_or(shiftleft(1, length(string(visit_id)))) AS visit_lengths"),
        )
    )
    return (
        per_date_df.groupBy("unique_session_id")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("bigint(bit_count(bit_or(visit_lengths))) AS pair_count"),
            F.count("session_date").alias("date_count"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "*",
            "CASE WHEN pair_count > 1 THEN 'collision' WHEN date_count > 1 THEN 'split' ELSE 'repeat' END AS cause",
        )
    )
