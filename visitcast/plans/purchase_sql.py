"""DuckDB SQL equivalents of the ``purchase`` jobs."""

from visitcast.plans import shared_sql as sql

TRAINING_ROWS = sql.build_purchase_features_sql("session_shards", sql.TRAINING_SHARDS)
SCORING_ROWS = sql.build_purchase_features_sql("session_shards", sql.SCORED_SHARDS)

_SCORED_ROWS = sql.build_scoring_sql(
    SCORING_ROWS, sql.build_gradient_descent_sql(TRAINING_ROWS)
)


def _ranking_sql(group_col: str, scored_relation: str) -> str:
    return f"""
        SELECT {group_col}, count(*) FILTER (p > 0.5) AS total_predicted_purchases FROM {scored_relation}
        GROUP BY {group_col} ORDER BY total_predicted_purchases DESC, {group_col} NULLS FIRST LIMIT 10"""


def _report_section_sql(section: str, group_col: str) -> str:
    return f"""
        SELECT '{section}', {group_col},
               (row_number() OVER (ORDER BY total_predicted_purchases DESC, {group_col} NULLS FIRST))::INT,
               total_predicted_purchases
        FROM ({_ranking_sql(group_col, "later")})"""


PURCHASE_TRAIN = (
    f"SELECT {sql.TERM_COLUMNS} FROM {sql.build_gradient_descent_sql(TRAINING_ROWS)}"
)

PURCHASE_EVALUATE = (
    f"SELECT {sql.METRIC_COLUMNS} FROM {sql.build_metrics_sql(_SCORED_ROWS)}"
)

PURCHASES_BY_COUNTRY = _ranking_sql("country", _SCORED_ROWS)

PURCHASES_BY_VISITOR = _ranking_sql("full_visitor_id", _SCORED_ROWS)

PURCHASE_MODEL_JOB = f"""
    WITH later AS MATERIALIZED {_SCORED_ROWS}
    SELECT 'metric' AS section, unnest({sql.METRIC_COLUMNS.split(", ")}) AS item, NULL::INT AS place,
           unnest([{sql.METRIC_COLUMNS}]) AS value
    FROM {sql.build_metrics_sql("later")}
    UNION ALL {_report_section_sql("country", "country")}
    UNION ALL {_report_section_sql("visitor", "full_visitor_id")}"""
