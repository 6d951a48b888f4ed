"""DuckDB SQL equivalents of the ``monitoring`` queries. ``EXACT_ROC_AUC`` is the reference for the histogram estimate."""

from visitcast.plans import shared_sql as sql

_SESSIONS = sql.build_purchase_features_sql("web_sessions")
LIVE_SCORES = sql.build_scoring_sql(
    _SESSIONS, sql.build_model_terms_sql("purchase_live")
)
CANDIDATE_SCORES = sql.build_scoring_sql(
    _SESSIONS, sql.build_model_terms_sql("purchase_candidate")
)


def _return_scores_sql(condition: str = "true") -> str:
    features_sql = f"(SELECT *, will_buy_on_return_visit AS label FROM {sql.build_funnel_features_sql('-', condition)})"
    return sql.build_scoring_sql(
        features_sql,
        sql.build_model_terms_sql("return_live"),
        sql.FUNNEL_NUMERIC_FEATURES,
        sql.FUNNEL_CATEGORICAL_FEATURES,
    )


STORED_MODEL_PREDICT = f"""
    SELECT full_visitor_id, visit_id, session_date, (p > 0.5)::BIGINT AS predicted_label, p AS predicted_label_prob
    FROM {LIVE_SCORES}"""

STORED_MODEL_EVALUATE = f"""
    SELECT 'purchase_live' AS model_name, {sql.METRIC_COLUMNS}, {sql.MODEL_QUALITY} FROM {sql.build_metrics_sql(LIVE_SCORES)}
    UNION ALL
    SELECT 'purchase_candidate', {sql.METRIC_COLUMNS}, {sql.MODEL_QUALITY} FROM {sql.build_metrics_sql(CANDIDATE_SCORES)}"""

_PREDICTIONS_BEFORE_REPLACE = f"(SELECT * EXCLUDE (margin, p), (p > 0.5)::BIGINT AS predicted_before FROM {LIVE_SCORES})"

MODEL_REPLACE = f"""
    SELECT predicted_before, (p > 0.5)::BIGINT AS predicted_after, count(*) AS sessions, sum(label)::BIGINT AS purchases
    FROM {sql.build_scoring_sql(_PREDICTIONS_BEFORE_REPLACE, sql.build_model_terms_sql("purchase_candidate"))} GROUP BY ALL"""

PURCHASE_THRESHOLD_CURVE = f"""
    SELECT percent::INT AS threshold_percent,
           count(*) FILTER (p > percent / 100 AND label = 1) AS tp,
           count(*) FILTER (p > percent / 100 AND label = 0) AS fp,
           count(*) FILTER (p <= percent / 100 AND label = 1) AS fn,
           count(*) FILTER (p <= percent / 100 AND label = 0) AS tn,
           tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
           fp / nullif(fp + tn, 0) AS false_positive_rate
    FROM (SELECT label, p, unnest(range(1, 100)) AS percent FROM {LIVE_SCORES}) GROUP BY percent"""

PURCHASE_QUALITY_BY_COUNTRY = f"""
    SELECT segment AS country, positives + negatives AS sessions, positives AS purchases,
           predicted AS predicted_purchases, expected AS expected_purchases, roc_auc, {sql.MODEL_QUALITY}
    FROM {sql.build_metrics_sql(LIVE_SCORES, by="country")}"""

PURCHASE_CALIBRATION = f"""
    SELECT left(table_suffix, 6) AS shard_month, least(floor(10 * p), 9)::INT AS bin, count(*) AS sessions,
           sum(label)::BIGINT AS purchases, avg(p) AS mean_probability, avg(label) AS purchase_rate
    FROM {sql.build_scoring_sql(sql.build_purchase_features_sql("session_shards", sql.IS_FINAL_SHARD), sql.build_model_terms_sql("purchase_live"))}
    GROUP BY ALL"""

RETURN_LIFT_DECILES = f"""
    SELECT decile, count(*) AS first_visits, sum(label)::BIGINT AS buyers,
           avg(label) / nullif(sum(sum(label)) OVER () / sum(count(*)) OVER (), 0) AS lift,
           sum(sum(label)) OVER (ORDER BY decile) / nullif(sum(sum(label)) OVER (), 0) AS cumulative_recall
    FROM (SELECT label, (1 + 10 * (rank() OVER (ORDER BY round(p, 10) DESC) - 1) // count(*) OVER ())::INT AS decile
          FROM {_return_scores_sql()})
    GROUP BY decile"""

RETURN_AUDIENCE_BY_CHANNEL = f"""
    SELECT *, (rank() OVER (PARTITION BY channel_grouping ORDER BY best_probability DESC))::INT AS place
    FROM (SELECT channel_grouping, split_part(unique_session_id, '-', 1) AS full_visitor_id,
                 max(round(p, 10)) AS best_probability
          FROM {_return_scores_sql(f"{sql.SCORED_DATES} AND visit_id IS NOT NULL")} GROUP BY ALL)
    QUALIFY place <= 100"""

RETURN_PREDICTION_REASONS = f"""
    WITH visits AS MATERIALIZED (SELECT *, row_number() OVER () AS visit FROM {_return_scores_sql(sql.SCORED_DATES)}),
    added AS (
        SELECT visit, unique_session_id, p, e.feature, coalesce(sum(t.weight * {sql.ENCODED_VALUE}), 0) AS part
        FROM {sql.build_unpivot_features_sql("visits", sql.FUNNEL_NUMERIC_FEATURES, sql.FUNNEL_CATEGORICAL_FEATURES)} e
        LEFT JOIN {sql.build_model_terms_sql("return_live")} t ON {sql.TERM_JOIN_CONDITION} WHERE e.kind != 'intercept' GROUP BY ALL)
    SELECT unique_session_id, p AS probability,
           (row_number() OVER (PARTITION BY visit ORDER BY abs(attribution) DESC, feature))::INT AS place,
           feature, attribution, avg(abs(attribution)) OVER (PARTITION BY feature) AS importance
    FROM (SELECT *, round(part - avg(part) OVER (PARTITION BY feature), 10) AS attribution FROM added)
    QUALIFY place <= 3"""

EXACT_ROC_AUC = f"""
    WITH visits AS MATERIALIZED {_return_scores_sql()}
    SELECT false AS overall, segment AS device_category, positives, negatives, roc_auc
    FROM {sql.build_metrics_sql("visits", by="device_category", score=sql.ROUNDED_MARGIN)}
    UNION ALL
    SELECT true, NULL, positives, negatives, roc_auc FROM {sql.build_metrics_sql("visits", score=sql.ROUNDED_MARGIN)}"""
