"""DuckDB reference queries for ``experiments``. Fits run to convergence have no fixed result and are omitted."""

from visitcast.plans import shared_sql as sql
from visitcast.plans.monitoring_sql import CANDIDATE_SCORES, LIVE_SCORES
from visitcast.plans.purchase_sql import SCORING_ROWS, PURCHASE_TRAIN, TRAINING_ROWS

_WEIGHT_COLUMNS = "feature, feature_level, weight, train_rows"
_LIVE_MODEL_TERMS = sql.build_model_terms_sql("purchase_live")

UNPENALISED_PURCHASE_WEIGHTS = f"SELECT {_WEIGHT_COLUMNS} FROM {sql.build_gradient_descent_sql(TRAINING_ROWS, 3, 1, 0, 0)}"

SPARSITY_BY_PENALTY = " UNION ALL ".join(
    f"""SELECT {l1_reg} AS l1_reg, feature, count(*) AS terms, sum(abs(weight)) AS weight_norm
        FROM {sql.build_gradient_descent_sql(TRAINING_ROWS, l1_reg=l1_reg)} GROUP BY feature"""
    for l1_reg in (0, 1, 10, 100)
)

_FIRST_VISITS = f"(SELECT *, will_buy_on_return_visit AS label FROM {sql.FIRST_VISITS} WHERE {sql.TRAINING_DATES})"

QUICK_RETURN_WEIGHTS = f"""
    SELECT {_WEIGHT_COLUMNS}
    FROM {sql.build_gradient_descent_sql(_FIRST_VISITS, 5, 1, 0, 0, numbers=("bounces", "time_on_site"), categories=())}"""

ENCODED_SESSIONS = f"""
    SELECT table_suffix, full_visitor_id, visit_id, e.feature, e.feature_level, e.kind, {sql.ENCODED_VALUE} AS value
    FROM {sql.build_unpivot_features_sql(SCORING_ROWS, sql.PURCHASE_NUMERIC_FEATURES, sql.PURCHASE_CATEGORICAL_FEATURES)} e
    JOIN {sql.build_gradient_descent_sql(TRAINING_ROWS, steps=0)} t ON {sql.TERM_JOIN_CONDITION}"""

REPLACE_IMPORTED_MODEL = PURCHASE_TRAIN

METRICS_BY_CHANNEL = f"""
    SELECT segment AS channel_grouping, {sql.METRIC_COLUMNS} FROM {sql.build_metrics_sql(LIVE_SCORES, by="channel_grouping")}"""

ROC_AUC_BY_SHARD = f"""
    SELECT segment AS table_suffix, positives, negatives, roc_auc
    FROM {sql.build_metrics_sql(sql.build_scoring_sql(sql.build_purchase_features_sql("session_shards"), _LIVE_MODEL_TERMS), "table_suffix", sql.ROUNDED_MARGIN)}"""

LIKELY_PURCHASES = f"""
    SELECT full_visitor_id, visit_id, label, os, is_mobile, country, pageviews,
           (p > 0.2)::BIGINT AS predicted_label, p AS predicted_label_prob
    FROM {sql.build_scoring_sql(SCORING_ROWS, _LIVE_MODEL_TERMS)}"""

CANDIDATE_GRADES_BY_DEVICE = f"""
    SELECT segment AS device_category, roc_auc, {sql.MODEL_QUALITY}
    FROM {sql.build_metrics_sql(CANDIDATE_SCORES, "device.device_category", sql.ROUNDED_MARGIN)}"""
