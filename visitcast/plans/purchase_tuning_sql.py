"""DuckDB SQL equivalents of the ``purchase_tuning`` jobs, except the converged fit, which has no exact expected result."""

import itertools

from visitcast.plans import shared_sql as sql
from visitcast.plans.purchase_sql import SCORING_ROWS, TRAINING_ROWS

_VALIDATION_ROWS = sql.build_purchase_features_sql(
    "session_shards", "table_suffix BETWEEN '20170201' AND '20170630'"
)
_LONG_TRAINING_ROWS = sql.build_purchase_features_sql(
    "session_shards", "table_suffix BETWEEN '20160801' AND '20170630'"
)
_WEIGHT_NORM = "sum(abs(weight)) FILTER (kind != 'intercept') AS weight_norm"


def _log_loss_sql(features_sql: str) -> str:
    return f"(SELECT log_loss FROM {sql.build_metrics_sql(sql.build_scoring_sql(features_sql, 'model'))})"


PURCHASE_TRAINING_CURVE = " UNION ALL ".join(
    f"""(WITH model AS MATERIALIZED {sql.build_gradient_descent_sql(TRAINING_ROWS, num_steps)}
         SELECT {num_steps} AS step, {_log_loss_sql(TRAINING_ROWS)} AS train_log_loss, {_log_loss_sql(SCORING_ROWS)} AS eval_log_loss,
                sum(weight) FILTER (kind = 'intercept') AS intercept, {_WEIGHT_NORM}
         FROM model)"""
    for num_steps in range(6)
)

_CANDIDATES = " UNION ALL ".join(
    f"""(WITH model AS MATERIALIZED {sql.build_gradient_descent_sql(TRAINING_ROWS, 5, learn_rate, l1_reg, l2_reg)}
         SELECT {learn_rate}::DOUBLE AS learn_rate, {l1_reg}::DOUBLE AS l1_reg, {l2_reg}::DOUBLE AS l2_reg,
                {_WEIGHT_NORM}, {_log_loss_sql(_VALIDATION_ROWS)} AS log_loss
         FROM model)"""
    for learn_rate, l1_reg, l2_reg in itertools.product(
        (0.1, 1), (0.1, 100), (0.1, 100)
    )
)

PURCHASE_OPTION_SEARCH = f"""
    SELECT *, row_number() OVER (ORDER BY round(log_loss, 12), learn_rate, l1_reg, l2_reg) = 1 AS is_best
    FROM ({_CANDIDATES})"""

PURCHASE_MODELS_BY_CHANNEL = f"""
    SELECT member AS channel_grouping, feature, feature_level, weight, train_rows
    FROM {sql.build_gradient_descent_sql(_LONG_TRAINING_ROWS, by="channel_grouping")}"""
