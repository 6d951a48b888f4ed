"""DuckDB SQL equivalents of the ``releases`` jobs. Promotion and recalibration are iterative and are not covered."""

from visitcast.plans import shared_sql as sql
from visitcast.plans.purchase_sql import SCORING_ROWS, TRAINING_ROWS

_FIRST_SERVING_PERIOD_ROWS = sql.build_purchase_features_sql(
    "session_shards", "table_suffix BETWEEN '20170201' AND '20170630'"
)


def _daily_metrics_sql(
    version: int, trained_through: str, rows_sql: str, terms_sql: str
) -> str:
    return f"""
        SELECT segment AS table_suffix, {version} AS model_version, '{trained_through}' AS trained_through,
               positives + negatives AS sessions, positives AS purchases, predicted AS predicted_purchases,
               expected AS expected_purchases, roc_auc
        FROM {sql.build_metrics_sql(sql.build_scoring_sql(rows_sql, terms_sql), by="table_suffix")}"""


PURCHASE_SERVING_JOB = f"""
    {_daily_metrics_sql(1, "20170131", _FIRST_SERVING_PERIOD_ROWS, sql.build_gradient_descent_sql(TRAINING_ROWS))}
    UNION ALL {_daily_metrics_sql(2, "20170630", SCORING_ROWS, sql.build_gradient_descent_sql(_FIRST_SERVING_PERIOD_ROWS, 20, 1.0, 1.0, 10.0))}"""
