"""DuckDB SQL fragments shared by the ``<area>_sql`` modules.

They implement the definitions row by row, without the pre-aggregation that the Spark jobs use to scale.
"""

from collections.abc import Sequence

from visitcast.functions.scores import GRADES, LOWEST_GRADE

IS_RETURN_PURCHASE = "totals.transactions > 0 AND totals.new_visits IS NULL"
IS_FINAL_SHARD = "NOT starts_with(table_suffix, 'intraday_')"
IS_REAL_DATE = """regexp_full_match(session_date, '[0-9]{8}') AND session_date >= '0001'
    AND try_strptime(session_date, '%Y%m%d') IS NOT NULL"""

TRAINING_SHARDS = "table_suffix BETWEEN '20170101' AND '20170131'"
SCORED_SHARDS = "table_suffix BETWEEN '20170701' AND '20170801'"
TRAINING_DATES = "session_date BETWEEN '20160801' AND '20170430'"
EVALUATION_DATES = "session_date BETWEEN '20170501' AND '20170630'"
SCORED_DATES = "session_date BETWEEN '20170701' AND '20170801'"

ACTION_CODES = """[try_cast(hit.ecommerce_action.action_type AS BIGINT) FOR hit IN hits
    IF regexp_full_match(hit.ecommerce_action.action_type, '[0-9]{1,18}')]"""
FUNNEL_PROGRESS = f"list_max({ACTION_CODES})"

_GRADE_WHEN_CLAUSES = " ".join(
    f"WHEN roc_auc > {threshold} THEN '{grade}'" for grade, threshold in GRADES
)
MODEL_QUALITY = f"CASE {_GRADE_WHEN_CLAUSES} ELSE '{LOWEST_GRADE}' END AS model_quality"

# Clamp the margin: outside this range the probability is exactly 0 or 1.
ROUNDED_MARGIN = "round(least(greatest(margin, -800), 800), 10)"

PURCHASE_NUMERIC_FEATURES = ("pageviews",)
PURCHASE_CATEGORICAL_FEATURES = ("os", "is_mobile", "country")
FUNNEL_NUMERIC_FEATURES = (
    "latest_ecommerce_progress",
    "bounces",
    "time_on_site",
    "pageviews",
)
FUNNEL_CATEGORICAL_FEATURES = (
    "source",
    "medium",
    "channel_grouping",
    "device_category",
    "country",
)

RETURN_BUYERS = f"SELECT full_visitor_id FROM web_sessions WHERE {IS_RETURN_PURCHASE} AND full_visitor_id IS NOT NULL"

FIRST_VISITS = f"""(
    SELECT full_visitor_id, visit_id, session_date, coalesce(len(hits), 0) > 0 AS has_hits,
           (full_visitor_id IN ({RETURN_BUYERS}))::BIGINT AS will_buy_on_return_visit,
           {FUNNEL_PROGRESS} AS latest_ecommerce_progress, coalesce(totals.bounces, 0) AS bounces,
           coalesce(totals.time_on_site, 0) AS time_on_site, coalesce(totals.pageviews, 0) AS pageviews,
           traffic_source.source, traffic_source.medium, channel_grouping, device.device_category,
           coalesce(geo_network.country, '') AS country
    FROM web_sessions WHERE totals.new_visits = 1 AND full_visitor_id IS NOT NULL)"""


def build_funnel_features_sql(separator: str, condition: str = "true") -> str:
    """Return SQL that builds the funnel model's feature rows from first visits matching ``condition``."""
    return f"""(
        SELECT full_visitor_id || '{separator}' || visit_id AS unique_session_id, will_buy_on_return_visit,
               max(latest_ecommerce_progress) AS latest_ecommerce_progress,
               {", ".join(FUNNEL_NUMERIC_FEATURES[1:] + FUNNEL_CATEGORICAL_FEATURES)}
        FROM {FIRST_VISITS} WHERE has_hits AND {condition} GROUP BY ALL)"""


def build_purchase_features_sql(table: str, condition: str = "true") -> str:
    """Return SQL that adds the purchase label and features to the sessions in ``table`` matching ``condition``."""
    return f"""(
        SELECT * EXCLUDE (hits), (totals.transactions IS NOT NULL)::BIGINT AS label,
               coalesce(device.operating_system, '') AS os, device.is_mobile,
               coalesce(geo_network.country, '') AS country, coalesce(totals.pageviews, 0) AS pageviews
        FROM {table} WHERE {condition})"""


def build_model_terms_sql(model_name: str) -> str:
    """Return SQL that selects a model's terms from ``stored_models``."""
    return f"(SELECT * FROM stored_models WHERE model_name = '{model_name}')"


def build_unpivot_features_sql(
    rows_sql: str, numbers: Sequence[str], categories: Sequence[str]
) -> str:
    """Return SQL that unpivots each row into one term per feature plus the intercept, with numeric values in ``x``."""
    term_exprs = [
        "'(intercept)' AS feature, NULL::VARCHAR AS feature_level, 'intercept' AS kind, NULL::DOUBLE AS x"
    ]
    term_exprs += [f"'{feature}', NULL, 'numeric', {feature}" for feature in numbers]
    term_exprs += [
        f"'{feature}', {feature}::VARCHAR, 'category', NULL" for feature in categories
    ]
    return (
        "("
        + " UNION ALL ".join(f"SELECT *, {expr} FROM {rows_sql}" for expr in term_exprs)
        + ")"
    )


TERM_JOIN_CONDITION = (
    "e.feature = t.feature AND e.feature_level IS NOT DISTINCT FROM t.feature_level"
)
ENCODED_VALUE = "if(e.kind = 'numeric', coalesce((e.x - t.feature_mean) / nullif(t.feature_stddev, 0), 0), 1)"


def build_scoring_sql(
    rows_sql: str,
    terms_sql: str,
    numbers: Sequence[str] = PURCHASE_NUMERIC_FEATURES,
    categories: Sequence[str] = PURCHASE_CATEGORICAL_FEATURES,
) -> str:
    """Return SQL that scores rows with a model's terms, adding the ``margin`` and probability ``p``."""
    return f"""(
        WITH to_score AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {rows_sql}),
        margins AS (
            SELECT row_id, coalesce(sum(t.weight * {ENCODED_VALUE}), 0) AS margin
            FROM {build_unpivot_features_sql("to_score", numbers, categories)} e LEFT JOIN {terms_sql} t ON {TERM_JOIN_CONDITION} GROUP BY row_id)
        SELECT * EXCLUDE (row_id), 1 / (1 + exp(least(-margin, 709))) AS p FROM to_score JOIN margins USING (row_id))"""


def build_gradient_descent_sql(
    rows_sql: str,
    steps: int = 5,
    learn_rate: float = 0.1,
    l1_reg: float = 0.1,
    l2_reg: float = 0.1,
    by: str = "0",
    numbers: Sequence[str] = PURCHASE_NUMERIC_FEATURES,
    categories: Sequence[str] = PURCHASE_CATEGORICAL_FEATURES,
) -> str:
    """Return SQL that fits model terms by gradient descent with a constant learning rate.

    Input rows need a ``label`` column. One model is fitted per value of ``by``, which is output as ``member``.
    """
    join_condition = f"e.member IS NOT DISTINCT FROM t.member AND {TERM_JOIN_CONDITION}"
    step_ctes = "".join(f""",
        residuals_{step} AS MATERIALIZED (
            SELECT row_id, 1 / (1 + exp(-sum(weight * value))) - any_value(label) AS residual
            FROM design JOIN weights_{step} USING (term_id) GROUP BY row_id),
        moves_{step} AS (
            SELECT term_id, {learn_rate}::DOUBLE / train_rows AS rate, (kind != 'intercept')::INT AS penalised,
                   weight - rate * (gradient + penalised * {l2_reg} * weight) AS moved
            FROM (SELECT term_id, sum(residual * value) AS gradient
                  FROM design JOIN residuals_{step} USING (row_id) GROUP BY term_id)
            JOIN weights_{step} USING (term_id) JOIN vocabulary USING (term_id)),
        weights_{step + 1} AS MATERIALIZED (
            SELECT term_id, sign(moved) * greatest(abs(moved) - rate * penalised * {l1_reg}, 0) AS weight
            FROM moves_{step})""" for step in range(steps))
    return f"""(
        WITH training AS MATERIALIZED (
            SELECT *, {by} AS member, row_number() OVER () AS row_id, count(*) OVER (PARTITION BY {by}) AS train_rows
            FROM {rows_sql}),
        observed AS MATERIALIZED {build_unpivot_features_sql("training", numbers, categories)},
        vocabulary AS MATERIALIZED (
            SELECT *, row_number() OVER () AS term_id FROM (
                SELECT member, train_rows, feature, feature_level, kind,
                       avg(x) AS feature_mean, stddev_pop(x) AS feature_stddev
                FROM observed GROUP BY ALL)),
        design AS MATERIALIZED (
            SELECT row_id, label, term_id, {ENCODED_VALUE} AS value FROM observed e JOIN vocabulary t ON {join_condition}),
        weights_0 AS (SELECT term_id, 0::DOUBLE AS weight FROM vocabulary){step_ctes}
        SELECT vocabulary.*, weight FROM vocabulary JOIN weights_{steps} USING (term_id))"""


def build_metrics_sql(rows_sql: str, by: str = "0", score: str = "round(p, 10)") -> str:
    """Return SQL that computes six classification metrics and label counts from the ``label`` and ``p`` columns.

    There is one result row per value of ``by``, which is output as ``segment``.
    ROC AUC is computed from the rank sum of the positives (Mann-Whitney U statistic).
    """
    return f"""(
        SELECT segment, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
               count(*) FILTER (p > 0.5) AS predicted, sum(p) AS expected,
               count(*) FILTER (p > 0.5 AND label = 1) AS tp,
               tp / nullif(predicted, 0) AS precision, tp / nullif(positives, 0) AS recall,
               avg(((p > 0.5) = (label = 1))::INT) AS accuracy, 2 * tp / nullif(predicted + positives, 0) AS f1_score,
               -avg(ln(if(label = 1, safe_p, 1 - safe_p))) AS log_loss,
               (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT {by} AS segment, label, p, least(greatest(p, 1e-15), 1 - 1e-15) AS safe_p,
                     (rank() OVER ranking + count(*) OVER ranking) / 2 AS midrank
              FROM {rows_sql} WINDOW ranking AS (PARTITION BY {by} ORDER BY {score}))
        GROUP BY segment)"""


METRIC_COLUMNS = "precision, recall, accuracy, f1_score, log_loss, roc_auc"
TERM_COLUMNS = "feature, feature_level, kind, weight, feature_mean, feature_stddev"
