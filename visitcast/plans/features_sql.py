"""DuckDB SQL equivalents of the ``features`` queries."""

from visitcast.plans import shared_sql as sql

PURCHASE_FEATURES = f"""
    SELECT table_suffix, full_visitor_id, visit_id, label, os, is_mobile, country, pageviews
    FROM {sql.build_purchase_features_sql("session_shards")}"""

RETURN_BUYER_LABELS = f"""
    SELECT full_visitor_id, coalesce(bool_or({sql.IS_RETURN_PURCHASE}), false)::BIGINT AS will_buy_on_return_visit
    FROM web_sessions GROUP BY full_visitor_id"""

RETURN_LABELS_UPSERT = f"""
    SELECT full_visitor_id, count(*) AS sessions, coalesce(bool_or(bought), false)::BIGINT AS will_buy_on_return_visit,
           min(load_number) AS first_load, min(load_number) FILTER (bought) AS buyer_load
    FROM (SELECT full_visitor_id, {sql.IS_RETURN_PURCHASE} AS bought,
                 CASE WHEN session_date <= '20170430' THEN 1 WHEN session_date <= '20170630' THEN 2 ELSE 3
                 END AS load_number
          FROM web_sessions WHERE full_visitor_id IS NOT NULL)
    GROUP BY full_visitor_id"""

FIRST_VISIT_FEATURES = f"""
    SELECT if({sql.TRAINING_DATES}, 'train', 'evaluate') AS period, bounces, time_on_site, will_buy_on_return_visit
    FROM {sql.FIRST_VISITS} WHERE {sql.TRAINING_DATES} OR {sql.EVALUATION_DATES}"""

FUNNEL_FEATURES = f"""
    SELECT 'train' AS period, * FROM {sql.build_funnel_features_sql("", sql.TRAINING_DATES)}
    UNION ALL SELECT 'evaluate', * FROM {sql.build_funnel_features_sql("", sql.EVALUATION_DATES)}
    UNION ALL SELECT 'score', * FROM {sql.build_funnel_features_sql("-", sql.SCORED_DATES)}"""

HITS_FLATTEN = """
    SELECT full_visitor_id, visit_id, session_date, place::INT AS position, hit.time_ms, hit.page.page_path,
           if(regexp_full_match(hit.ecommerce_action.action_type, '[0-9]{1,18}'),
              try_cast(hit.ecommerce_action.action_type AS BIGINT), NULL) AS action
    FROM (SELECT full_visitor_id, visit_id, session_date, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
          FROM web_sessions)"""

FEATURE_ENCODING = f"""
    WITH raw AS (
        SELECT session_date, totals.time_on_site, totals.pageviews, device.is_mobile, traffic_source.source,
               geo_network.country
        FROM web_sessions),
    observed AS {sql.build_unpivot_features_sql("raw", ("time_on_site", "pageviews"), ("is_mobile", "source", "country"))},
    learned AS (
        SELECT feature, feature_level, avg(x) AS feature_mean, stddev_pop(x) AS feature_stddev,
               count(*) FILTER (kind = 'category' OR x IS NOT NULL) AS train_rows
        FROM observed WHERE {sql.TRAINING_DATES} AND kind != 'intercept' GROUP BY ALL)
    SELECT t.*, coalesce(sum(abs({sql.ENCODED_VALUE})) FILTER (e.kind IS NOT NULL), 0) AS applied_total
    FROM learned t LEFT JOIN (FROM observed WHERE {sql.EVALUATION_DATES}) e ON {sql.TERM_JOIN_CONDITION} GROUP BY ALL"""

FEATURE_DRIFT = f"""
    SELECT feature, count(*) FILTER (train > 0) AS train_levels, count(*) FILTER (score > 0) AS score_levels,
           count(*) FILTER (score > 0 AND train = 0) AS unseen_levels,
           sum(if(train = 0, score, 0))::BIGINT AS unseen_rows, sum(abs(train_share - score_share)) / 2 AS distance
    FROM (SELECT feature, count(*) FILTER ({sql.TRAINING_SHARDS}) AS train,
                 count(*) FILTER ({sql.SCORED_SHARDS}) AS score,
                 train / nullif(sum(train) OVER (PARTITION BY feature), 0) AS train_share,
                 score / nullif(sum(score) OVER (PARTITION BY feature), 0) AS score_share
          FROM {sql.build_unpivot_features_sql(sql.build_purchase_features_sql("session_shards"), (), sql.PURCHASE_CATEGORICAL_FEATURES + sql.PURCHASE_NUMERIC_FEATURES)}
          WHERE kind = 'category' GROUP BY feature, feature_level)
    GROUP BY feature"""

_SINGLE_FEATURE_SCORES = f"""(
    SELECT feature, coalesce(x, 0) AS p, will_buy_on_return_visit AS label
    FROM {sql.build_unpivot_features_sql(sql.FIRST_VISITS, sql.FUNNEL_NUMERIC_FEATURES, ())} WHERE kind = 'numeric')"""

FEATURE_AUC_GRADES = f"""
    SELECT segment AS feature, positives, negatives, roc_auc, {sql.MODEL_QUALITY}
    FROM {sql.build_metrics_sql(_SINGLE_FEATURE_SCORES, by="feature", score="p")}"""
