"""DuckDB definitions of the model registry, candidate and hyperparameter search queries."""

from churnkeel.queries.common_sql import nan_to_null, terms

PROMOTION_GATE = f"""
    SELECT *, model_version = coalesce(max(IF(new_stage = 'Production', model_version, NULL)) OVER (),
                                       max(model_version) OVER ()) AS serving
    FROM (SELECT model_version, stage AS old_stage,
                 CASE WHEN stage <> 'None' THEN stage
                      WHEN {nan_to_null("roc_auc")} >= 0.7 AND {nan_to_null("pr_auc")} >= 0.35 THEN 'Production'
                      ELSE 'Staging' END AS new_stage
          FROM model_versions)"""

_METRIC_TEMPLATE = "IF(json_type(doc, '$.metrics.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (doc ->> '$.metrics.{0}')::DOUBLE, 0)"

STORED_CANDIDATE_LOAD = f"""
    SELECT file_id, usable, IF(usable, doc ->> '$.name', NULL) AS model_name,
           IF(usable, 0.5 * {_METRIC_TEMPLATE.format("roc_auc")} + 0.5 * {_METRIC_TEMPLATE.format("pr_auc")}, NULL) AS score,
           usable AND row_number() OVER (ORDER BY written_at DESC, file_id DESC) = 1 AS in_use
    FROM (SELECT *, coalesce(json_type(doc, '$.name') = 'VARCHAR' AND (doc ->> '$.name') <> ''
                             AND json_type(doc, '$.params') <> 'NULL', false) AS usable
          FROM (SELECT *, IF(json_valid(body), body, NULL) AS doc FROM candidate_files))"""

_TRIAL_RANK_ORDER = "ORDER BY merit DESC, trial_id"

TUNING_CANDIDATE_SUMMARY = f"""
    WITH judged AS (
        SELECT search_id, model_family, trial_id, params, {nan_to_null("roc_auc")} AS roc,
               0.5 * coalesce(roc, 0) + 0.5 * coalesce({nan_to_null("pr_auc")}, 0) AS merit
        FROM tuning_trials)
    SELECT *, best_trial_id IN (SELECT first(trial_id {_TRIAL_RANK_ORDER}) FROM judged GROUP BY search_id) AS selected
    FROM (SELECT search_id, model_family, count(*) AS trials, first(trial_id {_TRIAL_RANK_ORDER}) AS best_trial_id,
                 first(params {_TRIAL_RANK_ORDER}) AS params, first(roc {_TRIAL_RANK_ORDER}) AS roc_auc, max(merit) AS score
          FROM judged GROUP BY search_id, model_family)"""

STORED_MODEL_IMPORTANCE = f"""
    SELECT model_version, place::INT AS "position", concat_ws('_', feature, category) AS name,
           abs(weight) AS importance,
           abs(weight) / nullif(sum(abs(weight)) OVER (PARTITION BY model_version), 0) AS share,
           (row_number() OVER (PARTITION BY model_version ORDER BY abs(weight) DESC, place))::INT AS importance_rank
    FROM (SELECT * EXCLUDE fill FROM {terms("model_versions", "measure")}
          UNION ALL BY NAME FROM {terms("model_versions", "code")})"""
