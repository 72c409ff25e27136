"""DuckDB definitions of the scoring queries."""

from churnkeel.queries.common_sql import (
    FILE_HEADERS,
    SERVING_MODEL,
    unpivot_features,
    linear_scores,
    metrics,
    parsed_lines,
    psi,
    roles,
    terms,
)
from churnkeel.schema import MODEL_FEATURES

_SERVING_SCORES = linear_scores("daily_batches", "row_id")

BATCH_SCORING_JOB = f"SELECT row_id, customer_id, batch_date, model_version, proba_churn, prediction FROM {_SERVING_SCORES}"

_COMPLETE_FILES = f"""(
    WITH needed AS (SELECT feature FROM {terms(SERVING_MODEL, "measure")} UNION SELECT feature FROM {terms(SERVING_MODEL, "code")})
    FROM {FILE_HEADERS} WHERE list_has_all(names, (SELECT list(feature) FROM needed)))"""

_SCORED_LINES = f"""(
    WITH admitted AS MATERIALIZED (FROM {parsed_lines("%")} SEMI JOIN {_COMPLETE_FILES} USING (file_name))
    FROM {linear_scores("admitted", "concat(line_no, ' ', file_name)")} WHERE reason IS NULL)"""

FILE_SCORING_JOB = f"""
    SELECT file_name, line_no, customer_id, proba_churn, prediction
    FROM {_SCORED_LINES} WHERE file_name ILIKE '%.csv'"""

_IS_NUMERICAL = "feature IN (SELECT feature FROM judged WHERE role = 'numerical')"

DELIVERED_BATCH_JOB = f"""
    WITH scored AS MATERIALIZED (FROM {_SCORED_LINES} WHERE file_name ILIKE '%.csv'),
    judged AS (FROM {roles("subscribers")} WHERE role IN ('numerical', 'categorical'))
    SELECT g AS file_name, model_version, rows_processed, psi_features, psi_global, coalesce(n, 0) AS labelled_rows,
           roc_auc, pr_auc, coalesce(error_rate, 0) AS error_rate,
           psi_global >= 0.2 OR coalesce(pr_auc < 0.5, false) AS should_retrain
    FROM (SELECT file_name AS g, model_version, count(*) AS rows_processed FROM scored GROUP BY ALL)
    JOIN (SELECT g, count(*) AS psi_features, avg(psi) AS psi_global
          FROM {psi(unpivot_features("baseline"), unpivot_features("scored", keep="file_name AS g"), _IS_NUMERICAL)}
          JOIN judged USING (feature) JOIN {FILE_HEADERS} ON file_name = g
          WHERE list_contains(names, feature) GROUP BY g) USING (g)
    LEFT JOIN {metrics("(FROM scored WHERE churn IN (0, 1))", "file_name")} USING (g)"""

REDELIVERY_SCORING_JOB = f"""
    WITH arrived AS (
        SELECT *, drop_path ILIKE '%.csv' AND file_name IN (SELECT file_name FROM {_COMPLETE_FILES}) AS admitted
        FROM file_deliveries
        JOIN (SELECT file_name, list(line_text ORDER BY line_no) AS body FROM export_lines GROUP BY file_name)
        USING (file_name)),
    judged AS (
        SELECT *, CASE WHEN NOT admitted THEN 'refused' WHEN body = lag(body) OVER turn THEN 'unchanged'
                       ELSE 'scored' END AS status
        FROM arrived WINDOW turn AS (PARTITION BY sender, drop_path, admitted ORDER BY delivered_at, delivery_id))
    SELECT delivery_id, sender, drop_path, status, coalesce(n, 0) AS rows_scored, mean_proba,
           IF(status = 'scored', lag(delivery_id) OVER alike, NULL) AS replaces_id,
           status = 'scored' AND lead(delivery_id) OVER alike IS NULL AS is_current
    FROM judged
    LEFT JOIN (SELECT file_name, 'scored' AS status, count(*) AS n, avg(proba_churn) AS mean_proba
               FROM {_SCORED_LINES} GROUP BY file_name) USING (file_name, status)
    WINDOW alike AS (PARTITION BY sender, drop_path, status ORDER BY delivered_at, delivery_id)"""

STREAM_BATCH_SCORING = f"""
    SELECT customer_id, batch_date, row_id, proba_churn, prediction,
           count(*) OVER (PARTITION BY customer_id, batch_date) AS deliveries
    FROM {_SERVING_SCORES}
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY received_at DESC, row_id DESC) = 1"""

RETRAIN_DECISION_JOB = f"""
    SELECT g AS batch_date, rows_processed, psi_global, pr_auc, coalesce(error_rate, 0) AS error_rate,
           psi_global >= 0.2 OR coalesce(pr_auc < 0.5, false) AS should_retrain
    FROM (SELECT batch_date AS g, count(*) AS rows_processed FROM daily_batches GROUP BY g)
    JOIN (SELECT g, avg(psi) AS psi_global
          FROM {psi(unpivot_features("baseline"), unpivot_features("daily_batches", MODEL_FEATURES.names, "batch_date AS g"))}
          GROUP BY g) USING (g)
    LEFT JOIN {metrics(f"(FROM {_SERVING_SCORES} WHERE churn IN (0, 1))", "batch_date")} USING (g)"""

_TREE_SCORES = f"""(
    WITH RECURSIVE node AS MATERIALIZED (SELECT tree_id, unnest(nodes, recursive := true) FROM boosted_trees),
    cell AS MATERIALIZED {unpivot_features("daily_batches", keep="row_id")},
    walk AS (
        SELECT row_id, unnest((SELECT list(tree_id) FROM boosted_trees)) AS tree_id, 0 AS node_no FROM daily_batches
        UNION ALL
        SELECT row_id, tree_id,
               IF(coalesce(cell.category = node.category, value < threshold, missing_left), left_no, right_no)
        FROM walk JOIN node USING (tree_id, node_no) JOIN cell USING (row_id, feature))
    SELECT daily_batches.*, 1 / (1 + exp(-coalesce(margin, 0))) AS proba_churn
    FROM daily_batches
    LEFT JOIN (SELECT row_id, sum(leaf_value ORDER BY tree_id) AS margin
               FROM walk JOIN node USING (tree_id, node_no) WHERE feature IS NULL GROUP BY row_id) USING (row_id))"""

STORED_TREES_SCORING = f"SELECT row_id, customer_id, proba_churn FROM {_TREE_SCORES}"

SHADOW_MODEL_COMPARISON = f"""
    WITH serving AS MATERIALIZED {_SERVING_SCORES}, shadow AS MATERIALIZED {_TREE_SCORES}
    SELECT g AS batch_date, row_count, disagreements, mean_abs_gap, coalesce(a.n, 0) AS labelled_rows,
           a.pr_auc AS serving_pr_auc, b.pr_auc AS shadow_pr_auc
    FROM (SELECT serving.batch_date AS g, count(*) AS row_count,
                 count(*) FILTER ((serving.proba_churn > 0.5) <> (shadow.proba_churn > 0.5)) AS disagreements,
                 avg(abs(serving.proba_churn - shadow.proba_churn)) AS mean_abs_gap
          FROM serving JOIN shadow USING (row_id) GROUP BY g)
    LEFT JOIN {metrics("(FROM serving WHERE churn IN (0, 1))", "batch_date")} a USING (g)
    LEFT JOIN {metrics("(FROM shadow WHERE churn IN (0, 1))", "batch_date")} b USING (g)"""

_BACKTEST_SCORES = linear_scores(
    "(FROM subscribers WHERE churn IN (0, 1))", "customer_id", "model_versions"
)

MODEL_VERSION_BACKTEST = f"""
    SELECT g AS model_version, n, mean_proba, accuracy, roc_auc, pr_auc, brier, log_loss
    FROM {metrics(_BACKTEST_SCORES, "model_version")}"""
