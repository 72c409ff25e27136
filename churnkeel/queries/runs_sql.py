"""DuckDB definitions of the scoring run queries."""

from churnkeel.queries.common_sql import (
    SCORED_PREDICTIONS,
    LABELLED_PREDICTIONS,
    metrics,
    nan_to_null,
)

_SCORE = nan_to_null("proba_churn")

LATEST_RUN_PREDICTIONS = f"""
    SELECT run_id, customer_id, model_version, area, churn, {_SCORE} AS proba_churn, prediction FROM predictions
    WHERE run_id = (SELECT run_id FROM predictions ORDER BY scored_at DESC, run_id DESC LIMIT 1)"""

PREDICTIONS_PUBLISH = f"""
    SELECT run_id, count(*) AS row_count, count(DISTINCT customer_id) AS customers, count({_SCORE}) AS scored_rows,
           avg({_SCORE}) AS mean_proba, count(*) - count(area) AS null_areas,
           coalesce(sum(length(area)), 0)::BIGINT AS area_chars
    FROM predictions GROUP BY run_id"""

SCORING_RUN_LOG_APPEND = f"""
    SELECT log_id, run_id, false AS is_new, rows_processed::BIGINT AS rows_processed, latency_ms::BIGINT AS latency_ms,
           error_rate
    FROM scoring_runs
    UNION ALL
    SELECT (SELECT coalesce(max(log_id), 0) FROM scoring_runs) + row_number() OVER (ORDER BY min(scored_at), run_id),
           run_id, true, count(*), (epoch_us(max(scored_at)) - epoch_us(min(scored_at))) // 1000,
           coalesce(max(error_rate), 0)
    FROM predictions ANTI JOIN scoring_runs USING (run_id) LEFT JOIN {metrics(LABELLED_PREDICTIONS, "run_id")} ON g = run_id
    GROUP BY run_id"""

SCORING_RUN_HISTORY = """
    SELECT date_trunc('month', started_at)::DATE AS month_start, count(*) AS runs,
           sum(rows_processed)::BIGINT AS total_rows, max(latency_ms)::BIGINT AS max_latency_ms,
           sum(error_rate * rows_processed) / nullif(sum(rows_processed), 0) AS error_rate,
           count(*) FILTER (json_type(doc) IS DISTINCT FROM 'OBJECT') AS unreadable_notes,
           avg(try_cast(doc ->> '$.psi_global' AS DOUBLE))
               FILTER (json_type(doc, '$.psi_global') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS mean_psi,
           count(*) FILTER ((doc -> '$.should_trigger_retrain')::VARCHAR = 'true') AS retrain_runs
    FROM (SELECT *, IF(json_valid(notes), notes, NULL) AS doc FROM scoring_runs
          QUALIFY log_id = max(log_id) OVER (PARTITION BY run_id))
    GROUP BY month_start"""

STREAM_LATEST_SCORE_UPSERT = f"""
    SELECT customer_id, run_id, proba_churn, count(*) OVER (PARTITION BY customer_id) AS times_scored,
           max(proba_churn) OVER (PARTITION BY customer_id) AS max_proba
    FROM {SCORED_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, run_id DESC, proba_churn DESC) = 1"""

RUN_LOG_HISTORY = """
    WITH runs AS (
        SELECT job_name, run_id, row_number() OVER (PARTITION BY job_name ORDER BY min(logged_at), run_id) AS run_no,
               min(logged_at)::DATE AS run_date
        FROM run_log GROUP BY job_name, run_id),
    latest AS (
        SELECT job_name, run_id, kind, name, count(*) AS times_logged,
               last(value ORDER BY logged_at, entry_id) AS value_text
        FROM run_log WHERE kind IN ('param', 'metric') GROUP BY ALL),
    numbers AS (
        SELECT *, IF(regexp_full_match(value_text, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
                     AND isfinite(try_cast(value_text AS DOUBLE)), try_cast(value_text AS DOUBLE), NULL) AS value_number
        FROM runs JOIN latest USING (job_name, run_id))
    SELECT *, value_number - lag(value_number IGNORE NULLS)
                  OVER (PARTITION BY job_name, kind, name ORDER BY run_no) AS value_change
    FROM numbers"""
