"""DuckDB definitions of the metric and curve queries."""

from churnkeel.queries.common_sql import (
    LOSS_METRICS,
    CLASSIFICATION_METRICS,
    RISK_ORDER,
    SCORED_PREDICTIONS,
    LABELLED_PREDICTIONS,
    confusion_counts,
    metrics,
    nan_to_null,
)
from churnkeel.queries.deliveries_sql import PREDICTION_CSV_SNIFFED_READ

_METRIC_COLUMNS = 'accuracy, "precision", recall, f1_score, roc_auc, pr_auc, brier, log_loss, ks, lift_top_10'
_WEEK_START = "date_trunc('week', scored_at)::DATE"

EVALUATE_PREDICTIONS = (
    f"SELECT n, tp, fp, tn, fn, {_METRIC_COLUMNS} FROM {metrics(LABELLED_PREDICTIONS)}"
)

METRICS_BY_RUN = f"SELECT g AS run_id, n, tp, fp, tn, fn, {_METRIC_COLUMNS} FROM {metrics(LABELLED_PREDICTIONS, 'run_id')}"

METRICS_BY_WEEK = f"""
    WITH weeks AS {metrics(LABELLED_PREDICTIONS, _WEEK_START)}
    SELECT g AS week_start, n, runs, actual_rate, roc_auc, pr_auc, ks, brier, earlier - pr_auc AS pr_auc_drop
    FROM weeks JOIN (SELECT {_WEEK_START} AS g, count(DISTINCT run_id) AS runs FROM {LABELLED_PREDICTIONS} GROUP BY g) USING (g)
    LEFT JOIN (SELECT g + 7 AS g, pr_auc AS earlier FROM weeks) USING (g)"""

WEEKLY_MONITORING_JOB = f"""
    SELECT week_start, run_id, IF(n IS NULL, 'skipped', 'ok') AS status, coalesce(n, 0) AS n, {_METRIC_COLUMNS}
    FROM (SELECT {_WEEK_START} AS week_start, last(run_id ORDER BY scored_at, run_id) AS run_id
          FROM (SELECT run_id, max(scored_at) AS scored_at FROM predictions GROUP BY run_id) GROUP BY week_start)
    LEFT JOIN {metrics(LABELLED_PREDICTIONS, "run_id")} ON g = run_id"""

_FILE_ROWS = f"(FROM ({PREDICTION_CSV_SNIFFED_READ}) WHERE churn IN (0, 1) AND proba_churn BETWEEN 0 AND 1)"

SCORED_FILE_METRICS = f"SELECT g AS file_name, n, tp, fp, tn, fn, {_METRIC_COLUMNS} FROM {metrics(_FILE_ROWS, 'file_name')}"

_LATEST_DELIVERIES = """(
    SELECT *, date_trunc('week', delivered_at)::DATE AS week_start
    FROM file_deliveries WHERE file_name IN (SELECT file_name FROM prediction_lines)
    QUALIFY row_number() OVER (PARTITION BY sender, week_start ORDER BY delivered_at DESC, delivery_id DESC) = 1)"""

LATEST_DELIVERY_MONITORING_JOB = " UNION ALL ".join(
    f"""SELECT sender, week_start, {percent} AS threshold_pct, delivery_id, file_name,
               IF(n IS NULL, 'skipped', 'ok') AS status, coalesce(n, 0) AS n, tp, fp, tn, fn, {_METRIC_COLUMNS}
        FROM {_LATEST_DELIVERIES} LEFT JOIN {metrics(_FILE_ROWS, "file_name", f"{percent} / 100")} ON g = file_name"""
    for percent in (30, 50)
)

PR_AUC_DROP = f"""
    SELECT g.run_id, g.model_version, n, live.pr_auc, {nan_to_null("tested.pr_auc")} AS baseline_pr_auc,
           baseline_pr_auc - live.pr_auc AS pr_auc_drop, live.pr_auc < 0.5 AS below_bar
    FROM {metrics(f"(FROM {LABELLED_PREDICTIONS} WHERE model_version IS NOT NULL)", "struct_pack(run_id, model_version)")} live
    LEFT JOIN model_versions tested ON tested.model_version = g.model_version"""

THRESHOLD_REPORT = f"""
    SELECT threshold_pct, {confusion_counts("threshold_pct / 100")}, {CLASSIFICATION_METRICS}
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {LABELLED_PREDICTIONS}) GROUP BY threshold_pct"""

LIFT_AT_K = f"""
    WITH ordered AS (SELECT *, row_number() OVER ({RISK_ORDER}) AS place FROM {LABELLED_PREDICTIONS}),
    cuts AS (SELECT unnest([1, 5, 10, 20, 50]) AS k_pct, count(*) AS n, avg(churn) AS base FROM ordered)
    SELECT k_pct, count(place) AS cutoff, count(*) FILTER (churn = 1) AS churners, min(proba_churn) AS lowest_proba,
           coalesce(avg(churn) / nullif(base, 0), 0) AS lift
    FROM cuts LEFT JOIN ordered ON place <= n * k_pct // 100 GROUP BY k_pct, base"""

TOP_RISK_CUSTOMERS = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY proba_churn DESC, customer_id) AS risk_rank,
           customer_id, proba_churn
    FROM (SELECT run_id, customer_id, max(proba_churn) AS proba_churn FROM {SCORED_PREDICTIONS} GROUP BY ALL)
    QUALIFY risk_rank <= count(*) OVER (PARTITION BY run_id) // 10"""


def _curve_points(group_expr: str) -> str:
    return f"""(
        SELECT DISTINCT g, dense_rank() OVER down AS point_no, proba_churn AS threshold, count(*) OVER down AS flagged,
               (sum(churn) OVER down)::BIGINT AS tp, nullif(sum(churn) OVER (PARTITION BY g), 0) AS positives,
               nullif(sum(1 - churn) OVER (PARTITION BY g), 0) AS negatives
        FROM (SELECT *, {group_expr} AS g FROM {LABELLED_PREDICTIONS}) WHERE g IS NOT NULL
        WINDOW down AS (PARTITION BY g ORDER BY proba_churn DESC))"""


ROC_CURVE = f"""
    SELECT point_no, threshold, tp, flagged - tp AS fp, tp / positives AS tpr, fp / negatives AS fpr
    FROM {_curve_points("0")}"""

PR_CURVE = f"""
    SELECT g AS model_version, point_no, threshold, flagged, tp / flagged AS "precision", tp / positives AS recall
    FROM {_curve_points("model_version")}"""

CALIBRATION_CURVE = f"""
    SELECT model_version, 1 + len(list_filter(range(1, 10), lambda k: proba_churn > k / 10))::INT AS bin_no,
           count(*) AS row_count, avg(proba_churn) AS mean_proba, avg(churn) AS actual_rate
    FROM {LABELLED_PREDICTIONS} WHERE model_version IS NOT NULL GROUP BY 1, 2"""

CUMULATIVE_GAINS = f"""
    SELECT run_id, place AS "position", customer_id, (place - 1) / greatest(n - 1, 1) AS population_share,
           found::BIGINT AS churners, found / greatest(positives, 1) AS gain
    FROM (SELECT *, count(*) OVER down AS place, sum(churn) OVER down AS found,
                 count(*) OVER (PARTITION BY run_id) AS n, sum(churn) OVER (PARTITION BY run_id) AS positives
          FROM {LABELLED_PREDICTIONS} WINDOW down AS (PARTITION BY run_id {RISK_ORDER} ROWS UNBOUNDED PRECEDING))"""

STREAM_DAILY_PERFORMANCE = f"""
    SELECT score_date, row_count, count(churn) AS n, {confusion_counts()}, (fp + fn) / greatest(n, 1) AS error_rate, {LOSS_METRICS}
    FROM (SELECT scored_at::DATE AS score_date, count(*) AS row_count FROM predictions GROUP BY score_date)
    LEFT JOIN {LABELLED_PREDICTIONS} ON scored_at::DATE = score_date
    GROUP BY score_date, row_count"""
