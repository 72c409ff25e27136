"""DuckDB definitions of the segment queries."""

from churnkeel.queries.common_sql import (
    HAS_SCORE,
    LABELLED_PREDICTIONS,
    unpivot_features,
    decile_edges,
    metrics,
)

_MEANS = "avg(proba_churn) AS avg_proba, avg(churn) AS actual_rate"

SEGMENT_REPORT_JOB = f"""
    WITH scores AS (SELECT *, proba_churn AS value, avg(churn) OVER (PARTITION BY run_id) AS base FROM {LABELLED_PREDICTIONS}),
    segments AS (
        SELECT run_id, i::INT AS segment_no, edges[i] AS segment_lo, edges[i + 1] AS segment_hi
        FROM (SELECT *, unnest(range(1, len(edges))) AS i FROM {decile_edges("scores", "run_id")}))
    SELECT segments.*, count(value) AS row_count, {_MEANS}, avg(churn) / nullif(max(base), 0) AS lift
    FROM segments LEFT JOIN scores
    ON scores.run_id = segments.run_id AND value > IF(segment_no = 1, -1, segment_lo) AND value <= segment_hi
    GROUP BY ALL"""

SEGMENT_BY_COLUMN = f"""
    SELECT area, count(*) AS row_count, avg(proba_churn) FILTER {HAS_SCORE} AS avg_proba,
           avg(churn) FILTER (churn IN (0, 1)) AS actual_rate,
           actual_rate / (SELECT nullif(avg(churn), 0) FROM predictions WHERE churn IN (0, 1)) AS lift
    FROM predictions WHERE area IS NOT NULL GROUP BY area"""

SEGMENT_BY_CUSTOMER_ATTRIBUTE = f"""
    SELECT feature AS attribute, category AS segment, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           {_MEANS}, avg(churn) / (SELECT nullif(avg(churn), 0) FROM {LABELLED_PREDICTIONS}) AS lift
    FROM {LABELLED_PREDICTIONS}
    JOIN {unpivot_features("subscribers", ("income", "marital", "prizm_social_one", "refurb_new"), "customer_id")}
    USING (customer_id)
    WHERE category IS NOT NULL GROUP BY feature, category"""

_SEGMENT_VALUES = unpivot_features(
    LABELLED_PREDICTIONS,
    ("area", "crclscod", "hnd_price"),
    "customer_id, churn, proba_churn",
)

SEGMENT_ERROR_METRICS = f"""
    SELECT g.feature AS segment_column, g.category AS segment, n, fp, fn, error_rate, brier, roc_auc, pr_auc
    FROM {metrics(f"(FROM {_SEGMENT_VALUES} WHERE category IS NOT NULL)", "struct_pack(feature, category)")}"""

SEGMENT_METRICS_APPEND = f"""
    SELECT * FROM (
        SELECT run_id, area AS segment, unnest(['count', 'avg_proba', 'actual_rate', 'lift']) AS metric,
               unnest([count(*)::DOUBLE, avg(proba_churn), avg(churn), avg(churn) / nullif(max(base), 0)]) AS value
        FROM (SELECT *, avg(churn) OVER (PARTITION BY run_id) AS base FROM {LABELLED_PREDICTIONS})
        WHERE length(area) <= 128 AND length(run_id) <= 128 GROUP BY run_id, area)
    WHERE value IS NOT NULL"""

STREAM_SEGMENT_REPORT = f"""
    SELECT week_start, area, count(*) AS row_count, {_MEANS}, avg(churn) / nullif(max(base), 0) AS lift
    FROM (SELECT *, avg(churn) OVER (PARTITION BY week_start) AS base
          FROM (SELECT DISTINCT *, date_trunc('week', scored_at)::DATE AS week_start FROM {LABELLED_PREDICTIONS}))
    WHERE area IS NOT NULL GROUP BY week_start, area"""
